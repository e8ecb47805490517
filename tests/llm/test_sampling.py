"""Shares of a corpus by hash, down to a few texts of very many."""

import numpy as np
import xxhash

from sluice.llm.sampling import drawn


def test_share_is_kept_however_small(spark):
    df = spark.range(200_000).selectExpr("cast(id as string) as text")
    for share in (0.3, 1e-3):
        assert abs(df.where(drawn("text", share)).count() / 200_000 / share - 1) < 0.2
    assert df.where(drawn("text", 1.0)).count() == 200_000
    # One text in ten billion: those with the smallest hashes of this table are drawn at a share just above them.
    hashes = np.array([xxhash.xxh64_intdigest(str(i), 42) for i in range(200_000)], np.uint64).astype(np.int64)
    least = float(hashes.min()) / 2**64 + 0.5
    assert df.where(drawn("text", least + 1e-10)).count() == (hashes / 2**64 + 0.5 < least + 1e-10).sum() >= 1
    assert df.where(drawn("text", least)).count() == 0
