"""Join helpers with an explicit size check before anything is broadcast."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import MB, checkpoint_root, materialize

log = logging.getLogger(__name__)

# Largest number of rows a per-key side table may have and still be broadcast, and largest size as text.
DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_BROADCAST_BYTES = 128 * MB


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Materialise a side table once, then broadcast it only if its rows and their size are bounded.

    The side is checkpointed to the shared folder first, so the check and the
    later join read the same rows without recomputing them. Above the limit the
    table is returned as is and Spark plans a shuffled join (AQE splits skewed
    partitions).
    """
    checkpoint_root(small.sparkSession)
    small = materialize(small)
    rows, size = small.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))).first()
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(small)
    log.info("side table has %d rows and %d bytes; using a shuffled join", rows, size)
    return small


def join_on_nullable_key(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on keys where NULL matches NULL (``<=>``), keeping one copy of the keys."""
    renamed = small
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rk_{k}")
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    return big.join(renamed, cond, how).drop(*[f"_rk_{k}" for k in keys])
