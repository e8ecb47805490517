"""Choosing a bounded number of texts to learn from, alike at every size of the corpus."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drawn(text: str | Column, share: float | Column) -> Column:
    """Whether a text is among about this share of all texts, by its hash; equal texts are drawn together.

    The share may be as small as wanted: it is compared with the whole hash.
    """
    return F.xxhash64(text) / F.lit(2.0**64) + 0.5 < share
