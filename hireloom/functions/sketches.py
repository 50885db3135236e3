"""Mergeable sketches for estimating distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing them first so empty strings count."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )
