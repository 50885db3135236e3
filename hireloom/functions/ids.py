"""Composite keys and deterministic surrogate keys for new rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName, as_column


def composite_key(namespace: str, *parts: ColumnOrName) -> Column:
    """Build a string key that uniquely encodes the namespace and parts; null if any part is null.

    Each part is length-prefixed, so a separator inside a value cannot cause a collision.
    """
    segments = [F.lit(namespace)]
    colon = F.lit(":")
    for part in parts:
        text = as_column(part).cast("string")
        segments += [colon, F.octet_length(text).cast("string"), colon, text]
    return F.concat(*segments)


def deterministic_uuid(namespace: str, *natural_key: ColumnOrName) -> Column:
    """Hash a natural key into a UUID-formatted id.

    Unlike a random id, it is stable across task retries and job reruns.
    """
    digest = F.sha2(composite_key(namespace, *natural_key), 256)
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def deterministic_long_id(namespace: str, *natural_key: ColumnOrName) -> Column:
    """Like `deterministic_uuid`, but a non-negative long. Only 63 bits, so check for collisions."""
    return F.shiftrightunsigned(F.xxhash64(composite_key(namespace, *natural_key)), 1)
