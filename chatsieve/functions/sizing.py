"""Broadcast a join side only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

# Bound for a broadcast side (curated lookup tables, seeds, word vectors).
# Above it the join is a shuffle join, which adaptive execution splits where a
# key is hot.
DEFAULT_BROADCAST_BYTES = 128 * 2 ** 20


def _column_bytes(name: str, data_type) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        size = F.octet_length(name)
    elif isinstance(data_type, ArrayType) and isinstance(data_type.elementType, StringType):
        size = F.octet_length(F.array_join(name, "")) + 8 * F.size(name)
    elif isinstance(data_type, ArrayType):
        size = 8 * F.size(name)
    else:
        size = F.lit(0)
    return F.lit(8) + F.coalesce(size, F.lit(0))


def measured_bytes(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take, summed where the rows are."""
    row = sum((_column_bytes(f.name, f.dataType) for f in df.schema), F.lit(16))
    return df.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def bounded_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``df`` takes at most ``max_bytes``, else ``df``."""
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def broadcast_subset(df: DataFrame, superset: DataFrame,
                     max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df``, whose rows are known to be among those of
    ``superset``, when ``superset`` is proven small.  Measuring the cheap
    superset avoids computing ``df`` just to check its size."""
    return F.broadcast(df) if measured_bytes(superset) <= max_bytes else df
