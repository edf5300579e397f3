"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup side that may be broadcast, in rows and in bytes of its values. Ports and lookups
# are catalog-sized; both bounds keep a broadcast far below Spark's 8 GB limit and executor memory.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _value_bytes(field: T.StructField) -> Column:
    """Bytes a value of ``field`` takes: strings and binaries by length, nested values by their
    JSON text, anything else as eight bytes."""
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        size = F.octet_length(col)
    elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        size = F.octet_length(F.to_json(col))
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0))


def fits_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of values (one pass)."""
    row_bytes = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0))
    size = df.agg(F.count("*").alias("n"), F.sum(row_bytes).alias("bytes")).first()
    return size["n"] <= max_rows and (size["bytes"] or 0) <= max_bytes


def small_side(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> tuple[DataFrame, bool]:
    """Materialise a lookup side once and broadcast it when it has at most ``max_rows`` rows and
    ``max_bytes`` bytes of values.

    Beyond either bound the side is returned as is, and the join it takes part in is planned as a
    shuffle join, where adaptive execution splits skewed keys. The side is cached so the size check
    and the join read it once.
    """
    cached = df.persist()
    if fits_broadcast(cached, max_rows, max_bytes):
        return F.broadcast(cached), True
    return cached, False
