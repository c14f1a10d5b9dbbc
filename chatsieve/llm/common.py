"""Reading corpus tables and running Python over texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatsieve.session import shared_root

# Rows turned into Python objects at once; bounds a worker's memory.
SLICE_ROWS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint
    folder, so that a lost executor costs no recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def bit_table(places: DataFrame, size: int) -> np.ndarray:
    """A table of ``2 ** size`` bits in which the ``places`` (one column of
    longs) are set.  Only the bits come to the driver, whatever the number of
    places, so the table can be broadcast.  ``has_bit`` reads it."""
    place, = places.columns
    blocks = (places.groupBy(F.shiftright(place, 15).alias("block"))
              .agg(F.bitmap_construct_agg(F.col(place).bitwiseAND(F.lit(32767))).alias("bits")))
    bits = np.zeros(max(1 << size - 3, 4096), "uint8")
    for block, part in blocks.toLocalIterator():
        bits[block << 12:(block + 1) << 12] = np.frombuffer(part, "uint8")
    return bits


def has_bit(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bits[places >> 3] >> (places & 7).astype("uint8") & 1).astype(bool)


def map_texts(df: DataFrame, text: str, added: str,
              make: Callable[[], Callable[[list[bytes]], Sequence[Sequence]]]) -> DataFrame:
    """Replace the column ``text`` by columns computed from it in Python.

    ``added`` is the DDL of the new columns.  ``make`` is called once per task
    and returns a function from a list of UTF-8 texts (null: empty) to one
    sequence of values per new column.  All other columns pass through.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in df.columns if c != text]
    schema = StructType([df.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        types = [f.type for f in to_arrow_schema(new)]
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = [t or b"" for t in part.column(len(kept)).to_pylist()]
                columns = [pa.array(v, t) for v, t in zip(compute(texts), types)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(kept))] + columns,
                    names=schema.names)

    return df.select(*(F.col(f"`{c}`") for c in kept),
                     F.col(f"`{text}`").cast("binary").alias(text)).mapInArrow(run, schema)
