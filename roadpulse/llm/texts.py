"""Shared helpers of the corpus operators: table access, words, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from roadpulse.sources.tables import table_path

# [\x20\x09-\x0D], what bytes.split() and bytes.strip() also treat as space.
SPACE = b" \t\n\x0b\x0c\r"
SPACE_CLASS = r"[\x20\x09-\x0D]"

# A-Z to a-z, every other byte as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# The same, and every ASCII byte that is no letter or digit becomes a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)

#: Rows taken from an Arrow batch at a time, so that only a few texts are Python objects at once.
ROWS_AT_ONCE = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def letter_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or b"").translate(LETTERS).split()


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def ids_and_texts(df: DataFrame, *more: str) -> DataFrame:
    """The columns that an operator works on; a text travels as its UTF-8 bytes."""
    return df.select("doc_id", F.col("text").cast("binary").alias("text"), *more)


def map_rows(
    df: DataFrame, schema: str | StructType, rows: Callable[[Iterator[tuple]], Iterator[tuple]]
) -> DataFrame:
    """Apply ``rows`` to each partition's tuples, moved in Arrow batches.

    ``rows`` gets an iterator over the whole partition and yields output
    tuples; at most ``ROWS_AT_ONCE`` input rows and one small output batch are
    held as Python objects.
    """
    out = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(out)

    def run(batches):
        def given():
            for batch in batches:
                for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
                    part = batch.slice(lo, ROWS_AT_ONCE)
                    yield from zip(*(c.to_pylist() for c in part.columns))

        held, size = [], 0
        for row in rows(given()):
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, (bytes, str, list)))
            if len(held) >= 4096 or size >= 1 << 22:
                yield _batch(held, arrow)
                held, size = [], 0
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, out)


def row_function(schema: str, value: Callable) -> Callable[..., Column]:
    """A column function that computes ``value(*row)`` for each row, moved in Arrow batches."""
    out = StructType.fromDDL(f"value {schema}")["value"].dataType
    arrow = to_arrow_type(out)

    def run(*columns: pa.Array) -> pa.Array:
        parts = [
            pa.array([value(*row) for row in zip(*(c.slice(lo, ROWS_AT_ONCE).to_pylist() for c in columns))], arrow)
            for lo in range(0, len(columns[0]), ROWS_AT_ONCE)
        ]
        return pa.concat_arrays(parts) if parts else pa.array([], arrow)

    return F.arrow_udf(run, out)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=f.type) for values, f in zip(zip(*rows), schema)], schema=schema
    )
