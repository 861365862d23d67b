"""Readers for the stored tables, always with a declared schema.

A table is named by a path. ``table_path`` maps a warehouse folder and a
table name to the conventional ``<folder>/<name>.parquet`` location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse import schemas
from roadpulse.errors import MissingColumnError


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Project ``df`` onto ``schema`` in schema order.

    A value that does not fit its declared type becomes null (``try_cast``),
    an absent optional column becomes a typed null column, and an absent
    required column raises before any Spark job is started.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"source lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            src = df.schema[field.name].dataType
            c = F.col(field.name)
            cols.append((c if src == field.dataType else c.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _read(
    spark: SparkSession, path: str, fmt: str, schema: T.StructType, required: tuple[str, ...], options: dict | None = None
) -> DataFrame:
    """The table at ``path`` on ``schema``. Text formats are read as text, so that no types are inferred from the data.

    Their columns are those of the CSV header (without one, of ``schema`` in its order), or the keys of
    the JSON records: a column that has no value in any record is absent.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    if fmt == "csv":
        named = str((options or {}).get("header", False)).lower() == "true"
        reader = reader.option("inferSchema", False) if named else reader.schema(text)
    if fmt == "json":
        df = reader.schema(text).load(path)
        return conform(df.drop(*[c for c in required if df.where(F.col(c).isNotNull()).isEmpty()]), schema, required)
    return conform(reader.load(path), schema, required)


def read_positions(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Trajectory rows with the nine position columns; refuses a source without ``t``.

    The stored columns are read from file footers or the CSV header (no data scan), or
    looked for in JSON records up to the first that has ``t``. Values that do not fit
    their declared type become null.
    """
    return _read(spark, path, fmt, schemas.POSITION, ("t",), options)


def read_road_links(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, fmt, schemas.ROAD_LINK, ("link",))


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A stored snapshot of topic messages (batch)."""
    return _read(spark, path, fmt, schemas.MESSAGE, ("value",))


def read_stats_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _read(spark, path, fmt, schemas.STATS_LOG, ("vcount",))
