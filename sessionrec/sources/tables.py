"""Reading the stored input tables and writing job outputs.

Inputs are Parquet tables named after their content (``ga_events``,
``catalog_snapshots``, ...) inside one folder.  Every read declares nothing it
does not need: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schemas of the raw inputs, as stored.
GA_EVENTS_SCHEMA = T.StructType([
    T.StructField("ga_session_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("page_path_info", T.StructType([
        T.StructField("page_path", T.StringType()),
        T.StructField("page_path_level_2", T.StringType()),
        T.StructField("page_path_level_3", T.StringType()),
    ])),
    T.StructField("items", T.ArrayType(T.StructType([T.StructField("item_id", T.StringType())]))),
    T.StructField("event_params", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("snapshot", T.StringType()),
    T.StructField("key_brand", T.StringType()),
    T.StructField("key_product", T.StringType()),
    T.StructField("key_product_status", T.StringType()),
])

INTERACTIONS_SCHEMA = T.StructType([
    T.StructField("SessionId", T.LongType()),
    T.StructField("ItemId", T.StringType()),
    T.StructField("Time", T.DoubleType()),
])

TRAINING_EXPORT_SCHEMA = T.StructType([
    T.StructField("vtime", T.StringType()),
    T.StructField("SessionId", T.LongType()),
    T.StructField("uid", T.LongType()),
])

# The same rows in text files, by position.
POSITIONAL_EXPORT_SCHEMA = T.StructType([
    T.StructField("TimeStr", T.StringType()),
    T.StructField("SessionId", T.LongType()),
    T.StructField("ItemId", T.LongType()),
])

RECOMMENDATION_FILE_SCHEMA = T.StructType([
    T.StructField("pkey", T.LongType()),
    T.StructField("recs", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rank", T.LongType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a whole stored table; nothing is collected."""
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail before any row is read when a needed column is absent, naming it."""
    present = set(df.columns)
    for column in columns:
        if column not in present:
            raise ValueError(f"column '{column}' is missing; the input has {sorted(present)}")


def read_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename the first ``len(names)`` columns by position, dropping the rest."""
    if len(df.columns) < len(names):
        raise ValueError(f"expected at least {len(names)} columns, found {len(df.columns)}")
    return df.select(*[df[df.columns[i]].alias(name) for i, name in enumerate(names)])


def read_positional_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-separated text files whose columns are named by position in ``schema``, whatever their header lines say.

    Every file has one header line.  Texts keep their spaces, commas, doubled
    quotes and line breaks, and an empty text is not null.  A file with another
    number of columns is an error, and so is a missing or malformed number in a
    column that is read.
    """
    reader = spark.read.options(multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    cells = [f"c{i}" for i in range(len(schema) + 1)]
    plain = reader.schema(", ".join(f"{c} string" for c in cells)).csv(path)
    lines = plain.select(F.col("_metadata.file_path").alias("file"), F.array(*cells).alias("cells"), F.monotonically_increasing_id().alias("line"))
    headers = lines.groupBy("file").agg(F.min_by("cells", "line").alias("names"))
    wrong = headers.where(F.size(F.array_compact("names")) != len(schema)).first()
    if wrong:
        raise ValueError(f"{wrong['file']} does not have {len(schema)} columns")
    rows = reader.options(header=True, mode="FAILFAST", columnPruning=False).schema(schema).csv(path)
    return rows.select(*[
        F.coalesce(f.name, F.lit("") if isinstance(f.dataType, T.StringType) else F.raise_error(F.lit(f"{f.name} is missing in a row")).cast(f.dataType)).alias(f.name)
        for f in schema])


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> str:
    """Write delimited text, replacing whatever the location held."""
    df.write.mode("overwrite").option("sep", sep).option("header", header).csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """Load delimited text with a declared schema, failing on any malformed line."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .option("mode", "FAILFAST").csv(path))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    Each call writes a version of its own and then names it in ``path/versions``,
    by one small file.  Until then, and for good if the write fails,
    ``read_published`` gives the version before.  Old versions are kept.
    """
    spark, version = df.sparkSession, f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    name_version(spark, path, version)
    return read_published(spark, path)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a published table."""
    return spark.read.parquet(f"{path}/{newest_version(spark, path)}")


def name_version(spark: SparkSession, path: str, version: str) -> None:
    """Make the folder ``version``, now complete, the newest of those in ``path``."""
    (spark.range(0, 1, 1, 1).select(F.lit(time.time_ns()).alias("written"), F.lit(version).alias("version"))
     .write.mode("append").parquet(f"{path}/versions"))


def newest_version(spark: SparkSession, path: str) -> str:
    return spark.read.parquet(f"{path}/versions").agg(F.max_by("version", "written")).first()[0]
