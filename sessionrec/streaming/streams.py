"""Incremental versions of the clickstream cleaning and item support jobs.

Both read their input as a file stream: every new file in the source location
is a micro-batch.  Progress (source offsets and operator state) lives in a
checkpoint under the shared work folder, so a stopped query resumes where it
left off without losing or repeating rows.

* clean views: stateless filters and key functions, then ``dropDuplicates``
  on (visit_id, vtime, product_key) whose state remembers every view ever
  emitted, so a repeat arriving in a later file is dropped.  No watermark: a
  late hit is judged by its event_date like in the batch job, never discarded
  for lateness.  The file sink commits each batch atomically in its log.
* item support: a streaming count per item.  Each micro-batch writes the full
  current counts as a new version folder (``batch=<id>``), so a replayed
  batch rewrites its own version and readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.functions import keys
from sessionrec.operators import clickstream as cs
from sessionrec.session import standing_path
from sessionrec.sources.tables import GA_EVENTS_SCHEMA, INTERACTIONS_SCHEMA


def table_stream_path(folder: str, name: str) -> str:
    """A file-stream path that matches exactly the stored table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def clean_views_stream(events: DataFrame, as_of: str = cs.DEFAULT_AS_OF) -> DataFrame:
    """The clean product views of a stream of hits, de-duplicated across batches."""
    viewed = cs.viewed_products(events, as_of)
    valid = viewed.where(keys.is_valid_brand(F.col("brand")) & keys.is_valid_product(F.col("product")))
    return (valid.select("visit_id", "vtime", keys.product_key(F.col("brand"), F.col("product")).alias("product_key"))
            .dropDuplicates(["visit_id", "vtime", "product_key"]))


def run_clean_views_stream(spark: SparkSession, source: str, out: str, as_of: str = cs.DEFAULT_AS_OF,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file now in ``source`` and return the maintained table at ``out``.

    Rerunning with the same ``out`` resumes from its checkpoint.
    """
    reader = spark.readStream.schema(GA_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    views = clean_views_stream(reader.parquet(source), as_of)
    query = (views.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/_checkpoint").option("path", f"{out}/views")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out}/views")


def stream_clean_product_views(spark: SparkSession, folder: str, as_of: str = cs.DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Clean product views maintained incrementally from the arriving clickstream; a later call reads only new files."""
    return run_clean_views_stream(spark, table_stream_path(folder, "ga_events"),
                                  out or standing_path(spark, f"stream_clean_views_{as_of}", folder), as_of)


def run_item_support_stream(spark: SparkSession, source: str, out: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-item event counts of a stream of interactions; returns the newest counts."""
    reader = spark.readStream.schema(INTERACTIONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = reader.parquet(source).groupBy("ItemId").agg(F.count(F.lit(1)).alias("support"))

    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id:012d}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(write_version)
             .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_counts(spark, f"{out}/counts")


def latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the maintained counts (a partition filter on the version)."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == F.lit(newest)).select("ItemId", "support")


def stream_item_support(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Item event counts kept up to date from a stream of interactions; a later call reads only new files."""
    return run_item_support_stream(spark, table_stream_path(folder, "interactions"),
                                   out or standing_path(spark, "stream_item_support", folder))
