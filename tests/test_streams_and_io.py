"""Streams over several arriving files, resuming, and the text round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from sessionrec.operators import clickstream as cs
from sessionrec.plans.logs import read_interactions
from sessionrec.plans.saved_model import export_and_load
from sessionrec.session import standing_path
from sessionrec.sources.tables import (
    POSITIONAL_EXPORT_SCHEMA, RECOMMENDATION_FILE_SCHEMA, publish, read_delimited, read_positional_csv, read_published,
)
from sessionrec.streaming import streams


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, repeating one slice in every file so repeats cross files."""
    repeated = df.limit(50)
    for i in range(parts):
        chunk = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).unionByName(repeated)
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))


def test_clean_views_stream_dedups_across_files_and_resumes(spark, odd_dir, tmp_path):
    events = spark.read.parquet(f"{odd_dir}/ga_events.parquet")
    staged = str(tmp_path / "staged")
    _split_into_files(events, staged, 3)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out = str(tmp_path / "out")
    os.rename(os.path.join(staged, "part0"), os.path.join(landing, "part0"))
    first = streams.run_clean_views_stream(spark, f"{landing}/*/*.parquet", out)
    assert first.count() > 0
    for i in (1, 2):
        os.rename(os.path.join(staged, f"part{i}"), os.path.join(landing, f"part{i}"))
    final = streams.run_clean_views_stream(spark, f"{landing}/*/*.parquet", out, max_files_per_trigger=1)
    batch = cs.clean_views(cs.viewed_products(events))
    assert rows_of_spark(final) == rows_of_spark(batch)


def test_item_support_stream_resumes_without_double_counting(spark, odd_dir, tmp_path):
    log = spark.read.parquet(f"{odd_dir}/interactions.parquet")
    staged = str(tmp_path / "staged")
    _split_into_files(log, staged, 3)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out = str(tmp_path / "out")
    os.rename(os.path.join(staged, "part0"), os.path.join(landing, "part0"))
    streams.run_item_support_stream(spark, f"{landing}/*/*.parquet", out)
    for i in (1, 2):
        os.rename(os.path.join(staged, f"part{i}"), os.path.join(landing, f"part{i}"))
    final = streams.run_item_support_stream(spark, f"{landing}/*/*.parquet", out, max_files_per_trigger=1)
    everything = spark.read.parquet(f"{landing}/*/*.parquet")
    exact = everything.groupBy("ItemId").agg(F.count(F.lit(1)).alias("support"))
    assert rows_of_spark(final) == rows_of_spark(exact)


def test_stream_jobs_continue_where_they_stopped(spark, tmp_path):
    table = tmp_path / "tables" / "interactions.parquet"
    rows = spark.createDataFrame([(1, "a", 1.0), (1, "b", 2.0), (2, "a", 3.0)], "SessionId long, ItemId string, Time double")
    counts = []
    for _ in range(2):
        rows.coalesce(1).write.mode("append").parquet(str(table))
        counts.append(sorted(map(tuple, streams.stream_item_support(spark, str(tmp_path / "tables")).collect())))
    assert counts == [[("a", 2), ("b", 1)], [("a", 4), ("b", 2)]]
    kept = standing_path(spark, "stream_item_support", str(tmp_path / "tables"))
    assert spark.read.parquet(f"{kept}/counts").select("batch").distinct().count() == 2


def test_text_export_is_read_by_position(spark, tmp_path):
    """Made-up texts with everything that a comma-separated file can garble."""
    texts = ["2024-01-01_10_00", " a, b ", 'say "no"', "two\nlines", "", '"', "é;\t'"]
    rows = [(t, i, -i) for i, t in enumerate(texts)]
    path = str(tmp_path / "export")
    (spark.createDataFrame(rows, "x string, y long, z long").repartition(3).write
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))
    got = read_positional_csv(spark, path, POSITIONAL_EXPORT_SCHEMA)
    assert got.columns == ["TimeStr", "SessionId", "ItemId"]
    assert sorted(map(tuple, got.collect())) == sorted(rows)


@pytest.mark.parametrize("text", ["a,b,c,d\nx,1,2,3\n", "a,b\nx,1\n", "a,b,c,d\n", "a,b,c\nx,1,2,3\n", "a,b,c\nx,1\n", "a,b,c\nx,1.5,2\n",
                                  "a,b,c\nx,,2\n", "a,b,c\nx,y,2\n"])
def test_other_columns_or_numbers_are_refused(spark, tmp_path, text):
    (tmp_path / "good.csv").write_text("a,b,c\nx,1,2\n")
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises(Exception, match="columns|missing|MALFORMED|FAILED_READ"):
        read_positional_csv(spark, str(tmp_path), POSITIONAL_EXPORT_SCHEMA).collect()


def test_missing_key_column_is_named(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/interactions.parquet")
    with pytest.raises(ValueError, match="'item'"):
        read_interactions(log, "SessionId", "item", "Time")


def test_recommendation_text_round_trip_keeps_first_row(spark, tmp_path):
    recs = spark.createDataFrame([(1, 2, 0.5, 1), (1, 3, 0.25, 2), (4, 1, 0.125, 1)],
                                 "pkey long, recs long, score double, rank long")
    loaded = export_and_load(recs, str(tmp_path / "text"), str(tmp_path / "table"))
    assert rows_of_spark(loaded) == rows_of_spark(recs)


def test_malformed_recommendation_line_fails(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-0.csv").write_text("1,2,0.5,1\n1,x,0.3,2\n")  # made-up malformed line
    with pytest.raises(Exception):
        read_delimited(spark, str(path), RECOMMENDATION_FILE_SCHEMA, header=False).collect()


def test_a_failed_publish_leaves_the_old_table_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(spark.range(5), path)
    with pytest.raises(Exception):
        publish(spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id")), path)
    assert read_published(spark, path).count() == 5
    assert publish(spark.range(7).repartition(3), path).count() == 7
    assert read_published(spark, path).count() == 7
