"""Stored intermediate tables, token files and connected components shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.session import fresh_path
from sessionrec.sources.tables import read_table as read


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet into the shared work folder and return the stored table.

    Later steps read only the columns they need, and a lost executor costs a
    re-read instead of a recomputation.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of an undirected graph: one row ``(node, component)`` per node with an edge.

    ``component`` is the smallest node id reachable.  Each pass hooks every
    node to the smallest neighbour of its larger neighbours and then of its
    smaller ones, so trees flatten in a logarithmic number of passes.  All
    steps are aggregations and joins; only one checksum row per pass reaches
    the driver.  Null ends and self-links are ignored.
    """
    edges = store(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where((F.col(a).isNotNull()) & (F.col(b).isNotNull()) & (F.col("u") > F.col("v"))).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = store(small, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node")).distinct()
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def smallest_members(nodes: DataFrame, links: DataFrame, member: str) -> DataFrame:
    """``(node, component, component_id)``: each node's component and its smallest ``member``, for every row of ``nodes``.

    ``nodes`` has unique ``node`` ids and ``links`` has ends ``a`` and ``b``.
    ``component`` is a node id, so it tells components apart that have equal or
    no smallest members.
    """
    placed = store(nodes.join(components(links), "node", "left").select(
        "node", member, F.coalesce("component", "node").alias("component")), "placed")
    least = placed.groupBy("component").agg(F.min(member).alias("component_id"))
    return placed.join(least, "component").select("node", "component", "component_id")
