"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are turned onto their principal dimensions and sorted by the cells of a
grid over the leading ones, with cells as wide as the largest distance of a
link.  The sequence is cut into blocks, stored once.  Each pair of blocks is
compared unless their bounding boxes lie further apart than a link.  Tasks read
the stored blocks again for each comparison instead of shuffling a copy for each
pair, so disk use grows with the number of vectors and not with its square.

Equal vectors are one node with a weight, and a pair of blocks returns one row
per linked vector rather than one per pair, so groups of copies cost no more
rows than they have members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionrec.llm.tables import read, smallest_members, store
from sessionrec.session import ship_package

COSINE = 0.95
BLOCK_VECTORS = 1024
GRID_DIMENSIONS = 4
BOX_DIMENSIONS = 12
#: The principal dimensions are found on so many vectors; any rotation gives the same links.
BASIS_VECTORS = 5000


def usable(vector: Column) -> Column:
    """Whether a vector can link: not null, not zero, and all components finite."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                      & F.exists(vector, lambda v: v != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safe for very large and very small components."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of ``width``; shorter vectors are filled up with zeros."""
    out = np.zeros((len(column), width))
    for row, values in zip(out, column, strict=True):
        values = values.values.to_numpy(zero_copy_only=False)
        row[:len(values)] = values
    return out


def principal_dimensions(vectors: DataFrame, width: int) -> np.ndarray:
    """The leading principal dimensions of ``vectors(vector)``, as columns."""
    sample = vectors.orderBy(F.xxhash64("vector")).limit(BASIS_VECTORS).toArrow()["vector"].combine_chunks()
    first = unit(matrix(sample, width)) if len(sample) else np.zeros((1, width))
    return np.linalg.eigh(first.T @ first - len(first) * np.outer(first.mean(0), first.mean(0)))[1][:, ::-1][:, :BOX_DIMENSIONS]


def grid_blocks(nodes: DataFrame, basis: np.ndarray, reach: float, block_vectors: int) -> DataFrame:
    """``nodes`` with a ``vector`` in grid order, cut into blocks.

    A row has the block's ``members``, numbered by ``node``, their vectors as
    bytes, and the bounds ``low0, high0, ...`` of its box.
    """
    width, dimensions = basis.shape
    others = [f for f in nodes.schema.fields if f.name != "vector"]
    cells = min(GRID_DIMENSIONS, dimensions)
    single = nodes.schema["vector"].dataType.elementType == T.FloatType()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = np.floor(unit(matrix(batch.column("vector"), width)) @ basis[:, :cells] / reach).astype(np.int32)
                for i in range(cells):
                    batch = batch.append_column(f"cell{i}", pa.array(cell[:, i]))
                yield batch

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, block_vectors):
                part = batch.slice(at, block_vectors)
                n, x = part.num_rows, matrix(part.column("vector"), width)
                y = unit(x) @ basis
                members = pa.StructArray.from_arrays(
                    [pa.array(np.arange(node, node + n)), *(part.column(f.name) for f in others)], names=["node", *(f.name for f in others)])
                bounds = [pa.array([bound]) for low, high in zip(y.min(0), y.max(0)) for bound in (low, high)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([node]), pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), members),
                     pa.array([x.astype(np.float32 if single else np.float64).tobytes()]), *bounds], names=schema.names)
                node += n

    member = T.StructType([T.StructField("node", T.LongType()), *others])
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("members", T.ArrayType(member)), T.StructField("vectors", T.BinaryType()),
                           *(T.StructField(f"{end}{i}", T.DoubleType()) for i in range(dimensions) for end in ("low", "high"))])
    placed = nodes.mapInArrow(place, T.StructType(nodes.schema.fields + [T.StructField(f"cell{i}", T.IntegerType()) for i in range(cells)]))
    order = [f"cell{i}" for i in range(cells)] + ["key1"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, schema)


def close_blocks(blocks: DataFrame, dimensions: int, reach: float) -> DataFrame:
    """Pairs of blocks, each once and also with itself, whose boxes come within ``reach``; columns are named ``a_`` and ``b_``."""
    a, b = (blocks.select(
        F.col("block").alias(f"{end}_block"), F.col("members.node").alias(f"{end}_node"), F.col("members.weight").alias(f"{end}_weight"),
        F.col("vectors").alias(f"{end}_vectors"), *[F.col(f"{n}{i}").alias(f"{end}_{n}{i}") for i in range(dimensions) for n in ("low", "high")])
        for end in ("a", "b"))
    gaps = [F.greatest(F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"), F.lit(0.0)) for i in range(dimensions)]
    near = (F.col("a_block") <= F.col("b_block")) & (sum((g * g for g in gaps), F.lit(0.0)) <= reach ** 2)
    # Each task reads two parts of the stored blocks; neither side is shuffled or broadcast.
    return a.hint("shuffle_replicate_nl").join(b, near).select([f"{end}_{c}" for end in ("a", "b") for c in ("block", "node", "weight", "vectors")])


def join_blocks(left: dict, right: dict | None, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two blocks, or within one: each linked node, the weight linked with it, and a node of its group."""
    a = left["unit"]
    b = a if right is None else right["unit"]
    linked = a @ b.T >= cosine
    if right is None:
        np.fill_diagonal(linked, False)
    rows, columns = np.divmod(np.flatnonzero(linked), len(b))
    if right is None:
        node, weight = left["node"], left["weight"]
    else:
        node, weight = np.concatenate([left["node"], right["node"]]), np.concatenate([left["weight"], right["weight"]])
        columns += len(a)
    total, group = np.zeros(len(node), np.int64), np.arange(len(node))
    np.add.at(total, rows, weight[columns])
    if right is not None:
        np.add.at(total, columns, weight[rows])
    while len(rows):  # every node takes the least label among its links, until nothing changes
        before = group.copy()
        np.minimum.at(group, rows, before[columns])
        np.minimum.at(group, columns, group[rows])
        group = group[group]
        if (group == before).all():
            break
    found = total > 0
    return node[found], total[found], node[group[found]]


def link_vectors(vectors: DataFrame, cosine: float = COSINE, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Link all pairs in ``vectors(vec_id, embedding)`` with at least this cosine.

    Returns ``vec_id, n_links, component_id`` per row.  Null and zero vectors
    and those with null or non-finite components link with nothing and are
    their own component.  Shorter vectors count as if zeros followed.  A null id
    never names a component that has others, and other columns are not read.
    """
    ship_package(vectors.sparkSession)
    reach = float(np.sqrt(2 - 2 * cosine) + 1e-9)
    single = vectors.schema["embedding"].dataType.elementType == T.FloatType()
    vector = F.col("embedding").cast("array<float>" if single else "array<double>")
    rows = vectors.select("vec_id", F.when(usable(vector), vector).alias("vector")).withColumns(
        {"key1": F.xxhash64("vector"), "key2": F.xxhash64(F.reverse("vector"), F.lit(1))})
    good = rows.where("vector is not null")
    width = good.agg(F.max(F.size("vector"))).first()[0] or 1
    basis = principal_dimensions(good.select("vector"), width)
    distinct = good.groupBy("key1", "key2").agg(
        F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("vec_id"), F.any_value("vector").alias("vector"))
    blocks = store(grid_blocks(distinct, basis, reach, block_vectors), "blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def side(batch: pa.RecordBatch, row: int, end: str) -> dict:
            x = np.frombuffer(batch.column(f"{end}_vectors")[row].as_py(), np.float32 if single else np.float64)
            return {"unit": unit(x.reshape(-1, width).astype(np.float64))} | {
                name: batch.column(f"{end}_{name}")[row].values.to_numpy() for name in ("node", "weight")}

        for batch in batches:
            for row in range(batch.num_rows):
                same = batch.column("a_block")[row] == batch.column("b_block")[row]
                found = join_blocks(side(batch, row, "a"), None if same else side(batch, row, "b"), cosine)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in found], names=["node", "links", "other"])

    links = store(close_blocks(blocks, basis.shape[1], reach).mapInArrow(compare, "node long, links long, other long"), "vector_links")
    nodes = blocks.select(F.inline("members"))
    total = links.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = smallest_members(nodes.select("node", "vec_id"), links.select(F.col("node").alias("a"), F.col("other").alias("b")), "vec_id")
    found = nodes.select("node", "key1", "key2", "weight").join(total, "node", "left").join(grouped, "node").select(
        "key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    return (good.select("vec_id", "key1", "key2").join(found, ["key1", "key2"]).select("vec_id", "n_links", "component_id")
            .union(rows.where("vector is null").select("vec_id", F.lit(0).cast("long"), "vec_id")))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return link_vectors(read(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
