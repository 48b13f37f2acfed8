"""The next-item model as Spark tables: item table, recurrent weights, parameters.

``items``      item_idx int, ItemId string, support bigint, vector array<float>, bias float, and
               ``input array<float>`` where items enter the first layer by other values than ``vector``
``weights``    matrix string, row_idx int, vals array<float>   (W_ir ... b_hn)
``params``     name string, value string

A saved model lies in a folder of its own for every save; the newest complete
one counts, so a save that stops halfway leaves the model before it as it was.

The item table grows with the catalogue and stays a DataFrame.  Scoring jobs
that need every item in a task read it in blocks whose size is checked before
each block is broadcast, so a vocabulary larger than the broadcast budget is
scored in several passes instead of failing or overflowing memory.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionrec.model.gru import Recurrent, layers_from_named
from sessionrec.sources.tables import name_version, newest_version

# Largest item block broadcast to every task, in bytes (vectors and bias as float64).
DEFAULT_BLOCK_BYTES = 256 * 1024 * 1024

ITEMS_SCHEMA = T.StructType([
    T.StructField("item_idx", T.IntegerType()),
    T.StructField("ItemId", T.StringType()),
    T.StructField("support", T.LongType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("bias", T.FloatType()),
])
WEIGHTS_SCHEMA = T.StructType([
    T.StructField("matrix", T.StringType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("vals", T.ArrayType(T.FloatType())),
])
_PARTS = ("items", "weights", "params")
_MANIFEST = "_manifest.json"


def _plain(value):
    """JSON form of NumPy scalars and arrays."""
    if hasattr(value, "tolist"):
        return value.tolist()
    raise TypeError(f"cannot store parameter value {value!r}")


@dataclass
class ItemBlock:
    lo: int
    hi: int
    broadcast: object  # Broadcast of dict(V=(n, E) float64, b=(n,), support=(n,))


@dataclass
class SessionModel:
    """A fitted or loaded model.  ``failed`` marks a model whose training diverged."""

    items: DataFrame
    recurrent: dict[str, np.ndarray]
    params: dict = field(default_factory=dict)
    failed: bool = False
    history: list[dict] = field(default_factory=list)
    labels: dict[str, DataFrame] = field(default_factory=dict)

    # ------------------------------------------------------------ construction

    @staticmethod
    def weights_from_table(weights: DataFrame) -> dict[str, np.ndarray]:
        """Recurrent matrices from (matrix, row_idx, vals) rows; copies of a row count once."""
        rows = weights.select("matrix", "row_idx", "vals").distinct().collect()
        by_name: dict[str, dict[int, list[float]]] = {}
        for r in rows:
            by_name.setdefault(r["matrix"], {})[int(r["row_idx"])] = list(r["vals"])
        out = {}
        for name, rows_ in by_name.items():
            n = max(rows_) + 1
            if sorted(rows_) != list(range(n)):
                raise ValueError(f"matrix {name} has gaps in its rows")
            out[name] = np.array([rows_[i] for i in range(n)], dtype=np.float64)
        layers_from_named(out)
        return out

    @classmethod
    def from_tables(cls, items: DataFrame, weights: DataFrame, params: dict | None = None) -> "SessionModel":
        columns = [*ITEMS_SCHEMA.fieldNames(), *(c for c in items.columns if c == "input")]
        return cls(items=items.select(*columns), recurrent=cls.weights_from_table(weights),
                   params=dict(params or {}))

    @property
    def spark(self) -> SparkSession:
        return self.items.sparkSession

    def layers(self) -> list[Recurrent]:
        return layers_from_named(self.recurrent)

    @property
    def hidden(self) -> int:
        """Width of the last layer, and so of the item vectors."""
        return self.layers()[-1].hidden

    @property
    def input_column(self) -> str:
        return "input" if "input" in self.items.columns else "vector"

    def weights_table(self) -> DataFrame:
        rows = []
        for name, matrix in self.recurrent.items():
            m = np.atleast_2d(matrix)
            rows.extend((name, i, [float(v) for v in m[i]]) for i in range(m.shape[0]))
        return self.spark.createDataFrame(rows, WEIGHTS_SCHEMA)

    # ------------------------------------------------------------ checks

    def has_nan(self) -> bool:
        if any(np.isnan(v).any() for v in self.recurrent.values()):
            return True
        bad = self.items.where(F.exists("vector", F.isnan) | F.exists(self.input_column, F.isnan) | F.isnan("bias")).limit(1).count()
        return bad > 0

    def require_usable(self) -> None:
        """Refuse a model whose training failed or whose weights hold NaN."""
        if self.failed:
            raise ValueError("the model failed during training (its loss became NaN); refusing to use it")
        if self.has_nan():
            raise ValueError("the model's weights hold NaN; refusing to use it")

    # ------------------------------------------------------------ item blocks

    def item_bytes(self) -> int:
        """Size of all vectors and biases as float64."""
        return 8 * (self.items.agg(F.sum(F.size("vector") + F.size(self.input_column) + 2)).first()[0] or 0)

    def item_ranges(self, max_bytes: int = DEFAULT_BLOCK_BYTES) -> list[tuple[int, int]]:
        """item_idx ranges whose vectors and biases fit in ``max_bytes`` each."""
        n, top = self.items.agg(F.count(F.lit(1)), F.max("item_idx")).first()
        if not n:
            return []
        if top != n - 1:
            raise ValueError("item_idx must number the items 0..n-1 without gaps")
        per_block = max(1, int(max_bytes // ((self.hidden + 2) * 8)))
        return [(lo, min(n, lo + per_block)) for lo in range(0, n, per_block)]

    def broadcast_block(self, lo: int, hi: int) -> ItemBlock:
        """Broadcast the items lo..hi-1 (a range from ``item_ranges``, so its size is checked)."""
        width = self.hidden
        tbl = (self.items.where(F.col("item_idx").between(lo, hi - 1))
               .select("item_idx", "vector", "bias", "support").toArrow())
        order = np.argsort(tbl.column("item_idx").to_numpy())
        V = np.asarray(tbl.column("vector").combine_chunks().flatten().to_numpy(), dtype=np.float64)
        V = V.reshape(len(order), width)[order]
        arrays = dict(V=V, b=tbl.column("bias").to_numpy().astype(np.float64)[order],
                      support=tbl.column("support").to_numpy().astype(np.float64)[order])
        return ItemBlock(lo, hi, self.spark.sparkContext.broadcast(arrays))

    # ------------------------------------------------------------ storage

    def save(self, path: str) -> str:
        """Write parameters, item table, weights and labels as a new version, and then name it in ``path/versions``."""
        spark, version = self.spark, f"version-{uuid.uuid4().hex}"
        self.items.write.parquet(f"{path}/{version}/items")
        self.weights_table().write.parquet(f"{path}/{version}/weights")
        params = dict(self.params, failed=bool(self.failed))
        (spark.createDataFrame([(k, json.dumps(v, default=_plain)) for k, v in sorted(params.items())],
                               "name string, value string")
         .write.parquet(f"{path}/{version}/params"))
        for name, df in self.labels.items():
            df.write.parquet(f"{path}/{version}/labels/{name}")
        manifest = {"parts": list(_PARTS), "labels": sorted(self.labels), "hidden": self.hidden}
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1).write.text(f"{path}/{version}/{_MANIFEST}")
        name_version(spark, path, version)
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SessionModel":
        """Load the newest complete save; without one this fails with a clear error."""
        try:
            path = f"{path}/{newest_version(spark, path)}"
            manifest = json.loads(spark.read.text(f"{path}/{_MANIFEST}").first()[0])
        except Exception as exc:
            raise ValueError(f"no complete model at {path}: the manifest is missing") from exc
        parts = {}
        for part in manifest["parts"]:
            try:
                parts[part] = spark.read.parquet(f"{path}/{part}")
            except Exception as exc:
                raise ValueError(f"the model at {path} is incomplete: '{part}' is missing") from exc
        params = {r["name"]: json.loads(r["value"]) for r in parts["params"].collect()}
        failed = bool(params.pop("failed", False))
        labels = {name: spark.read.parquet(f"{path}/labels/{name}") for name in manifest.get("labels", [])}
        model = cls(items=parts["items"], recurrent=cls.weights_from_table(parts["weights"]), params=params,
                    failed=failed, labels=labels)
        if model.hidden != manifest["hidden"]:
            raise ValueError(f"the model at {path} is inconsistent: weights of width {model.hidden}")
        return model
