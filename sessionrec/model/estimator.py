"""Spark ML interface to the next-item model.

``SessionRecommender`` is an Estimator: ``fit`` on a (session, item, time)
log returns a ``SessionRecommenderModel`` whose ``transform`` gives the top-k
next items of every session of a log.  ``NextItemEvaluator`` turns the ranks of
true next items (``SessionRecommenderModel.target_ranks``) into Recall@k or
MRR@k.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasSeed
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.model import scoring as sc
from sessionrec.model import training as tr
from sessionrec.model.saved import SessionModel


class _LogParams(Params):
    sessionCol = Param(Params._dummy(), "sessionCol", "session column", TypeConverters.toString)
    itemCol = Param(Params._dummy(), "itemCol", "item column", TypeConverters.toString)
    timeCol = Param(Params._dummy(), "timeCol", "time column", TypeConverters.toString)
    k = Param(Params._dummy(), "k", "number of recommendations per session", TypeConverters.toInt)

    def _log(self, dataset: DataFrame) -> DataFrame:
        return dataset.select(F.col(self.getOrDefault(self.sessionCol)).cast("long").alias("SessionId"),
                              F.col(self.getOrDefault(self.itemCol)).cast("string").alias("ItemId"),
                              F.col(self.getOrDefault(self.timeCol)).cast("double").alias("Time"))


class SessionRecommender(Estimator, _LogParams, HasSeed):
    """Trains the recurrent next-item model across the cluster."""

    modelParams = Param(Params._dummy(), "modelParams", "model parameters (layers, loss, batch_size, ...)",
                        TypeConverters.identity)
    numShards = Param(Params._dummy(), "numShards", "training shards",
                      TypeConverters.identity)

    def __init__(self, sessionCol: str = "SessionId", itemCol: str = "ItemId", timeCol: str = "Time",
                 k: int = 20, modelParams: dict | None = None, numShards: int = tr.DEFAULT_SHARDS, seed: int = 42):
        super().__init__()
        self._setDefault(sessionCol="SessionId", itemCol="ItemId", timeCol="Time", k=20, modelParams={},
                         numShards=tr.DEFAULT_SHARDS, seed=42)
        self._set(sessionCol=sessionCol, itemCol=itemCol, timeCol=timeCol, k=k, modelParams=modelParams or {},
                  numShards=numShards, seed=seed)

    def _fit(self, dataset: DataFrame) -> "SessionRecommenderModel":
        result = tr.fit(self._log(dataset), self.getOrDefault(self.modelParams), self.getOrDefault(self.seed),
                        self.getOrDefault(self.numShards))
        model = SessionRecommenderModel(result.model)
        return self._copyValues(model)


class SessionRecommenderModel(Model, _LogParams):
    """A fitted model: ``transform`` recommends the top-k next items of every session."""

    def __init__(self, model: SessionModel | None = None):
        super().__init__()
        self._setDefault(sessionCol="SessionId", itemCol="ItemId", timeCol="Time", k=20)
        self.model = model

    @property
    def history(self) -> list[dict]:
        return self.model.history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return sc.next_item_recommendations(self.model, self._log(dataset), self.getOrDefault(self.k))

    def target_ranks(self, dataset: DataFrame) -> DataFrame:
        return sc.target_ranks(self.model, self._log(dataset))

    def save(self, path: str) -> str:
        return self.model.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SessionRecommenderModel":
        return cls(SessionModel.load(spark, path))


class NextItemEvaluator(Evaluator):
    """Recall@k or MRR@k over a table of true-next-item ranks (larger is better)."""

    metricName = Param(Params._dummy(), "metricName", "recall or mrr", TypeConverters.toString)
    cutoff = Param(Params._dummy(), "cutoff", "rank cutoff k", TypeConverters.toInt)
    rankCol = Param(Params._dummy(), "rankCol", "rank column", TypeConverters.toString)

    def __init__(self, metricName: str = "recall", cutoff: int = 20, rankCol: str = "rank_conservative"):
        super().__init__()
        self._setDefault(metricName="recall", cutoff=20, rankCol="rank_conservative")
        self._set(metricName=metricName, cutoff=cutoff, rankCol=rankCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        metric = self.getOrDefault(self.metricName)
        if metric not in ("recall", "mrr"):
            raise ValueError(f"unknown metric '{metric}'; use recall or mrr")
        row = sc.recall_mrr(dataset, [self.getOrDefault(self.cutoff)], self.getOrDefault(self.rankCol)).first()
        return float(row[metric]) if row else 0.0

    def isLargerBetter(self) -> bool:
        return True
