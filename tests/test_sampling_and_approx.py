"""Negative sampling and approximate statistics against exact counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sessionrec.operators import approx as ap
from sessionrec.plans.logs import interactions


def test_approx_dataset_stats_within_five_percent(spark, medium_dir):
    log = interactions(spark, medium_dir)
    est = ap.approx_dataset_stats(log).first()
    exact = log.agg(F.count(F.lit(1)), F.count_distinct("SessionId"), F.count_distinct("ItemId")).first()
    assert est["events"] == exact[0]
    assert abs(est["sessions"] - exact[1]) <= 0.05 * exact[1]
    assert abs(est["items"] - exact[2]) <= 0.05 * exact[2]


def test_approx_popular_items_bounds(spark, medium_dir):
    log = interactions(spark, medium_dir)
    total = log.count()
    exact = log.groupBy("ItemId").count().toPandas().set_index("ItemId")["count"]
    got = ap.approx_popular_items(log, 0.01).toPandas().set_index("ItemId")["support"]
    must = set(exact[exact >= 0.01 * total].index)
    assert must <= set(got.index)
    assert all(exact[i] >= 0.005 * total for i in got.index)
    assert all(abs(got[i] - exact[i]) <= 0.005 * total for i in got.index)
