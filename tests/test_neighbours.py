"""Item neighbours against plain counting, and the model's scores of given candidates."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sessionrec.model import scoring as sc
from sessionrec.plans.logs import interactions
from sessionrec.plans.saved_model import neighbour_candidates, saved_model, two_stage_recommendations


def test_given_candidates_score_as_among_all_items(spark, small_dir):
    model, log = saved_model(spark, small_dir), interactions(spark, small_dir)
    best = sc.next_item_recommendations(model, log, 5).collect()
    wanted = spark.createDataFrame([(r["SessionId"], r["item_idx"]) for r in best for _ in range(2)] + [(-5, 0), (best[0]["SessionId"], -1)],
                                   "SessionId long, item_idx int")
    got = {(r["SessionId"], r["item_idx"]): r["score"] for r in sc.score_candidates(model, log, wanted).collect()}
    assert got == pytest.approx({(r["SessionId"], r["item_idx"]): r["score"] for r in best})


def test_candidates_are_dealt_by_their_number(spark):
    viewed = spark.range(400).selectExpr("id as SessionId", "explode(sequence(0, 9)) as item_idx")
    near = spark.range(10).selectExpr("id as item_idx", "explode(sequence(0, 4)) as recs")
    dealt = neighbour_candidates(viewed, near, 5, task_candidates=500)
    tasks = dealt.selectExpr("SessionId", "spark_partition_id() as task").groupBy("task").agg(
        F.count("*").alias("rows"), F.collect_set("SessionId").alias("sessions")).collect()
    assert sum(t["rows"] for t in tasks) == 400 * 10 * 5
    assert max(t["rows"] for t in tasks) < 4 * 500
    assert sum(len(t["sessions"]) for t in tasks) == 400  # each session lies in one task
