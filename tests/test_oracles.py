"""Every job with a reference statement matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import compare, duck
from sessionrec.plans import labels, logs
from sessionrec.streaming import streams

LABEL_JOBS = ["recent_events", "product_page_events", "events_with_items_and_params", "visit_ids", "path_segments",
              "minute_labels", "clean_product_views", "qualifying_sessions", "keep_qualifying_views",
              "session_products", "visit_id_collisions", "latest_catalog_snapshot", "valid_catalog_keys",
              "active_catalog_products", "catalog_product_keys", "product_labels", "unblocked_products",
              "unmatched_click_products", "session_labels", "training_rows", "product_label_changes"]
LOG_JOBS = ["parse_minute_labels", "min_item_support", "min_session_length", "preprocess_training_export",
            "preprocess_numeric_log", "seed_items", "read_interaction_log", "item_support", "session_summary",
            "dataset_stats", "time_split", "tuning_split", "item_vocabulary", "index_items", "session_sequences",
            "next_item_pairs", "sampling_distribution", "approx_popular_items", "item_neighbour_recommendations"]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", LABEL_JOBS)
def test_label_job(spark, folder, con, name):
    ok, msg = compare(getattr(labels, name)(spark, folder), con, getattr(labels, name.upper() + "_SQL"))
    assert ok, msg


@pytest.mark.parametrize("name", LOG_JOBS)
def test_log_job(spark, folder, con, name):
    ok, msg = compare(getattr(logs, name)(spark, folder), con, getattr(logs, name.upper() + "_SQL"))
    assert ok, msg


def test_streams_match_batch(spark, folder, con):
    ok, msg = compare(streams.stream_clean_product_views(spark, folder), con, labels.CLEAN_PRODUCT_VIEWS_SQL)
    assert ok, msg
    ok, msg = compare(streams.stream_item_support(spark, folder), con, logs.ITEM_SUPPORT_SQL)
    assert ok, msg


def test_popularity_baseline(spark, folder, con):
    from sessionrec.plans import training
    ok, msg = compare(training.popularity_baseline(spark, folder), con, training.POPULARITY_BASELINE_SQL)
    assert ok, msg


@pytest.mark.parametrize("name", ["session_states", "target_ranks", "evaluate_saved_model", "score_next_items",
                                  "next_item_recommendations", "top_k_item_recommendations",
                                  "publish_recommendations", "recommendation_file_roundtrip",
                                  "cross_entropy_loss", "bpr_max_loss"])
def test_saved_model_job(spark, folder, con, name):
    from sessionrec.plans import saved_model

    ok, msg = compare(getattr(saved_model, name)(spark, folder), con, getattr(saved_model, name.upper() + "_SQL"))
    assert ok, msg
