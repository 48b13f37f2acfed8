"""Clickstream operators: from raw hits to clean, qualifying product views.

The hot spots of a real clickstream are untracked traffic under one session id
and bots reloading the same pages.  Every step here is either a narrow filter
or an aggregation whose partial (map-side) phase collapses such repeats before
anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionrec.functions import keys

# Default reference date of the twelve-month look-back.
DEFAULT_AS_OF = "2025-06-30"
# Text that marks a product page; matched anywhere in the path, case-sensitive.
PRODUCT_PAGE_PATTERN = "/product"
# Bounds on the number of distinct products of a qualifying visit.
MIN_PRODUCTS, MAX_PRODUCTS = 2, 20


def _as_of(as_of: str | dt.date | None) -> Column:
    return F.to_date(F.lit(str(as_of or DEFAULT_AS_OF)))


def recent_events(events: DataFrame, as_of: str | dt.date | None = None, months: int = 12) -> DataFrame:
    """Hits whose event_date lies from ``as_of`` minus ``months`` (month-end clamped) to ``as_of``."""
    end = _as_of(as_of)
    return events.where(F.col("event_date").between(F.add_months(end, -months), end))


def product_page_events(events: DataFrame, pattern: str = PRODUCT_PAGE_PATTERN) -> DataFrame:
    """Hits whose page path is non-null and contains ``pattern`` (unanchored, case-sensitive)."""
    path = F.col("page_path_info.page_path")
    return events.where(path.isNotNull() & path.contains(pattern))


def with_items_and_params(events: DataFrame) -> DataFrame:
    """Hits with at least one item and one event parameter.

    Equivalent to unnesting both arrays and de-duplicating, without the blow-up.
    """
    return events.where((F.size("items") > 0) & (F.size("event_params") > 0))


def viewed_products(events: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """The narrow rows shared by every label job: one per kept hit.

    Carries the visit key, the minute label and both spellings of the brand
    and product segments (spaces kept and spaces removed).
    """
    kept = with_items_and_params(product_page_events(recent_events(events, as_of)))
    level2 = F.col("page_path_info.page_path_level_2")
    level3 = F.col("page_path_info.page_path_level_3")
    return kept.select(
        keys.visit_id(F.col("ga_session_id")).alias("visit_id"),
        keys.minute_label(F.col("event_timestamp")).alias("vtime"),
        keys.normalize_segment(level2, strip_spaces=False).alias("brand_spaced"),
        keys.normalize_segment(level3, strip_spaces=False).alias("product_spaced"),
        keys.normalize_segment(level2, strip_spaces=True).alias("brand"),
        keys.normalize_segment(level3, strip_spaces=True).alias("product"),
    )


def clean_views(viewed: DataFrame, strip_spaces: bool = True) -> DataFrame:
    """One row per (visit_id, vtime, product_key) whose brand and product are valid."""
    brand = F.col("brand") if strip_spaces else F.col("brand_spaced")
    product = F.col("product") if strip_spaces else F.col("product_spaced")
    return (viewed.where(keys.is_valid_brand(brand) & keys.is_valid_product(product))
            .select("visit_id", "vtime", keys.product_key(brand, product).alias("product_key"))
            .distinct())


def session_products(views: DataFrame) -> DataFrame:
    """One row per distinct (visit_id, product_key): the minute plays no part."""
    return views.select("visit_id", "product_key").distinct()


def qualifying_sessions(views: DataFrame, lo: int = MIN_PRODUCTS, hi: int = MAX_PRODUCTS) -> DataFrame:
    """Visits with ``lo`` to ``hi`` distinct products, ends included; null visits form one visit."""
    return (session_products(views)
            .groupBy("visit_id").agg(F.count(F.lit(1)).alias("products"))
            .where(F.col("products").between(lo, hi)))


def keep_sessions(views: DataFrame, sessions: DataFrame) -> DataFrame:
    """Views of the given visits only; a semi-join, so each view appears at most once."""
    return views.join(sessions.select("visit_id"), "visit_id", "left_semi").select(*views.columns)


def visit_id_collisions(events: DataFrame) -> DataFrame:
    """Visit keys produced by two or more distinct non-null raw session ids."""
    per_raw = (events.where(F.col("ga_session_id").isNotNull())
               .groupBy("ga_session_id").agg(F.count(F.lit(1)).alias("hits")))
    return (per_raw.withColumn("visit_id", keys.visit_id(F.col("ga_session_id")))
            .groupBy("visit_id")
            .agg(F.count(F.lit(1)).alias("raw_ids"), F.sum("hits").alias("hits"),
                 F.min("ga_session_id").alias("first_raw"))
            .where(F.col("raw_ids") >= 2))
