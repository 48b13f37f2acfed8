"""Label jobs: clickstream and catalog to the product and session dictionaries
and the labelled training rows.

Each public function takes the session and the folder of input tables and
returns a DataFrame.  The jobs that must persist a table write it under the
shared work folder (or a given location) and return the stored table.

The ``*_SQL`` constants state, in DuckDB's dialect over the same tables, what
each job returns; the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.functions import keys
from sessionrec.operators import catalog as cat
from sessionrec.operators import clickstream as cs
from sessionrec.operators.ids import dense_ids
from sessionrec.session import materialize, standing_path
from sessionrec.sources.tables import publish, read_table

DEFAULT_AS_OF = cs.DEFAULT_AS_OF


# ---------------------------------------------------------------- clickstream filters

def recent_events(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hits of the twelve months up to ``as_of``, judged by event_date alone."""
    return cs.recent_events(read_table(spark, folder, "ga_events"), as_of)


def product_page_events(spark: SparkSession, folder: str) -> DataFrame:
    """Hits whose path contains '/product', case-sensitive and unanchored."""
    return cs.product_page_events(read_table(spark, folder, "ga_events"))


def events_with_items_and_params(spark: SparkSession, folder: str) -> DataFrame:
    """Hits carrying at least one item and one event parameter, one row per input row."""
    return cs.with_items_and_params(read_table(spark, folder, "ga_events"))


def visit_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The visit key of every distinct raw session id (a null id included once)."""
    events = read_table(spark, folder, "ga_events")
    return (events.select("ga_session_id").distinct()
            .withColumn("visit_id", keys.visit_id(F.col("ga_session_id"))))


def path_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Both spellings of every distinct brand/product segment pair, and their validity."""
    events = read_table(spark, folder, "ga_events")
    pairs = events.select(F.col("page_path_info.page_path_level_2").alias("page_path_level_2"),
                          F.col("page_path_info.page_path_level_3").alias("page_path_level_3")).distinct()
    l2, l3 = F.col("page_path_level_2"), F.col("page_path_level_3")
    out = pairs.select(
        l2, l3,
        keys.normalize_segment(l2, strip_spaces=False).alias("brand_spaced"),
        keys.normalize_segment(l3, strip_spaces=False).alias("product_spaced"),
        keys.normalize_segment(l2, strip_spaces=True).alias("brand"),
        keys.normalize_segment(l3, strip_spaces=True).alias("product"),
    )
    return out.select(
        "*",
        (keys.is_valid_brand(F.col("brand_spaced")) & keys.is_valid_product(F.col("product_spaced")))
        .alias("valid_spaced"),
        (keys.is_valid_brand(F.col("brand")) & keys.is_valid_product(F.col("product"))).alias("valid"),
    )


def minute_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest UTC minute label of every distinct hit time."""
    events = read_table(spark, folder, "ga_events")
    return (events.select("event_timestamp").distinct()
            .withColumn("vtime", keys.minute_label(F.col("event_timestamp"))))


def visit_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Visit keys that two or more raw session id spellings collapse into."""
    return cs.visit_id_collisions(read_table(spark, folder, "ga_events"))


# ---------------------------------------------------------------- clean views

def _viewed(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    return cs.viewed_products(read_table(spark, folder, "ga_events"), as_of)


def clean_product_views(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                        out: str | None = None) -> DataFrame:
    """The cleaned views, written once as a narrow table for the label and training jobs."""
    views = cs.clean_views(_viewed(spark, folder, as_of), strip_spaces=True)
    return publish(views, out or standing_path(spark, "clean_product_views", folder))


def qualifying_sessions(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Visits with 2 to 20 distinct valid products, counted before any catalog join."""
    views = cs.clean_views(_viewed(spark, folder, as_of), strip_spaces=True)
    return cs.qualifying_sessions(views)


def keep_qualifying_views(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean views of qualifying visits only."""
    views = materialize(cs.clean_views(_viewed(spark, folder, as_of), strip_spaces=True))
    return cs.keep_sessions(views, cs.qualifying_sessions(views))


def session_products(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct valid (visit, product) pairs in the spelling that keeps spaces."""
    views = cs.clean_views(_viewed(spark, folder, as_of), strip_spaces=False)
    return cs.session_products(views)


# ---------------------------------------------------------------- catalog

def latest_catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the current catalog, the greatest snapshot suffix."""
    return cat.latest_snapshot(read_table(spark, folder, "catalog_snapshots"))


def valid_catalog_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose brand and product codes are well formed."""
    return cat.valid_keys(read_table(spark, folder, "catalog_snapshots"))


def active_catalog_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows that are neither withdrawn nor internal, and have a status."""
    return cat.active_products(read_table(spark, folder, "catalog_snapshots"))


def catalog_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog product key of every catalog row."""
    catalog = read_table(spark, folder, "catalog_snapshots")
    return cat.with_product_id(catalog).select("snapshot", "key_brand", "key_product", "product_id")


def build_product_labels(catalog: DataFrame) -> DataFrame:
    """Valid, active products of the current snapshot, numbered 1.. by product_id."""
    current = cat.latest_snapshot(catalog)
    products = (cat.with_product_id(cat.active_products(cat.valid_keys(current)))
                .select("product_id").distinct())
    return dense_ids(products, [F.col("product_id").asc()], "pid")


def product_labels(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The product dictionary, written as a table that replaces the old one."""
    labels = build_product_labels(read_table(spark, folder, "catalog_snapshots"))
    return publish(labels, out or standing_path(spark, "product_labels", folder))


def unblocked_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dictionary without block-listed ids; numbers keep their gaps."""
    labels = build_product_labels(read_table(spark, folder, "catalog_snapshots"))
    return cat.exclude_products(labels, read_table(spark, folder, "blocked_products"))


def product_label_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products that entered or left the product dictionary with each catalog snapshot after the first."""
    catalog = read_table(spark, folder, "catalog_snapshots")
    snapshots = materialize(dense_ids(catalog.select("snapshot").distinct(), [F.col("snapshot").asc()], "n"))
    held = (cat.with_product_id(cat.active_products(cat.valid_keys(catalog))).select("snapshot", "product_id").distinct()
            .join(snapshots, "snapshot"))
    # Each product is noted as present in its snapshot and as known before the next one.
    noted = held.select("product_id", F.explode(F.array(
        F.struct("n", F.lit(1).alias("now")), F.struct((F.col("n") + 1).alias("n"), F.lit(0).alias("now")))).alias("at"))
    changed = noted.groupBy("at.n", "product_id").agg(F.min("at.now").alias("low"), F.max("at.now").alias("high")).where("low = high and n > 1")
    return changed.join(snapshots, "n").select("snapshot", "product_id", F.when(F.col("high") == 1, "added").otherwise("removed").alias("change"))


def unmatched_click_products(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Valid clicked product keys with no current product label, with view and visit counts."""
    views = cs.clean_views(_viewed(spark, folder, as_of), strip_spaces=True)
    labels = build_product_labels(read_table(spark, folder, "catalog_snapshots"))
    unmatched = views.join(labels.select(F.col("product_id").alias("product_key")), "product_key", "left_anti")
    return unmatched.groupBy("product_key").agg(F.count(F.lit(1)).alias("views"),
                                                  F.count_distinct("visit_id").alias("visits"))


# ---------------------------------------------------------------- session labels and training rows

def build_session_labels(spaced_views: DataFrame) -> DataFrame:
    """Qualifying visits (spaced spelling) numbered 1.. by visit key, a null visit last."""
    visits = cs.qualifying_sessions(spaced_views).select(F.col("visit_id").alias("fvisit_id"))
    return dense_ids(visits, [F.col("fvisit_id").asc_nulls_last()], "uid")


def session_labels(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                   out: str | None = None) -> DataFrame:
    """The session dictionary, written as a table that replaces the old one."""
    spaced = cs.clean_views(_viewed(spark, folder, as_of), strip_spaces=False)
    return publish(build_session_labels(spaced), out or standing_path(spark, "session_labels", folder))


def build_training_rows(views: DataFrame, product_dictionary: DataFrame, session_dictionary: DataFrame) -> DataFrame:
    """Qualifying clean views with session and product labels; unmatched rows vanish."""
    kept = cs.keep_sessions(views, cs.qualifying_sessions(views))
    return (kept.join(product_dictionary.select(F.col("product_id").alias("product_key"), "pid"), "product_key")
            .join(session_dictionary.select(F.col("fvisit_id").alias("visit_id"), F.col("uid").alias("SessionId")),
                  "visit_id")
            .select("vtime", "SessionId", F.col("pid").alias("uid")))


def label_tables(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                 out: str | None = None) -> dict[str, DataFrame]:
    """Product labels, session labels and training rows, built in one run and written as tables.

    The clickstream is scanned once: the distinct narrow viewed rows carrying
    both key spellings are materialised and feed both label sets.
    """
    base = out or standing_path(spark, "labels", folder)
    # Repeats of a (visit, minute, segments) row add nothing to either spelling's
    # distinct views; dropping them first keeps the stored rows small.
    viewed = materialize(_viewed(spark, folder, as_of).distinct())
    products = publish(build_product_labels(read_table(spark, folder, "catalog_snapshots")), f"{base}/product_labels")
    sessions = publish(build_session_labels(cs.clean_views(viewed, strip_spaces=False)), f"{base}/session_labels")
    unblocked = cat.exclude_products(products, read_table(spark, folder, "blocked_products"))
    rows = build_training_rows(cs.clean_views(viewed, strip_spaces=True), unblocked, sessions)
    rows = publish(rows.orderBy("SessionId", "vtime"), f"{base}/training_rows")
    return {"product_labels": products, "session_labels": sessions, "training_rows": rows}


def training_rows(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Labelled training rows: one per session, minute and product."""
    return label_tables(spark, folder, as_of, out)["training_rows"]


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Normalised segment in DuckDB: its upper() lacks the full Unicode mapping of
# 'ß', which Spark (and the Unicode standard) upper-case to 'SS'.
def _seg(col: str, strip: bool) -> str:
    out = f"replace(replace(upper(regexp_replace({col}, '^/|/$', '', 'g')), 'ẞ', 'SS'), '-', '_')"
    return f"replace({out}, ' ', '')" if strip else out


def _valid(brand: str, product: str) -> str:
    return (f"({brand} IS NOT NULL AND {brand} <> '' AND NOT regexp_matches({brand}, '[^a-zA-Z]') "
            f"AND {product} IS NOT NULL AND {product} <> '' AND NOT regexp_matches({product}, '[^a-zA-Z0-9_]'))")


_FILTERED_HITS = """
  SELECT * FROM ga_events
  WHERE event_date BETWEEN CAST(DATE '{as_of}' - INTERVAL 12 MONTH AS DATE) AND DATE '{as_of}'
    AND page_path_info.page_path IS NOT NULL AND contains(page_path_info.page_path, '/product')
    AND len(items) > 0 AND len(event_params) > 0
"""

_VISIT = "'GA' || regexp_replace(CAST(ga_session_id AS VARCHAR), '[-.]', '', 'g')"
_VTIME = "strftime(make_timestamp(((event_timestamp + 30000000) // 60000000) * 60000000), '%Y-%m-%d_%H_%M')"


def _clean_views_sql(strip: bool, as_of: str = DEFAULT_AS_OF) -> str:
    b = _seg("page_path_info.page_path_level_2", strip)
    p = _seg("page_path_info.page_path_level_3", strip)
    return f"""
  SELECT DISTINCT {_VISIT} AS visit_id, {_VTIME} AS vtime, {b} || '_' || {p} AS product_key
  FROM ({_FILTERED_HITS.format(as_of=as_of)}) h
  WHERE {_valid(b, p)}
"""


RECENT_EVENTS_SQL = f"""
SELECT * FROM ga_events
WHERE event_date BETWEEN CAST(DATE '{DEFAULT_AS_OF}' - INTERVAL 12 MONTH AS DATE) AND DATE '{DEFAULT_AS_OF}'
"""

PRODUCT_PAGE_EVENTS_SQL = """
SELECT * FROM ga_events
WHERE page_path_info.page_path IS NOT NULL AND contains(page_path_info.page_path, '/product')
"""

EVENTS_WITH_ITEMS_AND_PARAMS_SQL = """
SELECT * FROM ga_events WHERE len(items) > 0 AND len(event_params) > 0
"""

VISIT_IDS_SQL = f"""
SELECT ga_session_id, {_VISIT} AS visit_id FROM (SELECT DISTINCT ga_session_id FROM ga_events)
"""

PATH_SEGMENTS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT page_path_info.page_path_level_2 AS l2, page_path_info.page_path_level_3 AS l3 FROM ga_events
), segs AS (
  SELECT l2 AS page_path_level_2, l3 AS page_path_level_3,
         {_seg('l2', False)} AS brand_spaced, {_seg('l3', False)} AS product_spaced,
         {_seg('l2', True)} AS brand, {_seg('l3', True)} AS product
  FROM pairs
)
SELECT *, coalesce({_valid('brand_spaced', 'product_spaced')}, false) AS valid_spaced,
          coalesce({_valid('brand', 'product')}, false) AS valid
FROM segs
"""

MINUTE_LABELS_SQL = f"""
SELECT event_timestamp, {_VTIME} AS vtime FROM (SELECT DISTINCT event_timestamp FROM ga_events)
"""

CLEAN_PRODUCT_VIEWS_SQL = _clean_views_sql(strip=True)

QUALIFYING_SESSIONS_SQL = f"""
SELECT visit_id, CAST(count(DISTINCT product_key) AS BIGINT) AS products
FROM ({CLEAN_PRODUCT_VIEWS_SQL}) v GROUP BY visit_id
HAVING count(DISTINCT product_key) BETWEEN 2 AND 20
"""

KEEP_QUALIFYING_VIEWS_SQL = f"""
SELECT v.* FROM ({CLEAN_PRODUCT_VIEWS_SQL}) v
WHERE v.visit_id IN (SELECT visit_id FROM ({QUALIFYING_SESSIONS_SQL}) q WHERE visit_id IS NOT NULL)
"""

SESSION_PRODUCTS_SQL = f"""
SELECT DISTINCT visit_id, product_key FROM ({_clean_views_sql(strip=False)}) v
"""

VISIT_ID_COLLISIONS_SQL = f"""
SELECT {_VISIT} AS visit_id, CAST(count(DISTINCT ga_session_id) AS BIGINT) AS raw_ids,
       CAST(count(*) AS BIGINT) AS hits, min(ga_session_id) AS first_raw
FROM ga_events WHERE ga_session_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT ga_session_id) >= 2
"""

LATEST_CATALOG_SNAPSHOT_SQL = """
SELECT * FROM catalog_snapshots WHERE snapshot = (SELECT max(snapshot) FROM catalog_snapshots)
"""

VALID_CATALOG_KEYS_SQL = f"""
SELECT * FROM catalog_snapshots WHERE {_valid('key_brand', 'key_product')}
"""

ACTIVE_CATALOG_PRODUCTS_SQL = """
SELECT * FROM catalog_snapshots WHERE upper(key_product_status) NOT IN ('WITHDRAWN', 'INTERNAL')
"""

CATALOG_PRODUCT_KEYS_SQL = """
SELECT snapshot, key_brand, key_product, key_brand || '_' || replace(upper(key_product), 'ẞ', 'SS') AS product_id
FROM catalog_snapshots
"""

PRODUCT_LABELS_SQL = f"""
SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS pid FROM (
  SELECT DISTINCT key_brand || '_' || upper(key_product) AS product_id
  FROM catalog_snapshots
  WHERE snapshot = (SELECT max(snapshot) FROM catalog_snapshots)
    AND {_valid('key_brand', 'key_product')}
    AND upper(key_product_status) NOT IN ('WITHDRAWN', 'INTERNAL')
)
"""

PRODUCT_LABEL_CHANGES_SQL = f"""
WITH snapshots AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS before FROM (SELECT DISTINCT snapshot FROM catalog_snapshots)),
held AS (
  SELECT DISTINCT snapshot, key_brand || '_' || upper(key_product) AS product_id FROM catalog_snapshots
  WHERE {_valid('key_brand', 'key_product')} AND upper(key_product_status) NOT IN ('WITHDRAWN', 'INTERNAL')
)
SELECT s.snapshot, h.product_id, 'added' AS change FROM snapshots s JOIN held h ON h.snapshot = s.snapshot
WHERE before IS NOT NULL AND NOT EXISTS (SELECT 1 FROM held o WHERE o.snapshot = s.before AND o.product_id = h.product_id)
UNION ALL
SELECT s.snapshot, h.product_id, 'removed' FROM snapshots s JOIN held h ON h.snapshot = s.before
WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.snapshot = s.snapshot AND o.product_id = h.product_id)
"""

UNBLOCKED_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_LABELS_SQL}) l
WHERE NOT EXISTS (SELECT 1 FROM blocked_products b WHERE b.product_id = l.product_id)
"""

UNMATCHED_CLICK_PRODUCTS_SQL = f"""
SELECT product_key, CAST(count(*) AS BIGINT) AS views, CAST(count(DISTINCT visit_id) AS BIGINT) AS visits
FROM ({CLEAN_PRODUCT_VIEWS_SQL}) v
WHERE product_key NOT IN (SELECT product_id FROM ({PRODUCT_LABELS_SQL}) l)
GROUP BY product_key
"""

SESSION_LABELS_SQL = f"""
SELECT visit_id AS fvisit_id, CAST(row_number() OVER (ORDER BY visit_id NULLS LAST) AS BIGINT) AS uid FROM (
  SELECT visit_id FROM ({_clean_views_sql(strip=False)}) v
  GROUP BY visit_id HAVING count(DISTINCT product_key) BETWEEN 2 AND 20
)
"""

TRAINING_ROWS_SQL = f"""
WITH views AS ({CLEAN_PRODUCT_VIEWS_SQL}),
q AS (SELECT visit_id FROM views GROUP BY visit_id HAVING count(DISTINCT product_key) BETWEEN 2 AND 20),
products AS ({UNBLOCKED_PRODUCTS_SQL}),
sessions AS ({SESSION_LABELS_SQL})
SELECT v.vtime, s.uid AS SessionId, p.pid AS uid
FROM views v
JOIN q ON v.visit_id = q.visit_id
JOIN products p ON v.product_key = p.product_id
JOIN sessions s ON v.visit_id = s.fvisit_id
"""
