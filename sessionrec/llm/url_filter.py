"""URL filter: explicit rules first, character language models for the rest.

Rules name a host and a path prefix; the longest rule that fits decides.  The
URLs decided by rules train two character models, one for accepted and one for
rejected URLs, and every other URL is judged by the difference of its
log-likelihoods per character, against a threshold calibrated on the same
decided URLs.

The models predict a character from up to three before it, mixing orders by how
many different continuations a context has shown.  Characters fall in 32
classes, so a model is a table of 32**4 numbers whatever the corpus holds; it
is looked up row by row and no URL is shuffled for its score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionrec.llm.tables import read, store

#: (verdict, host and path prefix)
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

#: Character classes 1 to 30; 0 stands before the first character, 31 for all others.
CLASSES = "abcdefghijklmnopqrstuvwxyz0/.-"
ORDER = 4
WIDTH = 32


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty when it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule for the host or a parent of it; null when none fits."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        site, _, prefix = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{prefix}")
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(host: Column, path: Column) -> Column:
    """For each character of host and path, the number of it and the three classes before it."""
    text = F.translate(F.lower(F.concat(host, path)), "123456789", "000000000")
    code = F.transform(F.split(text, ""), lambda c: F.when(c == "", 0).when(
        F.instr(F.lit(CLASSES), c) > 0, F.instr(F.lit(CLASSES), c)).otherwise(WIDTH - 1))
    # The running number keeps the last four classes; each step of the fold appends one.
    step = F.aggregate(code, F.array(F.lit(0).cast("int")), lambda seen, c: F.concat(
        seen, F.array(((F.element_at(seen, -1) * WIDTH + c) % WIDTH ** ORDER).cast("int"))))
    return F.when(F.length(text) > 0, F.slice(step, 2, F.length(text))).otherwise(F.array().cast("array<int>"))


def character_models(decided: DataFrame) -> DataFrame:
    """One row with ``model``: for each of the 32**4 grams, log p(accepted) - log p(rejected).

    ``decided`` has ``grams`` and ``accepted``.  Counts are added up before
    they are shuffled, and every table here has a fixed number of rows.
    """
    spark = decided.sparkSession
    counts = store(decided.select(F.explode("grams").alias("gram"), "accepted").groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")), "grams")
    below = spark.range(1).select(F.lit(0).cast("long").alias("gram"), *[F.lit(1 / WIDTH).alias(f"p_{k}") for k in ("yes", "no")])
    for order in range(1, ORDER + 1):
        size = WIDTH ** order
        seen = counts.groupBy((F.col("gram") % size).cast("long").alias("gram")).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
        context = Window.partitionBy(F.floor(F.col("gram") / WIDTH))
        level = (spark.range(size).withColumnRenamed("id", "gram").join(seen, "gram", "left").na.fill(0, ["yes", "no"])
                 .withColumn("suffix", F.col("gram") % (size // WIDTH))
                 .join(below.withColumnRenamed("gram", "suffix"), "suffix"))
        for k in ("yes", "no"):
            total = F.sum(k).over(context)
            kinds = F.greatest(F.count_if(F.col(k) > 0).over(context), F.lit(1))
            level = level.withColumn(f"q_{k}", (F.col(k) + kinds * F.col(f"p_{k}")) / (total + kinds))
        below = level.select("gram", F.col("q_yes").alias("p_yes"), F.col("q_no").alias("p_no"))
    ratio = F.struct("gram", (F.ln("p_yes") - F.ln("p_no")).alias("ratio"))
    return below.agg(F.sort_array(F.collect_list(ratio)).alias("rows")).select(F.col("rows.ratio").alias("model"))


def judge(pages: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """Judge ``pages(page_id, url)``: returns ``page_id, host, path, rule, verdict, score``.

    ``score`` is the log-likelihood difference per character above the
    threshold.  It is null for URLs without host and path, which are allowed
    unless a rule says otherwise, and 0 when the rules leave no accepted or no
    rejected URL to learn from.  Repeated rows stay, and other columns are not read.
    """
    host, path = split_url(F.col("url"))
    parts = (pages.select("page_id", host.alias("host"), path.alias("path"))
             .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    coded = store(parts.withColumn("grams", grams(F.col("host"), F.col("path"))), "urls")
    decided = coded.where("found is not null").withColumn("accepted", F.col("found.verdict") == "allow")
    model = store(character_models(decided), "url_model")

    def scored(rows: DataFrame) -> DataFrame:
        total = F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.get(F.col("model"), g))
        return (rows.withColumn("model", model.scalar())  # 32**4 numbers, whatever the corpus holds
                .withColumn("score", F.when(F.size("grams") > 0, total / F.size("grams"))).drop("model"))

    # The threshold lies as many standard deviations below accepted as above rejected URLs.
    kinds = {k: F.when(F.col("accepted") == v, F.col("score")) for k, v in (("yes", True), ("no", False))}
    fit = scored(decided).agg(*[f(c).alias(f"{n}_{k}") for k, c in kinds.items()
                                for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    learnt = fit["mean_yes"] is not None and fit["mean_no"] is not None
    spread = (fit["sd_yes"] + fit["sd_no"]) if learnt else 0
    weight = fit["sd_no"] / spread if spread else 0.5
    threshold = fit["mean_yes"] * weight + fit["mean_no"] * (1 - weight) if learnt else 0.0
    score = (F.col("score") - threshold) if learnt else F.when(F.col("score").isNotNull(), 0.0)
    return scored(coded).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(score < 0, "block").otherwise("allow")).alias("verdict"), score.alias("score"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every crawled page."""
    return judge(read(spark, folder, "pages"))
