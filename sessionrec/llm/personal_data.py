"""Personal data in texts: patterns propose spans, checks confirm them, nearby words adjust their score.

E-mail addresses, network addresses, payment cards and phone numbers are
reported whenever their check passes.  Account numbers (IBAN) must pass the
mod-97 check; social security numbers have no check digit and need a word that
speaks of them nearby.

The patterns take runs of characters whole and never give them back, so a text
is scanned in one pass however long its runs are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionrec.llm.tables import let, read

NEARBY = 40
THRESHOLD = 0.5
CONTEXT = 0.3
LOCAL = "A-Za-z0-9._%+-"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def luhn(text: Column) -> Column:
    return F.length(digits(text)).between(12, 19) & F.call_function("luhn_check", digits(text))


def mod97(text: Column) -> Column:
    """Whether an account number, its first four characters moved to the end, leaves 1 when divided by 97."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    order = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    value = F.aggregate(order, F.lit(0), lambda rest, c: F.when(
        c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97))
    return value == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.  ``hint`` is a cheap pattern without which a text holds none of it."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


#: The first four kinds are always reported; the order breaks ties between spans with the same start.
KINDS = [
    Kind("email", "@", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|kontakt|correo"),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1?\d?\d|)(?:\.0*+(?:25[0-5]|2[0-4]\d|1?\d?\d|)){3}$"), 0.6, "address|host|server|ip"),
    Kind("card", "", r"[0-9](?:[\x20-]?+[0-9])++", luhn, 0.7, "card|visa|credit|karte|tarjeta|carte"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(digits(m)).between(9, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![A-Za-z0-9])",
         mod97, 0.8, "iban|account|konto|compte|cuenta"),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), 0.3, "ssn|social security"),
]
BASE = [k.name for k in KINDS[:4]]
SPAN = "array<struct<start:int,order:int,end:int,kind:string,score:double>>"


def spans_of(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed spans of one kind, leftmost first; positions count code points, the end is exclusive."""
    def placed(rows: Column) -> Column:
        between, found = rows["between"], rows["found"]
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<i:int,start:int>>").alias("out"))
        starts = F.aggregate(F.transform(found, lambda m, i: F.struct(m.alias("m"), i.alias("i"))), empty, lambda seen, x: let(
            seen["at"] + F.length(F.get(between, x["i"])), lambda start: F.struct(
                (start + F.length(x["m"])).alias("at"),
                F.when(kind.valid(x["m"]), F.array_append(seen["out"], F.struct(x["i"].alias("i"), start.alias("start"))))
                .otherwise(seen["out"]).alias("out"))), lambda seen: seen["out"])

        def span(x: Column) -> Column:
            near = F.lower(F.concat(F.right(F.get(between, x["i"]), F.lit(NEARBY)), F.lit(" "),
                                    F.left(F.get(between, x["i"] + 1), F.lit(NEARBY))))
            score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.context})"), CONTEXT).otherwise(0.0)
            return F.struct(x["start"].alias("start"), F.lit(order).alias("order"),
                            (x["start"] + F.length(F.get(found, x["i"]))).alias("end"),
                            F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))

        return F.transform(starts, span)

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    rows = let(F.struct(F.split(text, kind.pattern, -1).alias("between"), found.alias("found")), placed)
    possible = F.contains(text, F.lit(kind.hint)) if kind.hint else text.rlike("[0-9]")
    return F.when(possible, F.filter(rows, lambda s: s["score"] >= THRESHOLD)).otherwise(F.array().cast(SPAN))


def all_spans(text: Column) -> Column:
    """Confirmed spans of every kind, by start and then kind."""
    return F.sort_array(F.concat(*[spans_of(text, kind, i) for i, kind in enumerate(KINDS)]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, text, spans`` for ``docs(doc_id, text)``.

    ``spans`` is sorted by start, then kind, and empty for null or empty
    texts.  Whole texts are scanned, repeated rows stay, and other columns are
    not read.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.select("doc_id", "text", all_spans(F.col("text")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans are joined."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, lambda seen, s: F.when(s["end"] <= seen["at"], seen).otherwise(F.struct(
        s["end"].alias("at"), F.when(s["start"] < seen["at"], seen["out"]).otherwise(F.concat(
            seen["out"], F.substring(text, seen["at"] + 1, s["start"] - seen["at"]),
            F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("out"))),
        lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))))


def redacted(text: Column) -> Column:
    """``text`` without the personal data found in it; null stays null."""
    return let(all_spans(text), lambda spans: F.when(F.size(spans) > 0, redact(text, spans)).otherwise(text))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts by kind and all spans of every document."""
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(read(spark, folder, "documents")).select(
        "doc_id", *map(count, BASE), F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))
