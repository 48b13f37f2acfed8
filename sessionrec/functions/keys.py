"""Column functions that turn raw clickstream and catalog fields into keys.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that the visit key drops from the tracker's session id.
VISIT_ID_PUNCTUATION = r"[-.]"
# One leading and one trailing slash of a path segment; \z is the true end of
# text (Java's $ would also match before a final newline).
SEGMENT_SLASHES = r"^/|/\z"
# Anything that is not allowed in a brand code, and in a product code.
NOT_BRAND_CHARS = r"[^a-zA-Z]"
NOT_PRODUCT_CHARS = r"[^a-zA-Z0-9_]"
# Format of a training-row minute label.
MINUTE_FORMAT = "yyyy-MM-dd_HH_mm"

_MICROS_PER_MINUTE = 60_000_000
_HALF_MINUTE_MICROS = 30_000_000


def visit_id(raw: Column, prefix: str = "GA") -> Column:
    """``prefix`` plus the raw session id without '-' or '.'; null stays null.

    Distinct raw spellings can meet in one key ('1.23' and '12-3').
    """
    return F.concat(F.lit(prefix), F.regexp_replace(raw.cast("string"), VISIT_ID_PUNCTUATION, ""))


def normalize_segment(segment: Column, strip_spaces: bool) -> Column:
    """Drop one leading and one trailing '/', upper-case, turn '-' into '_'.

    With ``strip_spaces`` every space is removed too.  Upper-casing follows the
    full Unicode mapping, so 'ß' becomes 'SS'.
    """
    out = F.regexp_replace(F.upper(F.regexp_replace(segment, SEGMENT_SLASHES, "")), "-", "_")
    if strip_spaces:
        out = F.regexp_replace(out, " ", "")
    return out


def is_valid_brand(brand: Column) -> Column:
    """Non-null, non-empty, ASCII letters only."""
    return brand.isNotNull() & (brand != "") & ~brand.rlike(NOT_BRAND_CHARS)


def is_valid_product(product: Column) -> Column:
    """Non-null, non-empty, ASCII letters, digits or '_' only."""
    return product.isNotNull() & (product != "") & ~product.rlike(NOT_PRODUCT_CHARS)


def product_key(brand: Column, product: Column) -> Column:
    """Click-side product key: brand '_' product; a null part gives null."""
    return F.concat(brand, F.lit("_"), product)


def catalog_key(key_brand: Column, key_product: Column) -> Column:
    """Catalog-side product key: the brand as stored, '_', the product upper-cased."""
    return F.concat(key_brand, F.lit("_"), F.upper(key_product))


def minute_label(micros: Column) -> Column:
    """Epoch microseconds to the nearest UTC minute, halves up, as 'yyyy-MM-dd_HH_mm'.

    Built from integer arithmetic, so the session time zone plays no part.
    """
    shifted = micros + F.lit(_HALF_MINUTE_MICROS)
    minute_micros = shifted - F.pmod(shifted, F.lit(_MICROS_PER_MINUTE))
    seconds = minute_micros.cast("long") / F.lit(1_000_000)
    seconds = seconds.cast("long")
    second_of_day = F.pmod(seconds, F.lit(86_400))
    day = F.date_from_unix_date(((seconds - second_of_day) / F.lit(86_400)).cast("int"))
    hour = (second_of_day / F.lit(3600)).cast("int")
    minute = (F.pmod(second_of_day, F.lit(3600)) / F.lit(60)).cast("int")
    return F.concat(day.cast("string"), F.lit("_"), F.lpad(hour.cast("string"), 2, "0"),
                    F.lit("_"), F.lpad(minute.cast("string"), 2, "0"))


def parse_minute_label(label: Column) -> Column:
    """A 'yyyy-MM-dd_HH_mm' label, read as UTC, to whole epoch seconds.

    A label that does not parse raises an error instead of giving null, under
    any ANSI setting.
    """
    ntz = F.to_timestamp_ntz(label, F.lit(MINUTE_FORMAT))
    seconds = (F.unix_date(F.to_date(ntz)).cast("long") * F.lit(86_400)
               + F.hour(ntz).cast("long") * F.lit(3600) + F.minute(ntz).cast("long") * F.lit(60))
    return F.when(ntz.isNull(), F.raise_error(F.concat(F.lit("malformed minute label: "),
                                                       F.coalesce(label, F.lit("null"))))).otherwise(seconds)
