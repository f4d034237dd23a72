"""Column expressions that turn raw export text into typed values.

Every function here returns a native Spark ``Column`` so that the work stays
inside whole-stage code generation; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the exports use to mean "no value". Matching is exact:
# case and spaces matter, and 'Not Available' is a real value.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Day-first registration dates: 1- or 2-digit day and month, 4-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"

# ISO-8601 instants after the compact forms have been expanded:
# date, optional 'T' or space plus hh:mm[:ss[.fraction]], optional Z or +hh:mm.
ISO_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
COMPACT_DATE_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
COMPACT_INSTANT_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})Z\z"
SLASH_DATE_PATTERN = r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z"

# Plain decimal or exponent numbers with an optional sign and surrounding spaces.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: Column | str) -> Column:
    """The value, or null when it is null or one of ``NULL_TOKENS``."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def day_first_timestamp(c: Column | str) -> Column:
    """``d-M-yyyy`` text as the instant of 00:00 UTC on that day; other text is null.

    Impossible dates such as 31-02-2025 give null. The zone is given
    explicitly, so the result does not depend on the session time zone.
    """
    c = null_token(c)
    parts = F.split(c, "-")
    return F.when(
        c.rlike(DAY_FIRST_PATTERN) & ~c.endswith("-0000"),
        F.try_make_timestamp(parts[2].cast("int"), parts[1].cast("int"), parts[0].cast("int"),
                             F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit("UTC")),
    )


def _expand_compact(c: Column) -> Column:
    return (
        F.when(c.rlike(COMPACT_DATE_PATTERN), F.regexp_replace(c, COMPACT_DATE_PATTERN, "$1-$2-$3"))
        .when(c.rlike(COMPACT_INSTANT_PATTERN),
              F.regexp_replace(c, COMPACT_INSTANT_PATTERN, "$1-$2-$3T$4:$5:$6Z"))
        .when(c.rlike(SLASH_DATE_PATTERN), F.regexp_replace(c, SLASH_DATE_PATTERN, "$1-$2-$3"))
        .otherwise(c)
    )


def normalised_instant_text(c: Column | str) -> Column:
    """Null tokens removed and the compact or slashed forms expanded to ISO-8601."""
    c = null_token(c)
    return F.when(F.substring(c, 5, 1) == "-", c).otherwise(_expand_compact(c))


def instant_from_normalised(n: Column | str) -> Column:
    """The UTC instant of text already passed through ``normalised_instant_text``.

    One regular expression validates the whole form; the fields then sit at
    fixed positions, so they are cut out with ``substring``.
    """
    n = _col(n)
    has_time = F.substring(n, 11, 1).isin("T", " ")
    clock = F.when(has_time, F.substring(n, 12, 5)).otherwise(F.lit("00:00"))
    seconds = F.when(has_time & (F.substring(n, 17, 1) == ":"), F.substring(n, 18, 2)).otherwise(
        F.lit("00"))
    fraction = F.when(has_time & (F.substring(n, 20, 1) == "."),
                      F.rpad(F.substring(F.regexp_extract(n, r"^.{20}([0-9]+)", 1), 1, 6), 6, "0")
                      ).otherwise(F.lit("000000"))
    tail = F.substring(n, -6, 6)
    zone = (F.when(n.endswith("Z"), F.lit("+00:00"))
            .when(F.substring(tail, 1, 1).isin("+", "-") & (F.substring(tail, 4, 1) == ":"), tail)
            .otherwise(F.lit("+00:00")))
    canonical = F.concat(F.substring(n, 1, 10), F.lit(" "), clock, F.lit(":"), seconds, F.lit("."),
                         fraction, zone)
    # The canonical text always carries its offset, so the cast is zone-independent.
    return F.when(n.rlike(ISO_PATTERN) & ~n.startswith("0000"), canonical.try_cast("timestamp"))


def iso_instant(c: Column | str) -> Column:
    """ISO-8601 text (or a compact / slashed variant) as a UTC instant.

    Text without a zone is read as UTC. A bare time, year 0000, impossible
    dates and words give null. For whole tables prefer
    ``credscope.operators.cleaning.parse_fields``, which normalises each
    column once in its own projection.
    """
    return instant_from_normalised(normalised_instant_text(c))


def to_number(c: Column | str) -> Column:
    """Decimal or exponent text as a double; '50%', '1,000', '1d', 'NaN' and '1e999' give null."""
    c = null_token(c)
    number = F.trim(c).try_cast("double")
    return F.when(c.rlike(NUMBER_PATTERN) & (F.abs(number) < F.lit(float("inf"))), number)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (UTC calendar days)."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("double")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_midnight(day: dt.date) -> Column:
    """The instant of 00:00 UTC on ``day``, whatever the session time zone."""
    return F.lit(dt.datetime.combine(day, dt.time(), dt.timezone.utc))


def strip_country_tag(c: Column | str) -> Column:
    """Removes every literal ' - IN' from a state name."""
    return F.replace(_col(c), F.lit(" - IN"), F.lit(""))


def clean_category(c: Column | str) -> Column:
    """Exactly 'Not Available', or null, becomes 'Unknown'; other text stays."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit("Not Available")), F.lit("Unknown"))
