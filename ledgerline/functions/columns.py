"""Scalar column expressions: normalisation, UTC calendar parts, ordering keys, formatting.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: every code point up to U+3000 for which
# str.isspace() holds.  Derived from that rule rather than listed by hand.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space (Unicode-aware, unlike ``trim``)."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def norm_code(c: str | Column) -> Column:
    """Commodity code as stored: upper-cased and stripped."""
    return F.upper(strip_ws(c))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall(ts: str | Column) -> Column:
    """UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(ts).cast("timestamp_ntz"))


def minute_text(ts: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM`` in UTC."""
    return F.date_format(utc_wall(ts), "yyyy-MM-dd HH:mm")


def time_order_key(ts: str | Column, tie: str | Column) -> Column:
    """One sortable number for the order (timestamp, tie-breaking id).

    A decimal(38,0) key keeps ``min_by``/``max_by`` on the hash-aggregate path,
    which a struct key would push onto the sort-based one.
    """
    scale = F.lit("10000000000000000000").cast("decimal(38,0)")
    return (F.unix_micros(col(ts)).cast("decimal(38,0)") * scale
            + col(tie).cast("decimal(38,0)"))


def pct_change(current: str | Column, previous: str | Column) -> Column:
    """Percent change from ``previous`` to ``current``; 0 when ``previous`` is 0."""
    cur, prev = col(current), col(previous)
    return F.when(prev == 0, F.lit(0.0)).otherwise((cur - prev) / prev * 100.0)


def money_text(c: str | Column) -> Column:
    """``$1,234.50``; negatives as ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(col(c), 2))


def plain_amount(c: str | Column) -> Column:
    """Two decimals, no thousands separator (``2105.00``, ``-3.50``)."""
    return F.regexp_replace(F.format_number(col(c), 2), ",", "")


def round_cents(c: str | Column) -> Column:
    """Round to 2 decimals, halves away from zero."""
    return F.round(col(c), 2)


# An ISO date with an optional time and offset, e.g. 2024-01-15T10:30:00+05:30.
_ISO_TEXT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
             r"(Z|[+-][0-9]{2}:?[0-9]{2})?$")


def iso_instant(c: str | Column) -> Column:
    """The instant that ISO timestamp text names, in UTC where it has no offset; NULL for other text."""
    text = col(c)
    part = lambda group, default: F.coalesce(F.nullif(F.regexp_extract(text, _ISO_TEXT, group), F.lit("")), F.lit(default))
    seconds = F.when(F.regexp_extract(text, _ISO_TEXT, 2) == "", ":00").otherwise("")
    full = F.concat(F.substring(text, 1, 10), part(1, "T00:00"), seconds, part(4, "Z"))
    return F.when(text.rlike(_ISO_TEXT), F.try_to_timestamp(full))


def iso_minute_text(c: str | Column) -> Column:
    """ISO timestamp text as ``YYYY-MM-DD HH:MM`` in its written wall time; other text unchanged.

    The offset is ignored rather than applied, so the digits shown are the ones
    written.  A bare date shows 00:00.  Text that is not an ISO date, or names
    an impossible one, is returned as it is.
    """
    text = col(c)
    day = F.substring(text, 1, 10)
    clock = F.when(F.length(text) >= 16, F.substring(text, 12, 5)).otherwise(F.lit("00:00"))
    wall = F.concat(day, F.lit(" "), clock)
    parsed = F.try_to_timestamp(wall, F.lit("yyyy-MM-dd HH:mm"))
    ok = text.rlike(_ISO_TEXT) & parsed.isNotNull()
    return F.when(ok, wall).otherwise(text)
