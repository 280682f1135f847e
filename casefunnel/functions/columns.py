"""Scalar column expressions shared by the jobs and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from casefunnel.params import LOCAL_OFFSET

MONEY_TYPE = "decimal(18,2)"

# CRM instants such as 2024-07-27T12:06:40.000+0000, with or without
# fractions and with either offset spelling.
INSTANT_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss.SSSZ",
    "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "yyyy-MM-dd'T'HH:mm:ssZ",
    "yyyy-MM-dd'T'HH:mm:ssXXX",
)
DATE_FORMAT = "yyyy-MM-dd"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def join_strict(sep: str, *parts) -> Column:
    """Parts joined by ``sep``; any NULL part makes the whole NULL."""
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(col_(p))
    return F.concat(*cols)


def full_name(first, last) -> Column:
    """First name, a space, last name; NULL if either is NULL."""
    return join_strict(" ", first, last)


def record_url(prefix: str, record_id, suffix: str = "") -> Column:
    """Deep link to a record; a NULL id gives NULL."""
    return F.concat(F.lit(prefix), col_(record_id).cast("string"), F.lit(suffix))


def case_number_from_name(display_name) -> Column:
    """First two ``' - '`` parts of a display name, each trimmed of spaces."""
    c = col_(display_name)
    first = F.trim(F.split_part(c, F.lit(" - "), F.lit(1)))
    second = F.trim(F.split_part(c, F.lit(" - "), F.lit(2)))
    return F.when(c.isNotNull(), F.concat(first, F.lit(" - "), second))


def trim_chars(c, chars: str, side: str = "both") -> Column:
    """Trim a set of characters from both ends, the start or the end."""
    c = col_(c)
    if side == "both":
        return F.btrim(c, F.lit(chars))
    if side == "leading":
        return F.ltrim(c, F.lit(chars))
    return F.rtrim(c, F.lit(chars))


def strip_version_suffix(c) -> Column:
    """Drop one whitespace character and exactly two final digits."""
    return F.regexp_replace(col_(c), r"\s\d{2}\z", "")


def digits_to_id(c) -> Column:
    """Keep only digits and read them as a whole number; none gives NULL."""
    digits = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def parse_money(c) -> Column:
    """Money text such as ``$1,500.00``; unreadable text gives NULL."""
    cleaned = F.translate(col_(c), "$,", "")
    return F.when(F.trim(cleaned) != "", cleaned.try_cast(MONEY_TYPE))


def to_money(c) -> Column:
    """A JSON number or decimal as ``decimal(18,2)``."""
    return col_(c).cast(MONEY_TYPE)


def short_id(c) -> Column:
    """A CRM id without its last three characters."""
    c = col_(c)
    return F.substring(c, F.lit(1), F.length(c) - 3)


def id15(c) -> Column:
    """The first 15 characters of a CRM id, which identify the record."""
    return F.substring(col_(c), 1, 15)


def age_years(dob, as_of) -> Column:
    """Whole years completed from ``dob`` to ``as_of``.

    A birthday counts on its calendar date; a 29 February birthday is
    completed on 1 March in common years.
    """
    dob = col_(dob)
    as_of = F.lit(as_of) if isinstance(as_of, dt.date) else col_(as_of)
    years = F.year(as_of) - F.year(dob)
    before_birthday = (F.month(as_of) < F.month(dob)) | (
        (F.month(as_of) == F.month(dob)) & (F.dayofmonth(as_of) < F.dayofmonth(dob))
    )
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")


def local_time(ts, offset: str = LOCAL_OFFSET) -> Column:
    """A naive UTC timestamp as wall time at a fixed offset."""
    return F.convert_timezone(F.lit("UTC"), F.lit(offset), col_(ts).cast("timestamp_ntz"))


def local_date(ts, offset: str = LOCAL_OFFSET) -> Column:
    """The date at a fixed offset of a naive UTC timestamp."""
    return local_time(ts, offset).cast("date")


def month_start(d) -> Column:
    return F.trunc(col_(d), "month")


def month_end(d) -> Column:
    return F.last_day(col_(d))


def cap_amount(amount, cap) -> Column:
    """The lesser of two amounts, each taken as 0 when NULL."""
    zero = F.lit(0).cast(MONEY_TYPE)
    return F.least(F.coalesce(col_(amount), zero), F.coalesce(col_(cap), zero))


def json_long(c, path: str = "$.id") -> Column:
    """A whole number inside JSON text, written as a number or digit text."""
    return F.get_json_object(col_(c), path).try_cast("long")


def parse_instant(c) -> Column:
    """An ISO instant with an offset as a naive UTC timestamp, or NULL."""
    c = col_(c)
    parsed = F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in INSTANT_FORMATS])
    return parsed.cast("timestamp_ntz")


def parse_date(c) -> Column:
    """A ``YYYY-MM-DD`` calendar date, or NULL."""
    c = col_(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(c, DATE_FORMAT))


def icontains_any(c, terms) -> Column:
    """Whether the text contains any term, ignoring case; NULL stays NULL."""
    low = F.lower(col_(c))
    out = None
    for t in terms:
        e = low.contains(t.lower())
        out = e if out is None else (out | e)
    return out


def in_lower(c, values) -> Column:
    """Case-insensitive membership."""
    return F.lower(col_(c)).isin([v.lower() for v in values])


def ntz_lit(value: dt.datetime | dt.date) -> Column:
    """A naive timestamp literal, independent of any time zone setting."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
