"""Contact normalization and checks on web-form fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casefunnel.functions.columns import col_


def normalize_email(c) -> Column:
    """Email trimmed of spaces and lower-cased."""
    return F.lower(F.trim(col_(c)))


def phone_digits(c) -> Column:
    """Digits of a phone number without one leading 1 from eleven digits."""
    digits = F.regexp_replace(col_(c), r"[^0-9]", "")
    return F.when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    ).otherwise(digits)


def valid_phone(c) -> Column:
    """Ten digits after normalization, not all zeros."""
    d = phone_digits(c)
    return (F.length(d) == 10) & ~d.rlike(r"^0+$")


def normalized_phone(c) -> Column:
    """The ten-digit phone, or NULL when it is not a usable number."""
    return F.when(valid_phone(c), phone_digits(c))


def valid_email(c) -> Column:
    """Exactly one ``@`` with text on both sides."""
    return col_(c).rlike(r"^[^@]+@[^@]+\z")


def valid_zip(c) -> Column:
    """Five digits, or five digits, a dash and four digits."""
    return col_(c).rlike(r"^[0-9]{5}(-[0-9]{4})?\z")
