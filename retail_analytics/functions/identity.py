"""Format checks for wallet addresses and emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_analytics.functions.text import WHITE_SPACE_CLASS

#: A wallet address: 40 hexadecimal digits, optionally after ``0x``.
ADDRESS_PATTERN = r"^(0[xX])?[0-9a-fA-F]{40}\z"

#: An email: one ``@``, a local part without white space, and a domain of two
#: or more dot-separated labels of letters, digits or hyphens whose last label
#: is two or more letters.
EMAIL_PATTERN = (
    r"^[^@" + WHITE_SPACE_CLASS[1:-1] + r"]+@([\p{L}\p{Nd}-]+\.)+\p{L}{2,}\z"
)


def is_address(col: Column) -> Column:
    return F.coalesce(col.rlike(ADDRESS_PATTERN), F.lit(False))


def canonical_address(col: Column) -> Column:
    """``0x`` plus the 40 digits in lower case, for a well-formed address."""
    return F.concat(F.lit("0x"), F.lower(F.regexp_replace(col, r"^0[xX]", "")))


def comparable_address(col: Column) -> Column:
    """Lower-cased address with ``0x`` added when absent (no format check)."""
    low = F.lower(col)
    return F.when(low.startswith("0x"), low).otherwise(F.concat(F.lit("0x"), low))


def is_email(col: Column) -> Column:
    return F.coalesce(col.rlike(EMAIL_PATTERN), F.lit(False))
