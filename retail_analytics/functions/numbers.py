"""Checked number parsing for prices, ids and JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retail_analytics.functions.text import strip_space
from retail_analytics.schemas import MONEY

#: Plain or exponent decimal notation; rejects nan, inf, digit separators.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: An optionally signed run of ASCII digits with spaces around it.
WHOLE_NUMBER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def parse_price(text: Column) -> Column:
    """Price text to ``decimal(18,2)``, or null when it is not a valid price.

    The text is stripped of white space; it must be plain or exponent decimal
    notation, must not be below zero before rounding, and must fit
    ``decimal(18,2)`` after rounding half up.
    """
    t = strip_space(text)
    as_money = t.try_cast(MONEY)
    ok = (
        t.rlike(DECIMAL_PATTERN)
        & ~t.rlike(r"^-[0-9.]*[1-9]")
        & as_money.isNotNull()
    )
    return F.when(ok, as_money)


def parse_whole_number(text: Column) -> Column:
    """An optionally signed digit run (spaces around allowed) as ``bigint``.

    Anything else, including ``12.0`` and values outside the ``bigint``
    range, gives null.
    """
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), F.trim(text).try_cast("bigint"))


def variant_to_long(value: Column) -> Column:
    """Convert a JSON value (a ``variant``) to a whole number, as ``int()`` would.

    Integers are kept, fractional numbers truncate toward zero, booleans give
    1 or 0, strings holding an optionally signed digit run give that number;
    JSON null, other strings, arrays, objects and out-of-range values give
    null.
    """
    kind = F.schema_of_variant(value)
    as_long = F.try_variant_get(value, "$", "bigint")
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(value.isNull(), F.lit(None).cast("bigint"))
        .when(kind == "STRING", F.when(text.rlike(WHOLE_NUMBER_PATTERN), as_long))
        .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.lit(None).cast("bigint"))
        .otherwise(as_long)
    )
