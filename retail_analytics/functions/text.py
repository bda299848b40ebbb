"""Text helpers: white space, case folding, message formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters counted as white space when stripping names and numbers:
#: ASCII tab, line feed, vertical tab, form feed, carriage return and space,
#: plus the Unicode space separators and line/paragraph separators.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_STRIP_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (``trim`` keeps tabs)."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def fold(col: Column) -> Column:
    """Case-folded form used wherever names or emails compare ignoring case."""
    return F.lower(col)


def message(template: str, *cols: Column) -> Column:
    """Fill ``{}`` slots in ``template`` with column values, left to right."""
    parts = template.split("{}")
    if len(parts) != len(cols) + 1:
        raise ValueError("template slots and columns differ in number")
    pieces: list[Column] = []
    for i, text in enumerate(parts):
        if text:
            pieces.append(F.lit(text))
        if i < len(cols):
            pieces.append(cols[i].cast("string"))
    return F.concat(*pieces)
