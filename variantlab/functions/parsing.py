"""Parsing of the text cells of uploaded CSV files into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from variantlab.functions.text import strip_space

# Accepted date layouts, tried in this order: ISO, month first, day first.
DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/yyyy"),
]

# A money cell is valid when it is 'R$', optional (Unicode) white space and
# digits or dots: whole reais with dots as thousands separators.
MONEY_PATTERN = r"(?U)^R\$\s*[\d.]+$"
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)$"
_NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?$"


def parse_date(text: Column) -> Column:
    """First layout that yields a real calendar date, as a midnight
    ``timestamp_ntz``; NULL when none does (2024-02-30, n/d)."""
    t = strip_space(text)
    readings = [
        F.when(t.rlike(pattern), F.try_to_date(t, fmt)) for pattern, fmt in DATE_LAYOUTS
    ]
    return F.coalesce(*readings).cast("timestamp_ntz")


def money_text_to_number(text: Column) -> Column:
    """The number written in a Brazilian money cell, as text: dots are
    thousands separators, the comma is the decimal mark, 'R$' is dropped."""
    s = F.translate(F.translate(text, ".", ""), ",", ".")
    return strip_space(F.regexp_replace(s, r"^R\$ ?", ""))


def parse_money(text: Column) -> Column:
    """'R$ 10.273' -> 10273, 'R$ 1.234,56' -> 1234.56; NULL if not a number."""
    s = money_text_to_number(text)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("decimal(18,2)"))


def is_money_format(text: Column, pattern: str = MONEY_PATTERN) -> Column:
    return text.rlike(pattern)


def parse_number(text: Column) -> Column:
    """A cell read as a number (white space ignored); NULL if it is not one."""
    s = strip_space(text)
    return F.when(s.rlike(_NUMBER_TEXT), s.try_cast("double"))


def parse_count(text: Column) -> Column:
    """A whole count such as buyers; NULL if the cell is not a whole number."""
    s = strip_space(text)
    number = F.when(s.rlike(_NUMBER_TEXT), s.try_cast("decimal(38,6)"))
    return F.when(number == F.floor(number), number.try_cast("bigint"))
