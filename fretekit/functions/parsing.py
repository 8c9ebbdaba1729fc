"""Parsing of the text-only delivery export into typed columns.

The export hands every field over as text: numbers with a decimal comma (and
sometimes a dot, a leading space or a thousands dot), day-first dates with a few
ISO dates among them, and free text in varying case and padding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts of the export, tried in this order.
DATE_FORMATS = ("dd/MM/yyyy", "yyyy-MM-dd")


def clean_text(c: Column | str) -> Column:
    """Trim, upper-case and turn the empty string into null."""
    t = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(t == "", None).otherwise(t)


def parse_number(c: Column | str) -> Column:
    """Read a decimal-comma or decimal-dot number; anything unreadable is null.

    A thousands dot combined with a decimal comma ('1.234,56') becomes '1.234.56'
    after the comma swap and is therefore rejected rather than guessed.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(F.trim(col), ",", ".").try_cast("double")


def parse_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First format that parses wins; impossible dates ('31/02/2024') are null.

    A text without a format's separator is not tried with it, as failing to parse is slow.
    """
    col = F.trim(F.col(c) if isinstance(c, str) else c)
    separator = {fmt: next((c for c in fmt if not c.isalpha()), "") for fmt in formats}
    return F.coalesce(*[F.when(col.contains(c), F.try_to_date(col, fmt)) for fmt, c in separator.items()])


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields null instead of failing or giving infinity on a zero divisor."""
    return F.try_divide(num, den)
