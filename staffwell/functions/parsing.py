"""Tolerant parsing of text feed values into typed columns.

Every feed column arrives as text. These helpers turn text into numbers, dates
and keys with one rule each. Each rule is one built-in SQL expression over a
column name (the `*_sql` functions return its text; the others wrap it in a
Column), so it stays inside whole-stage code generation, costs a single call
to build, and behaves the same whether or not the session runs in ANSI mode:
no rule raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal literal: optional sign, digits with an optional point (or a
# leading point), optional exponent. NaN, Infinity, thousands separators and
# trailing type suffixes are not numbers. \z anchors at the true end of input.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
EIGHT_DIGITS = r"^[0-9]{8}\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Width of the facility key (CMS Certification Number) and of a ZIP code.
CCN_WIDTH = 6
ZIP_WIDTH = 5


def ref(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(name: str) -> str:
    return f"CAST({ref(name)} AS STRING)"


def is_number_sql(name: str) -> str:
    return f"({number_sql(name)}) IS NOT NULL"


def number_sql(name: str) -> str:
    t = f"trim({text_sql(name)})"
    finite = f"abs(try_cast({t} AS DOUBLE)) < double('Infinity')"
    return f"CASE WHEN {t} RLIKE r'{DECIMAL_LITERAL}' AND {finite} THEN try_cast({t} AS DOUBLE) END"


def compact_date_sql(name: str) -> str:
    t = text_sql(name)
    return f"CASE WHEN {t} RLIKE r'{EIGHT_DIGITS}' THEN try_to_date({t}, 'yyyyMMdd') END"


def iso_date_sql(name: str) -> str:
    t = text_sql(name)
    return f"CASE WHEN {t} RLIKE r'{ISO_DATE}' THEN try_to_date({t}, 'yyyy-MM-dd') END"


def is_blank_sql(name: str) -> str:
    return f"({ref(name)} IS NULL OR trim({text_sql(name)}) = '')"


def is_number(name: str) -> Column:
    """True when the text, trimmed of spaces, is a finite decimal literal."""
    return F.expr(is_number_sql(name))


def number_or_null(name: str) -> Column:
    """The text as a double when it is a number, else NULL."""
    return F.expr(number_sql(name))


def number_or_zero(name: str) -> Column:
    """The text as a double when it is a number, else 0.0 (NULL, blank and junk)."""
    return F.expr(f"coalesce({number_sql(name)}, 0.0D)")


def integer_part(name: str) -> Column:
    """Integer part (truncated toward zero) of a numeric text, NULL otherwise."""
    return F.expr(f"try_cast({number_sql(name)} AS INT)")


def compact_date(name: str) -> Column:
    """A yyyyMMdd text of exactly eight digits forming a real date, else NULL."""
    return F.expr(compact_date_sql(name))


def iso_date(name: str) -> Column:
    """A yyyy-MM-dd text forming a real date, else NULL."""
    return F.expr(iso_date_sql(name))


def is_blank(name: str) -> Column:
    """NULL or empty after trimming spaces."""
    return F.expr(is_blank_sql(name))


def padded_key(name: str, width: int = CCN_WIDTH) -> Column:
    """Trim spaces and left-pad with zeros to `width`; longer values are cut.

    Blank input yields NULL rather than a string of zeros, so a missing key is
    never mistaken for a real one.
    """
    t = f"trim({text_sql(name)})"
    return F.expr(f"CASE WHEN {t} != '' THEN lpad({t}, {int(width)}, '0') END")


def scrub_text(name: str) -> Column:
    """Remove every double quote, then trim spaces."""
    return F.expr(f"trim(translate({ref(name)}, '\"', ''))")
