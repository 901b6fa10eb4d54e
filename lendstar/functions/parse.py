"""Native Spark expressions that clean and parse the text fields of the feed.

Every parser trims, maps blank to NULL and returns NULL on anything it does not
accept, so bad input never aborts a load: the validation rules judge the NULLs.
They are plain column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendstar.schema import FALSE_TOKENS, PARSED_DECIMAL, TRUE_TOKENS

# Java's \s is exactly [ \t\n\x0B\f\r]; \d is ASCII digits only.  \z anchors at
# the very end (Java's $ would also match before a final newline).  A value of
# the right shape is then handed to Spark's cast, which trims that white space
# itself; the shape check keeps out everything else the cast would accept.
_INTEGER_SHAPE = r"^\s*[+-]?\d+\s*\z"
_DECIMAL_SHAPE = r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_DATE_SHAPE = r"^\s*\d{4}-\d{1,2}-\d{1,2}\s*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim U+0020 spaces (tabs and other spaces stay) and turn '' into NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != F.lit(""), trimmed)


def clean_id(c: str | Column) -> Column:
    """Identifier: spaces trimmed, blank to NULL, case kept."""
    return blank_to_null(c)


def clean_upper(c: str | Column) -> Column:
    return F.upper(blank_to_null(c))


def clean_lower(c: str | Column) -> Column:
    return F.lower(blank_to_null(c))


def parse_int(c: str | Column) -> Column:
    """Optional sign and decimal digits in the 32-bit range; '12.7', '1e3' give NULL."""
    col = _col(c)
    return F.when(col.rlike(_INTEGER_SHAPE), col.try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """Plain or exponent notation with a dot; kept unrounded as decimal(38,18).

    Decimal commas, currency signs, NaN and Infinity do not match the shape; values
    of 10^20 or more overflow the type and become NULL.
    """
    col = _col(c)
    return F.when(col.rlike(_DECIMAL_SHAPE), col.try_cast(PARSED_DECIMAL))


def parse_bool(c: str | Column) -> Column:
    """Exactly 1/true/t/yes or 0/false/f/no after trimming spaces, in any case."""
    token = F.lower(F.trim(_col(c)))
    return F.when(token.isin(*TRUE_TOKENS), F.lit(True)).when(
        token.isin(*FALSE_TOKENS), F.lit(False)
    )


def parse_date(c: str | Column) -> Column:
    """A real calendar date written year-month-day with a four-digit year."""
    col = _col(c)
    return F.when(col.rlike(_DATE_SHAPE), col.try_cast("date"))

