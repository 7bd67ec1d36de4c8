"""Typed values from the exchange's text fields.

The exchange sends prices and quantities as decimal text ("0.00012000").  A
value is kept only when the whole text is a finite decimal number: Spark's own
cast would trim surrounding whitespace and accept it, so the text is checked
against a pattern first and then cast with ``try_cast``, which turns overflow
into NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

# Warehouse decimal: 18 integer digits and 10 fractional digits.
DECIMAL = DecimalType(28, 10)

# Plain or scientific decimal text with nothing around it.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Exact DECIMAL(28,10) of decimal text; NULL for anything else or overflow."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(DECIMAL))


def parse_int_text(c: Column | str) -> Column:
    """INT of integer text; NULL for anything else or overflow."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(IntegerType()))


def parse_bool_text(c: Column | str) -> Column:
    """true/false in any letter case; NULL otherwise."""
    lowered = F.lower(_col(c))
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def exact_product(a: Column, b: Column) -> Column:
    """``a * b`` of two DECIMAL(28,10), rounded half-up to 10 places; NULL if either is NULL or the result does not fit.

    The digits are multiplied as whole numbers, which is exact: a product with more than 38 digits does not fit anyway.
    """
    def digits(c: Column) -> Column:
        return F.translate(F.abs(c).cast(DECIMAL).cast("string"), ".", "").cast("decimal(28,0)")

    product = F.try_multiply(digits(a), digits(b)).cast("string")
    padded = F.when(F.length(product) > 20, product).otherwise(F.lpad(product, 21, "0"))
    whole = padded.substr(F.lit(1), F.length(padded) - 20)
    sign = F.when((a < 0) != (b < 0), "-").otherwise("")
    return F.concat(sign, whole, F.lit("."), F.right(padded, F.lit(20))).try_cast(DECIMAL)
