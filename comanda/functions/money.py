"""Exact money arithmetic and currency text.

Amounts arrive as doubles with two decimals.  Summing doubles depends on the
order of addition, so every report converts the amount to ``DECIMAL(18,2)``
once (rounding half away from zero, which Spark's decimal cast does) and sums
exact decimals.  Means are rounded from integer cents with integral division,
which is exact for any row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"
SUM_TYPE = "decimal(28,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(col: str | Column = "valor_total") -> Column:
    """Double amount -> ``DECIMAL(18,2)``, failing instead of silently nulling.

    Spark casts an infinite double to NULL even in ANSI mode, and an
    out-of-range value to NULL when ANSI is off; both would make money vanish
    from every total, so they raise.
    """
    c = _col(col)
    cast = c.cast(CENTS)
    return F.when(
        c.isNotNull() & cast.isNull(),
        F.raise_error(F.concat(F.lit("amount cannot be stored as cents: "), c.cast("string"))),
    ).otherwise(cast)


def cents_as_long(col: str | Column) -> Column:
    """``DECIMAL(18,2)`` amount -> whole number of cents as ``BIGINT``."""
    return (_col(col) * F.lit(100)).cast("bigint")


def rounded_mean(cents_sum: str | Column, n: str | Column) -> Column:
    """Mean of an exact amount, rounded half away from zero to cents.

    ``cents_sum`` is the sum of the amounts in whole cents (``BIGINT``) and
    ``n`` the number of amounts.  ``(2*|s| + n) div (2*n)`` is the rounded
    quotient in cents without any intermediate rounding, so a mean of
    15.004999... never becomes 15.01 and one of 15.005 always does.
    """
    s = _col(cents_sum).cast("bigint")
    k = _col(n).cast("bigint")
    magnitude = F.call_function("div", F.abs(s) * 2 + k, k * 2)
    cents = F.when(s < 0, -magnitude).otherwise(magnitude)
    return F.when(k > 0, (cents.cast("decimal(20,0)") / F.lit(100)).cast(CENTS))


def exact_mean(amount_cents: str | Column) -> Column:
    """Aggregate: rounded mean of a ``DECIMAL(18,2)`` column, in cents."""
    c = _col(amount_cents)
    return rounded_mean(F.sum(cents_as_long(c)), F.count(c))


def format_brl(col: str | Column) -> Column:
    """Brazilian currency text: ``R$ 1.234,50`` (dot groups thousands, comma before cents)."""
    c = _col(col)
    return F.when(
        c.isNotNull(),
        F.concat(F.lit("R$ "), F.translate(F.format_number(c, 2), ",.", ".,")),
    )


def format_amount(col: str | Column) -> Column:
    """Plain currency text: ``R$ 1234.50`` (no grouping, dot before cents)."""
    c = _col(col)
    return F.when(c.isNotNull(), F.concat(F.lit("R$ "), c.cast(SUM_TYPE).cast("string")))
