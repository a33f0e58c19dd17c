"""What makes an order row usable, and the status values the reports filter on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status texts of the order extract, compared exactly (case and spaces matter).
DELIVERED = "Entregue"
CANCELLED = "Cancelado"
ON_THE_WAY = "Em Rota"


def is_valid_amount(col: str | Column = "valor_total") -> Column:
    """True when the amount is present, not NaN and strictly positive.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the explicit
    ``isnan`` guard keeps NaN amounts out.  The ``> 0`` part is pushed to the
    Parquet reader as ``IsNotNull`` and ``GreaterThan`` filters.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c > F.lit(0.0)) & ~F.isnan(c)
