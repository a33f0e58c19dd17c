"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from built-in Spark
functions, so it stays inside whole-stage code generation.
"""

from comanda.functions.money import (
    CENTS,
    exact_mean,
    format_amount,
    format_brl,
    rounded_mean,
    to_cents,
)
from comanda.functions.text import (
    BRAZILIAN_STATES,
    CANONICAL_FEED_STATUSES,
    CANONICAL_ORDER_STATUSES,
    fold_text,
    normalize_state,
    title_case_status,
)
from comanda.functions.time import (
    TS_FORMAT,
    date_key,
    date_parts,
    month_start,
    parse_timestamp,
    weekday_name,
)
from comanda.functions.validity import DELIVERED, CANCELLED, is_valid_amount

__all__ = [
    "BRAZILIAN_STATES",
    "CANCELLED",
    "CANONICAL_FEED_STATUSES",
    "CANONICAL_ORDER_STATUSES",
    "CENTS",
    "DELIVERED",
    "TS_FORMAT",
    "date_key",
    "date_parts",
    "exact_mean",
    "fold_text",
    "format_amount",
    "format_brl",
    "is_valid_amount",
    "month_start",
    "normalize_state",
    "parse_timestamp",
    "rounded_mean",
    "title_case_status",
    "to_cents",
    "weekday_name",
]
