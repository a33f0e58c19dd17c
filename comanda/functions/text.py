"""Text clean-up for states, cuisines and status values."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 27 two-letter codes of the Brazilian states and the Federal District.
BRAZILIAN_STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

# Status texts the order extract is supposed to use.
CANONICAL_ORDER_STATUSES = ("Entregue", "Cancelado", "Em Rota")
# The feed adds the two steps before dispatch.
CANONICAL_FEED_STATUSES = CANONICAL_ORDER_STATUSES + ("Confirmado", "Em Preparo")

# Java regex for white space including tabs and no-break spaces.
_SPACE = r"[\s\p{Z}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(col: str | Column) -> Column:
    """Trim leading and trailing white space, tabs and no-break spaces included."""
    return F.regexp_replace(_col(col), rf"^{_SPACE}+|{_SPACE}+$", "")


def normalize_state(col: str | Column) -> Column:
    """Two-letter state code when the text plainly is one, else NULL.

    Outer white space and case are ignored (``' rj'`` -> ``'RJ'``); full names
    and dotted forms (``'São Paulo'``, ``'S.P.'``) are not guessed.
    """
    code = F.upper(strip_space(col))
    return F.when(code.isin(*BRAZILIAN_STATES), code)


def title_case_status(col: str | Column) -> Column:
    """Status text trimmed of white space with each word capitalised."""
    return F.initcap(strip_space(col))


def _fold(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(bare.lower().split())


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold, na_action="ignore")


def fold_text(col: str | Column) -> Column:
    """Case-, accent- and space-insensitive key for a label.

    Unicode NFKD with combining marks removed, lower-cased, outer white space
    trimmed and inner runs collapsed to one space: ``'SAUDÁVEL'``,
    ``'Saudavel '`` and ``'Saudável'`` all give ``'saudavel'``.

    Spark has no built-in Unicode normaliser, so this is an Arrow-batched
    pandas UDF.  Apply it to the distinct values of a dimension attribute and
    join the mapping back, never to every fact row.
    """
    return _fold_udf(_col(col))
