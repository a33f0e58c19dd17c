"""Loading the raw layer and rebuilding the star schema.

* ``ingest`` reads the three landed sources with declared schemas, drops
  orders with a missing, NaN, zero or negative amount before any time is read,
  parses order and sign-up times strictly and replaces the raw layer.  The
  removed-row count comes from the Parquet footers of input and output.
* ``rebuild_star`` writes the four star tables to a fresh version folder,
  checks primary and foreign keys on what was written, and publishes the
  version (an entry in a publication log, and names such as
  ``dw.fato_pedidos`` that every session can query) only when no key is
  violated, so a failed rebuild leaves the previous star in place.
* ``nightly_etl_run`` chains the two, stops at the first failure and reports
  each step; ``run_nightly`` is the raising form for schedulers.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.validity import is_valid_amount
from comanda.operators.cleaning import clean_orders, clean_users, unique_rows
from comanda.operators.model import (
    Star,
    dim_date as _dim_date,
    dim_restaurants as _dim_restaurants,
    dim_users as _dim_users,
    fact_orders as _fact_orders,
    star_violations,
)
from comanda.functions.time import TS_FORMAT, parse_timestamp
from comanda.session import fresh_path, stored
from comanda.sources.raw import read_orders, read_restaurants, read_users
from comanda.sources.parts import read_parts, replace_parts
from comanda.sources.tables import create_table_as, name_tables
from comanda.sources.versions import latest_version, record_version

RAW_TABLES = ("raw_restaurantes", "raw_usuarios", "raw_pedidos")
# Rows read, kept and removed by a load of the orders.
LOAD_REPORT = "lidas long, mantidas long, removidas long"
STAR_TABLES = ("dim_restaurantes", "dim_usuarios", "dim_tempo", "fato_pedidos")
# Namespace in which the published star is queried by name.
NAMESPACE = "dw"


class WarehouseKeyViolation(RuntimeError):
    """The rebuilt star breaks a primary or foreign key; it was not published."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


@dataclass(frozen=True)
class RawLayer:
    restaurants: DataFrame
    users: DataFrame
    orders: DataFrame
    path: str


@dataclass(frozen=True)
class IngestReport:
    raw: RawLayer
    rows_in: int
    rows_kept: int

    @property
    def rows_removed(self) -> int:
        return self.rows_in - self.rows_kept


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_orders(spark: SparkSession, source_dir: str, raw_dir: str) -> tuple[DataFrame, int, int]:
    """Clean and store the orders; returns the stored table and (rows read, rows kept).

    Both counts come from Parquet footers (the landed extract and the written
    raw table), so they cost no extra pass over the rows.  They are also kept
    beside the table, in ``relatorio_pedidos``.
    """
    orders = read_orders(spark, source_dir)
    kept = _write(clean_orders(orders), f"{raw_dir}/raw_pedidos")
    rows_in, rows_kept = orders.count(), kept.count()
    report = spark.createDataFrame([(rows_in, rows_kept, rows_in - rows_kept)], LOAD_REPORT)
    report.coalesce(1).write.parquet(f"{raw_dir}/relatorio_pedidos")
    return kept, rows_in, rows_kept


def ingest(spark: SparkSession, source_dir: str, raw_dir: str | None = None) -> IngestReport:
    """Load the sources in ``source_dir`` into a new raw layer under ``raw_dir``.

    Each load has a folder of its own, named in the report.  Once it is complete
    its tables take over the names ``raw.raw_restaurantes``, ``raw.raw_usuarios``
    and ``raw.raw_pedidos``, so a load that fails leaves the earlier ones in place.
    """
    raw_dir = f"{raw_dir}/{uuid.uuid4().hex}" if raw_dir else fresh_path(spark, "raw")
    restaurants = _write(read_restaurants(spark, source_dir), f"{raw_dir}/raw_restaurantes")
    users = _write(clean_users(read_users(spark, source_dir)), f"{raw_dir}/raw_usuarios")
    orders, rows_in, rows_kept = ingest_orders(spark, source_dir, raw_dir)
    name_tables(spark, "raw", {name: f"{raw_dir}/{name}" for name in RAW_TABLES})
    return IngestReport(RawLayer(restaurants, users, orders, raw_dir), rows_in, rows_kept)


def ingest_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order extract into a fresh raw layer and return the stored rows."""
    orders, _, _ = ingest_orders(spark, source_dir, fresh_path(spark, "raw"))
    return orders


def ingest_raw_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the user list into a fresh raw layer (sign-up parsed) and return the stored rows."""
    path = f"{fresh_path(spark, 'raw')}/raw_usuarios"
    return _write(clean_users(read_users(spark, source_dir)), path)


def ingest_raw_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the restaurant list unchanged into a fresh raw layer and return the stored rows."""
    path = f"{fresh_path(spark, 'raw')}/raw_restaurantes"
    return _write(read_restaurants(spark, source_dir), path)


INGEST_RAW_ORDERS_SQL = """
SELECT id_pedido, id_usuario, id_restaurante, strptime(data_pedido, '%Y-%m-%d %H:%M:%S') AS data_pedido,
       valor_total, status
FROM pedidos WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0
"""

INGEST_RAW_USERS_SQL = """
SELECT id_usuario, nome, estado, strptime(data_cadastro, '%Y-%m-%d %H:%M:%S') AS data_cadastro FROM usuarios
"""

INGEST_RAW_RESTAURANTS_SQL = "SELECT id_restaurante, nome, tipo_culinaria FROM restaurantes"


# --- the star -------------------------------------------------------------


def star_from_raw(raw: RawLayer) -> Star:
    """The four star tables as lazy plans over the raw layer."""
    return Star(
        dim_restaurantes=_dim_restaurants(raw.restaurants),
        dim_usuarios=_dim_users(raw.users),
        dim_tempo=_dim_date(raw.orders),
        fato_pedidos=_fact_orders(raw.orders),
    )


def read_star(spark: SparkSession, version_dir: str) -> Star:
    """Open a written star version."""
    tables = {name: spark.read.parquet(f"{version_dir}/{name}") for name in STAR_TABLES}
    return Star(**tables)


def published_version(spark: SparkSession, warehouse_dir: str) -> str | None:
    """The folder of the currently published star, or None before the first publish.

    Publications are appended to a log, never overwritten; the latest entry wins.
    """
    return latest_version(spark, f"{warehouse_dir}/published")


def read_published_star(spark: SparkSession, warehouse_dir: str) -> Star:
    version = published_version(spark, warehouse_dir)
    if version is None:
        raise FileNotFoundError(f"no published star under {warehouse_dir}")
    return read_star(spark, version)


def publish_star(spark: SparkSession, warehouse_dir: str, version_dir: str, namespace: str = NAMESPACE) -> None:
    """Record a complete star version as the published one and give its tables their fixed names.

    Dimensions come first, so that an order that can be seen has its user and restaurant.
    """
    record_version(spark, f"{warehouse_dir}/published", version_dir)
    name_tables(spark, namespace, {name: f"{version_dir}/{name}" for name in STAR_TABLES})


@dataclass(frozen=True)
class BuildResult:
    version_dir: str
    violations: DataFrame
    n_violations: int

    @property
    def published(self) -> bool:
        return self.n_violations == 0


def write_star(spark: SparkSession, star: Star, warehouse_dir: str) -> tuple[str, DataFrame]:
    """Write a new star version and check its keys on the written files.

    Returns the version's folder and the violations, which are stored in it.
    """
    version_dir = f"{warehouse_dir}/versions/{uuid.uuid4().hex}"
    for name, df in star.tables().items():
        df.write.mode("errorifexists").parquet(f"{version_dir}/{name}")
    return version_dir, _write(star_violations(read_star(spark, version_dir)), f"{version_dir}/_violations")


def rebuild_star(
    spark: SparkSession, raw: RawLayer, warehouse_dir: str, *, fail_on_violation: bool = True, namespace: str = NAMESPACE
) -> BuildResult:
    """Write a new star version, check its keys, publish it only when clean.

    The published tables can be queried as ``dw.fato_pedidos`` and so on (or in
    another ``namespace``) from any session.  With violations the published
    version and names are left as they were and, with ``fail_on_violation``, an
    error is raised.
    """
    version_dir, violations = write_star(spark, star_from_raw(raw), warehouse_dir)
    n = violations.count()
    if n == 0:
        publish_star(spark, warehouse_dir, version_dir, namespace)
    elif fail_on_violation:
        raise WarehouseKeyViolation(
            f"star at {version_dir} has {n} key violations; the previous star stays published",
            violations,
        )
    return BuildResult(version_dir, violations, n)


def build_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Rebuild the star from a fresh raw layer and return every key violation (none = published).

    This report form returns the violations instead of raising; jobs that
    must stop on a dirty star use ``rebuild_star`` or ``nightly_etl_run``.
    """
    report = ingest(spark, source_dir)
    result = rebuild_star(spark, report.raw, warehouse_dir or fresh_path(spark, "dw"), fail_on_violation=False)
    return result.violations


BUILD_WAREHOUSE_SQL = """
WITH o AS (SELECT * FROM pedidos WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0)
SELECT 'dim_restaurantes' AS table_name, 'restaurante_id' AS column_name, 'duplicate_key' AS kind,
       CAST(id_restaurante AS VARCHAR) AS key_value, COUNT(*) AS n_rows
FROM restaurantes GROUP BY id_restaurante HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_usuarios', 'usuario_id', 'duplicate_key', CAST(id_usuario AS VARCHAR), COUNT(*)
FROM usuarios GROUP BY id_usuario HAVING COUNT(*) > 1
UNION ALL
SELECT 'fato_pedidos', 'pedido_id', 'duplicate_key', CAST(id_pedido AS VARCHAR), COUNT(*)
FROM o WHERE id_pedido IS NOT NULL GROUP BY id_pedido HAVING COUNT(*) > 1
UNION ALL
SELECT 'fato_pedidos', 'pedido_id', 'null_key', NULL, COUNT(*) FROM o WHERE id_pedido IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'fato_pedidos', 'usuario_id', 'orphan', CAST(id_usuario AS VARCHAR), COUNT(*) FROM o
WHERE id_usuario IS NOT NULL AND id_usuario NOT IN (SELECT id_usuario FROM usuarios) GROUP BY id_usuario
UNION ALL
SELECT 'fato_pedidos', 'restaurante_id', 'orphan', CAST(id_restaurante AS VARCHAR), COUNT(*) FROM o
WHERE id_restaurante IS NOT NULL AND id_restaurante NOT IN (SELECT id_restaurante FROM restaurantes) GROUP BY id_restaurante
"""


def dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant dimension over the restaurant list."""
    return _dim_restaurants(read_restaurants(spark, source_dir))


DIM_RESTAURANTS_SQL = """
SELECT id_restaurante AS restaurante_id, nome AS restaurante_nome, tipo_culinaria FROM restaurantes
"""


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension over the user list, sign-up cut to a date."""
    return _dim_users(clean_users(read_users(spark, source_dir)))


DIM_USERS_SQL = """
SELECT id_usuario AS usuario_id, nome AS usuario_nome, estado AS usuario_estado,
       CAST(strptime(data_cadastro, '%Y-%m-%d %H:%M:%S') AS DATE) AS data_cadastro FROM usuarios
"""


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension: each calendar date with a valid order, any status."""
    return _dim_date(clean_orders(read_orders(spark, source_dir)))


DIM_DATE_SQL = """
WITH d AS (SELECT DISTINCT CAST(strptime(data_pedido, '%Y-%m-%d %H:%M:%S') AS DATE) AS tempo_id FROM pedidos
           WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0)
SELECT tempo_id, CAST(year(tempo_id) AS INTEGER) AS ano, CAST(month(tempo_id) AS INTEGER) AS mes,
       CAST(day(tempo_id) AS INTEGER) AS dia, rpad(dayname(tempo_id), 9, ' ') AS dia_semana FROM d
"""


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact: one row per valid extract row (repeats kept), exact amount, date key."""
    return _fact_orders(clean_orders(read_orders(spark, source_dir)))


FACT_ORDERS_SQL = """
SELECT id_pedido AS pedido_id, id_usuario AS usuario_id, id_restaurante AS restaurante_id,
       CAST(strptime(data_pedido, '%Y-%m-%d %H:%M:%S') AS DATE) AS tempo_id,
       CAST(valor_total AS DECIMAL(18,2)) AS valor_total, status
FROM pedidos WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0
"""


def run_nightly(spark: SparkSession, source_dir: str, warehouse_dir: str) -> BuildResult:
    """Scheduler form of the nightly run: load, rebuild, publish; raise on the first failure."""
    report = ingest(spark, source_dir, f"{warehouse_dir}/raw")
    return rebuild_star(spark, report.raw, warehouse_dir, fail_on_violation=True)


_RUN_LOG_SCHEMA = "etapa string, status string, detalhe string, linhas bigint"


def nightly_etl_run(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the raw-layer load, then the star rebuild, stopping at the first failure.

    Returns the run log, one row per step (``carga_raw``, ``modelagem``,
    ``publicacao``) with ``ok``, ``falhou`` or ``pulada``: a bad time on a
    kept order fails the load and skips the rest; key violations fail the
    rebuild, the new star is not published and the previous one stays.
    """
    warehouse_dir = warehouse_dir or fresh_path(spark, "dw")
    log: list[tuple[str, str, str, int | None]] = []
    try:
        report = ingest(spark, source_dir, f"{warehouse_dir}/raw")
    except Exception as exc:
        log.append(("carga_raw", "falhou", str(exc), None))
        log += [("modelagem", "pulada", "", None), ("publicacao", "pulada", "", None)]
        return spark.createDataFrame(log, _RUN_LOG_SCHEMA)
    log.append(
        ("carga_raw", "ok", f"{report.rows_removed} pedidos invalidos removidos", report.rows_kept)
    )
    try:
        build = rebuild_star(spark, report.raw, warehouse_dir, fail_on_violation=True)
    except Exception as exc:
        found = exc.violations.count() if isinstance(exc, WarehouseKeyViolation) else None
        log.append(("modelagem", "falhou", str(exc), found))
        log.append(("publicacao", "pulada", "", None))
        return spark.createDataFrame(log, _RUN_LOG_SCHEMA)
    facts = read_star(spark, build.version_dir).fato_pedidos.count()
    log.append(("modelagem", "ok", build.version_dir, facts))
    log.append(("publicacao", "ok", build.version_dir, None))
    return spark.createDataFrame(log, _RUN_LOG_SCHEMA)


# --- partitioned fact load -------------------------------------------------


def load_fact_partitions(
    fact: DataFrame, table_dir: str, start: dt.date | str, end: dt.date | str
) -> None:
    """Replace the dates ``start``..``end`` (inclusive) with the fact rows of these days.

    Dates of the range without rows are emptied and others left as they are, so
    a rerun after a failure, or over a changed source, gives the right table.
    """
    rows = fact.where(F.col("tempo_id").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))
    replace_parts(rows, table_dir, "tempo_id", emptied=lambda day: str(start) <= day <= str(end))


def fact_orders_partitioned_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order fact by date, one half of the date span after the other, and return the table."""
    fact = _fact_orders(clean_orders(read_orders(spark, source_dir)))
    table_dir = fresh_path(spark, "fato_pedidos_particionado")
    span = fact.agg(F.min("tempo_id").alias("lo"), F.max("tempo_id").alias("hi")).first()
    if span["lo"] is None:
        return fact.limit(0)
    lo, hi = span["lo"], span["hi"]
    mid = lo + (hi - lo) // 2
    for start, end in ((lo, mid), (mid + dt.timedelta(days=1), hi)):
        if start <= end:
            load_fact_partitions(fact, table_dir, start, end)
    return read_parts(spark, table_dir)


FACT_ORDERS_PARTITIONED_LOAD_SQL = FACT_ORDERS_SQL


# --- merge upsert ----------------------------------------------------------

ORDER_COLUMNS = ("id_pedido", "id_usuario", "id_restaurante", "data_pedido", "valor_total", "status")
RANGE_COL = "_faixa"
# Tables of a merge, in the order in which they are replaced.
MERGE_TABLES = ("quarentena", "pedidos")
# Order numbers per stored range; a delivery rewrites only the ranges it touches.
RANGE_WIDTH = 1_000_000
# Range key of rows without an order number (they always stay in quarantine).
_NO_ID_RANGE = -(1 << 62)


def order_range(width: int):
    return F.coalesce(F.floor(F.col("id_pedido") / F.lit(width)).cast("bigint"), F.lit(_NO_ID_RANGE))


def classify_orders(rows: DataFrame) -> DataFrame:
    """Decide, for a set of distinct valid order rows, which are merged and which quarantined.

    An order number with exactly one distinct valid row whose time parses is
    merged (``destino = 'pedidos'``).  Otherwise all its rows go to
    quarantine with ``motivo`` ``pedido_nulo`` (no order number),
    ``versoes_conflitantes`` (two or more different valid rows) or
    ``data_invalida`` (its one row has an unreadable time).
    """
    versions = rows.groupBy(F.col("id_pedido").alias("_vid")).agg(F.count(F.lit(1)).alias("_n"))
    tagged = rows.join(versions, F.col("id_pedido").eqNullSafe(F.col("_vid"))).drop("_vid")
    readable = F.try_to_timestamp("data_pedido", F.lit(TS_FORMAT)).isNotNull()
    reason = (
        F.when(F.col("id_pedido").isNull(), F.lit("pedido_nulo"))
        .when(F.col("_n") > 1, F.lit("versoes_conflitantes"))
        .when(~readable, F.lit("data_invalida"))
    )
    return tagged.withColumns(
        {"destino": F.when(reason.isNull(), F.lit("pedidos")).otherwise(F.lit("quarentena")), "motivo": reason}
    ).drop("_n")


def merge_state(batch: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Fold an order delivery into the merge state (every distinct valid row ever seen, classified).

    The state is a function of the set of distinct valid rows, so re-delivering
    rows, or delivering them in any split or order, gives the same state.
    """
    rows = batch.where(is_valid_amount("valor_total")).select(*ORDER_COLUMNS)
    if state is not None:
        rows = rows.unionByName(state.select(*ORDER_COLUMNS))
    return classify_orders(unique_rows(rows))


def merged_orders(state: DataFrame) -> DataFrame:
    """The merged order table: one row per order number, time parsed."""
    merged = state.where(F.col("destino") == "pedidos")
    return merged.select(
        *[parse_timestamp("data_pedido").alias(c) if c == "data_pedido" else F.col(c) for c in ORDER_COLUMNS]
    )


def quarantined_orders(state: DataFrame) -> DataFrame:
    """Rows held back, with the reason."""
    return state.where(F.col("destino") == "quarentena").select(*ORDER_COLUMNS, "motivo")


def merge_into(spark: SparkSession, batch: DataFrame, table_dir: str, range_width: int = RANGE_WIDTH) -> DataFrame:
    """Merge a delivery into the stored tables and return the new state of all rows.

    ``table_dir/pedidos`` holds the merged orders and ``table_dir/quarentena`` the
    rows held back, both by order-number range.  Only the ranges the delivery
    touches are read, classified again with the delivery's rows and replaced.
    Order numbers rise with landing order, so a daily delivery touches few
    ranges.  Rows only ever move to the quarantine, which is written first: a run
    that stops in between loses nothing, and running it again completes it.
    """
    incoming = batch.where(is_valid_amount("valor_total")).select(*ORDER_COLUMNS)
    incoming = incoming.withColumn(RANGE_COL, order_range(range_width))

    @cache
    def touched() -> set[str]:
        """Ranges of the delivery, a value for each million order numbers; a table without parts never asks for them."""
        return {str(r[0]) for r in incoming.select(RANGE_COL).distinct().collect()}

    rows = incoming
    for name in MERGE_TABLES:
        old = read_parts(spark, f"{table_dir}/{name}", lambda part: part in touched())
        rows = rows if old is None else rows.unionByName(old.select(*ORDER_COLUMNS, RANGE_COL))
    classified = stored(classify_orders(unique_rows(rows)), "merge/classified")
    for name in MERGE_TABLES:
        replace_parts(classified.where(F.col("destino") == name), f"{table_dir}/{name}", RANGE_COL, emptied=lambda part: part in touched())
    return merge_table(spark, table_dir, "quarentena").unionByName(merge_table(spark, table_dir, "pedidos"))


def merge_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """The stored rows of ``pedidos`` or ``quarentena``."""
    return read_parts(spark, f"{table_dir}/{name}")


def merge_orders_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the order extract into an empty order table and return the merged rows."""
    table_dir = fresh_path(spark, "pedidos_merge")
    merge_into(spark, read_orders(spark, source_dir), table_dir)
    return merged_orders(merge_table(spark, table_dir, "pedidos"))


MERGE_ORDERS_UPSERT_SQL = """
WITH v AS (SELECT DISTINCT * FROM pedidos WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0),
n AS (SELECT id_pedido FROM v WHERE id_pedido IS NOT NULL GROUP BY id_pedido HAVING COUNT(*) = 1)
SELECT v.id_pedido, v.id_usuario, v.id_restaurante, strptime(v.data_pedido, '%Y-%m-%d %H:%M:%S') AS data_pedido,
       v.valor_total, v.status
FROM v JOIN n USING (id_pedido)
WHERE try_strptime(v.data_pedido, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


# --- create table as select -----------------------------------------------


def create_table_as_select(
    spark: SparkSession, source_dir: str, namespace: str = "comanda_raw", name: str = "restaurantes"
) -> DataFrame:
    """Store the restaurant list as ``namespace.name`` (namespace created, old table dropped)."""
    base = fresh_path(spark, f"tables/{namespace}")
    return create_table_as(
        spark,
        namespace,
        name,
        read_restaurants(spark, source_dir),
        location=f"{base}/{name}",
        namespace_location=base,
    )


CREATE_TABLE_AS_SELECT_SQL = "SELECT id_restaurante, nome, tipo_culinaria FROM restaurantes"

