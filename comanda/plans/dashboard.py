"""The dashboard's tables, computed once for each version of the star and kept beside it.

All of them are made from totals of delivered orders by month, buyer and
restaurant.  The totals outlive a version: when a new star arrives, only months
whose orders changed are summed again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.money import CENTS, cents_as_long, format_amount, format_brl, rounded_mean
from comanda.functions.time import month_start
from comanda.operators.analytics import cents_to_money, revenue_share_by_state
from comanda.operators.cleaning import clean_orders, clean_users, unique_rows
from comanda.operators.model import Star, dim_date, dim_restaurants, dim_users, fact_orders
from comanda.operators.relational import filter_status, sort_by_group_measure, sort_by_measure
from comanda.plans.warehouse import NAMESPACE, published_version, read_star
from comanda.session import dealt, fresh_path
from comanda.sources.parts import read_parts, replace_parts
from comanda.sources.raw import read_orders, read_restaurants, read_users
from comanda.sources.tables import name_tables
from comanda.sources.versions import latest_version, record_version

TABLES = ("kpis", "ticket_medio", "ranking_estados", "participacao_estados", "cubo")


def refresh_totals(spark: SparkSession, fact: DataFrame, store_dir: str) -> DataFrame:
    """Delivered orders (``n``) and revenue (``cents``) by ``mes``, ``usuario_id`` and ``restaurante_id``.

    Kept under ``store_dir`` by month.  A month is summed again only if a digest of
    its order rows differs from the one kept with its totals.  Digests are written
    last, so a run that stops in between is made good by the next one.
    """
    month, row = month_start("tempo_id").alias("mes"), F.xxhash64(*sorted(fact.columns))
    digest = F.concat_ws("/", F.count("*"), F.bit_xor(row), F.sum(F.shiftrightunsigned(row, 32)))
    # One row a month.
    months = fact.groupBy(month).agg(F.count("*").alias("n"), digest.alias("digest")).collect()
    found = {str(r.mes): r.digest for r in months}
    kept = read_parts(spark, f"{store_dir}/resumos")
    kept = {} if kept is None else {r.mes: r.digest for r in kept.collect()}
    changed = sorted(m for m in found if found[m] != kept.get(m))
    gone = set(kept) - set(found)
    if changed or gone or not kept:
        rows = filter_status(fact).where(month_start("tempo_id").cast("string").isin(changed))
        totals = dealt(rows, sum(r.n for r in months), "usuario_id", "restaurante_id").groupBy(month, "usuario_id", "restaurante_id").agg(
            F.count("*").alias("n"), F.sum(cents_as_long("valor_total")).alias("cents")
        )
        replace_parts(totals, f"{store_dir}/totais", "mes", emptied=lambda m: m in changed or m in gone)
        digests = spark.createDataFrame([(m, found[m]) for m in changed], "mes string, digest string")
        replace_parts(digests, f"{store_dir}/resumos", "mes", emptied=gone.__contains__)
    return read_parts(spark, f"{store_dir}/totais")


def order_cube(totals: DataFrame, dim_usuarios: DataFrame, dim_restaurantes: DataFrame) -> DataFrame:
    """Orders, revenue, mean ticket and buyers for each combination of month, buyer state and cuisine, and all subtotals.

    ``por_mes``, ``por_estado`` and ``por_culinaria`` tell which of the three a row
    is split by; the others are null.  A buyer counts once in a group.  As a buyer
    has one state, buyers are only told apart within states, and the states' numbers
    add up to the totals.
    """
    own = totals.join(dim_restaurantes.select("restaurante_id", "tipo_culinaria"), "restaurante_id")
    # Each row becomes four below.  With all of a buyer's in one task, only sums over buyers are shuffled.
    own = dealt(own, 4 * totals.count(), "usuario_id").join(dim_usuarios.select("usuario_id", "usuario_estado"), "usuario_id")
    sums = [F.sum("n").alias("n"), F.sum("cents").alias("cents")]
    buyers = own.groupBy("mes", "tipo_culinaria", "usuario_id", "usuario_estado").agg(*sums)

    def split(df: DataFrame, flag: str, column: str) -> DataFrame:
        """Each row twice: with the value of ``column``, and with none for the total."""
        both = df.withColumn(flag, F.explode(F.array(F.lit(True), F.lit(False))))
        return both.withColumn(column, F.when(F.col(flag), F.col(column)))

    levels = ["por_mes", "mes", "por_culinaria", "tipo_culinaria"]
    each = split(split(buyers, "por_mes", "mes"), "por_culinaria", "tipo_culinaria")
    each = each.groupBy(*levels, "usuario_estado", "usuario_id").agg(*sums)
    by_state = each.groupBy(*levels, "usuario_estado").agg(*sums, F.count("*").alias("compradores"))
    out = split(by_state, "por_estado", "usuario_estado").groupBy(*levels, "por_estado", "usuario_estado")
    return out.agg(*sums, F.sum("compradores").alias("compradores")).select(
        "por_mes", "por_estado", "por_culinaria", "mes", "usuario_estado", "tipo_culinaria",
        F.col("n").alias("n_pedidos"), cents_to_money("cents").alias("faturamento_total"),
        rounded_mean("cents", "n").alias("ticket_medio"), "compradores",
    )


def _tables(totals: DataFrame, star: Star) -> dict[str, DataFrame]:
    sums = [F.sum("n").alias("n"), F.sum("cents").alias("cents")]
    money = cents_to_money("cents").alias("faturamento_total")
    kpis = totals.agg(*sums).select(F.coalesce("n", F.lit(0)).alias("total_pedidos"), money)
    cuisines = totals.groupBy("restaurante_id").agg(*sums).join(star.dim_restaurantes, "restaurante_id").groupBy("tipo_culinaria").agg(*sums)
    placed = totals.join(star.dim_usuarios, "usuario_id").join(star.dim_restaurantes, "restaurante_id")
    ranking = placed.groupBy("usuario_estado", "restaurante_nome").agg(*sums).select("usuario_estado", "restaurante_nome", money)
    return {
        "kpis": kpis.select(
            "*", format_brl("faturamento_total").alias("faturamento_brl"), format_amount("faturamento_total").alias("faturamento_texto")
        ),
        "ticket_medio": sort_by_measure(
            cuisines.select("tipo_culinaria", rounded_mean("cents", "n").alias("ticket_medio"), F.col("n").alias("total_pedidos")), "ticket_medio"
        ),
        "ranking_estados": sort_by_group_measure(
            ranking.select("*", format_amount("faturamento_total").alias("faturamento_texto")), "usuario_estado", "faturamento_total"
        ),
        "cubo": order_cube(totals, star.dim_usuarios, star.dim_restaurantes),
    }


def dashboard_datasets(spark: SparkSession, version_dir: str, store_dir: str) -> dict[str, DataFrame]:
    """The dashboard's tables for the star in ``version_dir``, each row of which is an order.

    The first call computes and stores them there; later ones, in any session,
    read them back without touching the orders.  ``store_dir`` keeps the monthly
    totals that versions share.
    """
    log = f"{version_dir}/painel/versoes"
    folder = latest_version(spark, log)
    if folder is None:
        star = read_star(spark, version_dir)
        folder = f"{version_dir}/painel/{uuid.uuid4().hex}"
        for name, df in _tables(refresh_totals(spark, star.fato_pedidos, store_dir), star).items():
            df.write.parquet(f"{folder}/{name}")
        # The states' shares follow from the stored ranking, which is far smaller than the totals.
        ranking = spark.read.parquet(f"{folder}/ranking_estados")
        revenue_share_by_state(ranking).write.parquet(f"{folder}/participacao_estados")
        record_version(spark, log, folder)
    return {name: spark.read.parquet(f"{folder}/{name}") for name in TABLES}


def publish_dashboard(spark: SparkSession, warehouse_dir: str, namespace: str = NAMESPACE) -> dict[str, DataFrame]:
    """Bring the dashboard in step with the published star, and name its tables ``dw.painel_cubo`` and so on."""
    version_dir = published_version(spark, warehouse_dir)
    if version_dir is None:
        raise FileNotFoundError(f"no published star under {warehouse_dir}")
    tables = dashboard_datasets(spark, version_dir, f"{warehouse_dir}/painel")
    folder = latest_version(spark, f"{version_dir}/painel/versoes")
    name_tables(spark, namespace, {f"painel_{name}": f"{folder}/{name}" for name in TABLES})
    return tables


def _source_datasets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The tables over all valid orders of a source folder; its keys aren't checked, as reports count every order row."""
    found = read_orders(spark, source_dir)
    orders = unique_rows(dealt(clean_orders(found), found.count(), "id_pedido", "id_usuario"))
    restaurants, users = read_restaurants(spark, source_dir), clean_users(read_users(spark, source_dir))
    warehouse_dir = fresh_path(spark, "painel")
    fact_orders(orders).write.parquet(f"{warehouse_dir}/estrela/fato_pedidos")
    for name, df in {"dim_restaurantes": dim_restaurants(restaurants), "dim_usuarios": dim_users(users), "dim_tempo": dim_date(orders.limit(0))}.items():
        df.write.parquet(f"{warehouse_dir}/estrela/{name}")
    return dashboard_datasets(spark, f"{warehouse_dir}/estrela", f"{warehouse_dir}/totais")


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders, revenue, mean ticket and buyers by month, state and cuisine, with all subtotals."""
    return _source_datasets(spark, source_dir)["cubo"]


def dashboard_datasets_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's single-measure tables in one frame.

    ``tabela`` names the table, ``chave`` its row and ``valor`` / ``contagem`` its
    measures, so all can be read in one pass.
    """
    data = _source_datasets(spark, source_dir)

    def rows(name: str, key, value, count=F.lit(None).cast("bigint")) -> DataFrame:
        return data[name].select(
            F.lit(name).alias("tabela"), key.alias("chave"), F.col(value).cast(CENTS).alias("valor"), count.alias("contagem")
        )

    return (
        rows("kpis", F.lit("total"), "faturamento_total", F.col("total_pedidos"))
        .union(rows("ticket_medio", F.col("tipo_culinaria"), "ticket_medio", F.col("total_pedidos")))
        .union(rows("ranking_estados", F.concat_ws(" | ", F.coalesce("usuario_estado", F.lit("")), "restaurante_nome"), "faturamento_total"))
        .union(rows("participacao_estados", F.col("usuario_estado"), "faturamento_total"))
    )


DASHBOARD_CUBE_SQL = """
WITH v AS (SELECT DISTINCT * FROM pedidos WHERE valor_total IS NOT NULL AND NOT isnan(valor_total) AND valor_total > 0),
o AS (SELECT CAST(date_trunc('month', strptime(data_pedido, '%Y-%m-%d %H:%M:%S')) AS DATE) AS mes, u.estado, r.tipo_culinaria,
             v.id_usuario, CAST(CAST(valor_total AS DECIMAL(18,2)) * 100 AS BIGINT) AS cents
      FROM v JOIN usuarios u USING (id_usuario) JOIN restaurantes r USING (id_restaurante) WHERE status = 'Entregue')
SELECT GROUPING(mes) = 0, GROUPING(estado) = 0, GROUPING(tipo_culinaria) = 0, mes, estado, tipo_culinaria, COUNT(*),
       CAST(SUM(cents) / 100.0 AS DECIMAL(18,2)), CAST(((2 * SUM(cents) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(18,2)),
       COUNT(DISTINCT id_usuario)
FROM o GROUP BY CUBE (mes, estado, tipo_culinaria)
"""
