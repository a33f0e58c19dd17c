"""Daily order files taken in as they land, with a table of daily revenue kept in step.

Every load brings one file of orders for each of some dates.  The stored table
remembers a digest of the file that each date came from, so a file that was
delivered before is recognised by its content and left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.functions.money import cents_as_long
from comanda.functions.validity import DELIVERED
from comanda.operators.analytics import cents_to_money
from comanda.sources.parts import read_parts, replace_parts


def take_in(spark: SparkSession, files: DataFrame, load: int, table_dir: str) -> DataFrame:
    """Work through the files of a load and return its log: ``carga``, ``dia`` and ``situacao`` of each file.

    ``files`` has the orders with ``dia``, the date of the file they are in, and
    ``valor_total`` as exact cents.  Files are ``nova``, ``alterada`` or
    ``inalterada``; only the first two are summed, and replace their dates.  The log is
    written before the table and kept once it is there, so a load that stopped
    halfway can be run again.
    """
    row = F.xxhash64(*sorted(files.columns))
    digest = F.concat_ws("/", F.count("*"), F.bit_xor(row), F.sum(F.shiftrightunsigned(row, 32))).alias("resumo")
    # One row a day, here and below.
    found = {r.dia: r.resumo for r in files.groupBy("dia").agg(digest).collect()}
    stored = read_parts(spark, f"{table_dir}/dias")
    before = {} if stored is None else {r.dia: r.resumo for r in stored.select("dia", "resumo").collect()}
    state = {day: "nova" if day not in before else "alterada" if before[day] != found[day] else "inalterada" for day in found}
    log = read_parts(spark, f"{table_dir}/cargas", str(load).__eq__)
    if log is None or log.isEmpty():
        replace_parts(spark.createDataFrame([(load, day, s) for day, s in state.items()], "carga int, dia date, situacao string"), f"{table_dir}/cargas", "carga")
    fresh = [day for day, s in state.items() if s != "inalterada"]
    if fresh:
        delivered = F.col("status") == DELIVERED
        days = files.where(F.col("dia").isin(fresh)).groupBy("dia").agg(
            F.lit(load).alias("carga"), F.count("*").alias("n_pedidos"), F.count_if(delivered).alias("n_entregues"),
            cents_to_money(F.coalesce(F.sum(F.when(delivered, cents_as_long("valor_total"))), F.lit(0))).alias("faturamento_total"), digest,
        )
        replace_parts(days, f"{table_dir}/dias", "dia")
    return read_parts(spark, f"{table_dir}/cargas", str(load).__eq__)


def daily_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table: one row per date, with the load that last changed it."""
    return read_parts(spark, f"{table_dir}/dias").drop("resumo")
