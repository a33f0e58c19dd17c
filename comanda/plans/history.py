"""The dated history of each user's state, and orders counted for the state of their time."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.operators.analytics import cents_to_money, delivered_totals
from comanda.sources.versions import latest_version, record_version

_HISTORY = "usuario_id long, usuario_estado string, valido_de date, valido_ate date"


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per user and time with the same state; ``valido_ate`` is null while it holds."""
    folder = latest_version(spark, f"{table_dir}/versoes")
    return spark.read.parquet(folder) if folder else spark.createDataFrame([], _HISTORY)


def add_user_list(spark: SparkSession, users: DataFrame, day: dt.date | str, table_dir: str) -> bool:
    """Bring the history up to the full user list (``usuario_id``, ``usuario_estado``) of ``day``.

    Only the stored history and this list are read.  A state that changed, or whose
    user has left the list, ends on ``day``; the new one begins then.  Lists must
    come in order: one that is not later than the last is not added again, and
    False is returned.
    """
    folder = latest_version(spark, f"{table_dir}/versoes")
    day = str(day)
    if folder and folder.rsplit("/", 2)[1] >= day:
        return False
    now, date = users.select("usuario_id", F.col("usuario_estado").alias("_estado"), F.lit(True).alias("_listed")), F.lit(day).cast("date")
    before = read_history(spark, table_dir)
    both = before.where("valido_ate is null").withColumn("_known", F.lit(True)).join(now, "usuario_id", "full")
    same = F.coalesce("_known", F.lit(False)) & F.coalesce("_listed", F.lit(False)) & F.col("usuario_estado").eqNullSafe(F.col("_estado"))
    kept = both.where("_known").withColumn("valido_ate", F.when(~same, date)).select(*before.columns)
    begun = both.where(F.col("_listed") & ~same).select("usuario_id", F.col("_estado").alias("usuario_estado"), date.alias("valido_de"), F.lit(None).cast("date").alias("valido_ate"))
    target = f"{table_dir}/listas/{day}/{uuid.uuid4().hex}"
    before.where("valido_ate is not null").unionByName(kept).unionByName(begun).write.parquet(target)
    record_version(spark, f"{table_dir}/versoes", target)
    return True


def revenue_by_state_held(history: DataFrame, fact: DataFrame) -> DataFrame:
    """The history with the delivered orders (``n_pedidos``, ``faturamento_total``) from the time that each row covers."""
    totals = delivered_totals(fact.where(F.col("usuario_id").isNotNull()), ["usuario_id", "tempo_id"]).withColumnRenamed("usuario_id", "_usuario")
    inside = (F.col("tempo_id") >= F.col("valido_de")) & (F.col("valido_ate").isNull() | (F.col("tempo_id") < F.col("valido_ate")))
    joined = history.join(totals, (F.col("usuario_id") == F.col("_usuario")) & inside, "left")
    sums = joined.groupBy(*history.columns).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_pedidos"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    return sums.select(*history.columns, "n_pedidos", cents_to_money("cents").alias("faturamento_total"))
