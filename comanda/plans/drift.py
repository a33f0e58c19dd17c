"""Whether order amounts shift from one month to the next, told from small stored sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comanda.plans.inputs import order_fact
from comanda.session import fresh_path
from comanda.sources.parts import read_parts, replace_parts

# A quantile sketch of this size errs by about 0.3% of the orders in rank.
SKETCH_SIZE = 1000

# Distributions are compared at this many steps of each one's quantiles.
STEPS = 200


def store_daily_amounts(fact: DataFrame, table_dir: str) -> None:
    """Store one quantile sketch of the order amounts for each date in ``fact`` (``valor_total``, ``tempo_id``).

    Only the dates in ``fact`` are replaced: pass all orders of the dates that changed.
    """
    amounts = fact.groupBy(F.col("tempo_id").alias("dia"))
    sketch = F.kll_sketch_agg_double(F.col("valor_total").cast("double"), F.lit(SKETCH_SIZE))
    replace_parts(amounts.agg(sketch.alias("valores")), table_dir, "dia")


def sketch_distance(a: Column, b: Column) -> Column:
    """Largest difference between the shares of two sketches' values that lie at or below any amount (0 to 1).

    Each share is known to half a step, so the distance errs by one step at most
    beside the sketches' own error.
    """
    middles = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    steps = F.struct(F.kll_sketch_get_quantile_double(a, middles).alias("a"), F.kll_sketch_get_quantile_double(b, middles).alias("b"))

    def largest(s: Column) -> Column:
        below = lambda side, x: F.size(F.filter(s[side], lambda v: v <= x))
        return F.array_max(F.transform(F.array_union(s["a"], s["b"]), lambda x: F.abs(below("a", x) - below("b", x)))) / STEPS

    # The steps are worked out once for each pair of sketches.
    return F.transform(F.array(steps), largest)[0]


def monthly_drift(days: DataFrame) -> DataFrame:
    """Per month: orders, median and 95th percentile of the amounts, and their distance from the calendar month before.

    The distance is null where the month before has no orders.
    """
    months = days.groupBy(F.trunc("dia", "month").alias("mes")).agg(F.kll_merge_agg_double("valores").alias("valores"))
    # One sketch of bounded size a month, so this join is small whatever the orders.
    before = months.select(F.add_months("mes", 1).alias("mes"), F.col("valores").alias("antes"))
    return months.join(before, "mes", "left").select(
        "mes",
        F.kll_sketch_get_n_double("valores").alias("pedidos"),
        F.kll_sketch_get_quantile_double("valores", F.lit(0.5)).alias("mediana"),
        F.kll_sketch_get_quantile_double("valores", F.lit(0.95)).alias("p95"),
        F.when(F.col("antes").isNotNull(), sketch_distance(F.col("valores"), F.col("antes"))).alias("distancia"),
    )


def order_amount_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's order amounts moved from those of the month before."""
    table_dir = fresh_path(spark, "valores_por_dia")
    store_daily_amounts(order_fact(spark, source_dir, with_time=True), table_dir)
    return monthly_drift(read_parts(spark, table_dir))
