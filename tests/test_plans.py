"""Physical plans: the shapes that keep the reports cheap at scale."""

import pytest

from comanda.plans import customers, revenue


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_three_limits_each_state_before_ranking(spark, small_dir):
    assert "WindowGroupLimit" in plan_text(revenue.top_restaurants_by_state(spark, small_dir))


def test_churn_reads_orders_once_for_activity_and_once_for_times(spark, small_dir):
    text = plan_text(customers.churned_users(spark, small_dir))
    scans = [line for line in text.splitlines() if "pedidos.parquet" in line]
    activity = {line.split("FileScan")[1].split("]")[0] for line in scans if "id_usuario" in line.split("Batched")[0]}
    assert len(activity) == 1
    assert "GreaterThan(valor_total,0.0)" in text


@pytest.mark.parametrize(
    "report",
    [revenue.avg_ticket_by_cuisine, revenue.top_restaurants_by_state, revenue.delivered_kpis, revenue.revenue_share_by_state],
)
def test_core_reports_stay_in_the_jvm_and_push_filters_to_the_scan(spark, small_dir, report):
    text = plan_text(report(spark, small_dir))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "GreaterThan(valor_total,0.0)" in text
    assert "IsNotNull(valor_total)" in text


def test_average_ticket_aggregates_before_joining_restaurants(spark, small_dir):
    text = plan_text(revenue.avg_ticket_by_cuisine(spark, small_dir))
    # The restaurant join sits above a per-restaurant aggregate, not above raw orders.
    join_at = text.find("Join")
    assert join_at != -1 and "HashAggregate" in text[join_at:]
