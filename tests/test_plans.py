"""Physical plans: partial aggregation before shuffles, pruned scans, pushed filters."""

from crawltables import queries
from crawltables.sources.snapshot import latest_responses
from crawltables.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_combines_before_the_shuffle(spark, sf001):
    plan = plan_of(latest_responses(read_table(spark, sf001, "responses")))
    # One shuffle, fed by a map-side partial max_by: a hot URL sends one row per task.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan
    assert "elapsed_ms" not in plan


def test_host_summary_shuffles_no_bodies(spark, sf001):
    plan = plan_of(queries.host_fetch_summary(spark, sf001))
    for line in plan.splitlines():
        if "Exchange" in line:
            assert "body#" not in line
