"""Plans of the reports: partial aggregation before every shuffle, no pair-producing joins, no Python."""

import pytest

from snapmerge.plans import landing_reports
from tests.conftest import plan_text


def plan_of(df):
    return plan_text(df)


@pytest.mark.parametrize(
    "name",
    ["march_merge_outcomes", "landing_inventory", "approx_changed_keys_per_date", "firm_key_collisions", "extract_malformed_lines"],
)
def test_report_plans(spark, sf001, name):
    df = getattr(landing_reports, name)(spark, sf001)
    df.collect()
    plan = plan_of(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    if "HashAggregate" in plan or "ObjectHashAggregate" in plan:
        assert "partial_" in plan


def test_inventory_reads_only_key_and_date(spark, sf001):
    plan = plan_of(landing_reports.landing_inventory(spark, sf001))
    assert "ReadSchema: struct<ID:bigint,TECHNICAL_DATE:string>" in plan
