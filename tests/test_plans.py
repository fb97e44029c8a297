"""Test every plan against its reference SQL on sample, edge-case and empty datasets."""

import pytest

from pagetide.plans.catalog import all_plans
from tests.comparing import assert_matches_sql, get_plan_sql
from tests.side_by_side import started

PLANS = all_plans()


def check_plan(spark, name, data_dir):
    # Use a new session in a time zone far from UTC to verify that plans need no session setup.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    result_df = PLANS[name](session, str(data_dir))
    if sql := get_plan_sql(name):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def plan_outcome(request, spark, data_root, odd_data, empty_data):
    data_dirs = {"sample": data_root / "sf0.001", "odd": odd_data, "empty": empty_data}
    with started(
        request, lambda name, data: check_plan(spark, name, data_dirs[data])
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_plan_matches_reference_sql(plan_outcome, data, name):
    plan_outcome(name=name, data=data)
