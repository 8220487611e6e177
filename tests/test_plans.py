"""Plan shape of the flagship and of the numbering: no pairwise joins, no Python,
no window that holds a whole cascade."""

import os
import re

from spreadcast.plans import status_jobs as J


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_pairwise_join_python_or_cascade_window(spark, data_dir):
    plan = _plan(J.linear_holdout_slice(spark, os.path.join(data_dir, "sf0.01")))
    for word in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython"):
        assert word not in plan


def test_curve_windows_never_partition_rows_by_cascade_alone(spark, data_dir):
    plan = _plan(J.build_curves(spark, os.path.join(data_dir, "sf0.01")))
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)
    assert specs
    # Windows over raw rows are keyed by (cascade, second); the one keyed by the
    # cascade alone runs over the per-second counts.
    assert any("seconds" in s and "cascade_id" in s for s in specs)


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(J.rate_limit_errors(spark, os.path.join(data_dir, "sf0.01")))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "EqualTo(code,88)" in pushed and "IsNotNull(message)" in pushed
    assert re.search(r"ReadSchema: struct<text:string,parent_id:bigint,message:string,code:int,fetched_at:timestamp_ntz>", plan)
