"""Physical-plan checks: every job stays on joins and aggregates that scale out.

No cartesian product or nested-loop join, no Python evaluation, and no
exchange into a single partition (an unpartitioned window or global sort).
"""

from __future__ import annotations

import inspect
import os
import re

import pytest

from leadlens.operators import channels
from leadlens.operators import leads as lead_operators
from leadlens.plans import attribution, bureau, calls, campaigns, installs, leads, reports
from leadlens.plans.context import LeadContext

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "SinglePartition")


def _jobs():
    for mod in (leads, campaigns, attribution, installs, calls, bureau, reports):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
                yield name, fn


JOBS = dict(_jobs())


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_forbidden_operator(name, spark, data_root):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [op for op in FORBIDDEN if op in plan] == []


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = leads.audit_freshness(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<record_id:bigint,feed:string,phone:string,created_at:timestamp_ntz," \
           "loaded_at:timestamp_ntz>" in scan


def test_form_payloads_are_read_in_one_pass(spark, data_root):
    events = lead_operators.form_events(LeadContext(spark, os.path.join(data_root, "sf0.001")).t.form_leads)
    # One pass for all fields, two looks at the city.
    assert events._jdf.queryExecution().optimizedPlan().toString().count("try_variant_get") == 3


def test_each_channel_rule_is_tested_once_per_lead(spark):
    mapped = spark.createDataFrame([], "lead_source string, priority int, medium string, bucket string, channel_group string, "
                                       "search_bucket string, sub_bucket string")
    plan = channels.channel_hierarchy(mapped)._jdf.queryExecution().analyzed().toString()
    assert plan.count("blog|static|website") == 1


@pytest.mark.parametrize("name", ["bureau_call_report", "bureau_intent_report"])
def test_bureau_lines_are_cleaned_once_for_all_features(name, spark, data_root):
    plan = JOBS[name](spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan()
    sources = re.findall(r"Relation \[([^\]]*)\]", plan.toString())
    assert sources and not any("arrears_raw" in columns for columns in sources)
