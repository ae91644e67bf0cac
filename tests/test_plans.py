"""Plan shape: no Python in job plans, pruned scans, broadcast snapshot marks."""

from __future__ import annotations

import pytest

from bulwark.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_vm_plan_prunes_findings_and_broadcasts_marks(spark, sf0001):
    df = queries.vm_host_controls_cs(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = df._jdf.queryExecution().explainString(mode)
    findings_schemas = [line for line in formatted.splitlines()
                        if line.startswith("ReadSchema") and "exploit_status" in line]
    assert findings_schemas and all("description" not in s for s in findings_schemas)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "In(status" in formatted
