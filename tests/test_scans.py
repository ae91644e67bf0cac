"""How often large tables are read, and what is shuffled."""

from __future__ import annotations

import re

from bulwark.functions.frames import drop_copies
from bulwark.plans import queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_findings_are_read_once_besides_their_upload_times(spark, sf0001):
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*?cs_findings\.parquet", plan_of(queries.vm_host_controls_cs(spark, sf0001)))
    wide = {s for s in scans if "remediation" in s}
    assert len(wide) == 1 and len(set(scans)) == 2
    assert "description" not in wide.pop()


def test_only_repeated_rows_are_shuffled_whole(spark):
    rows = spark.createDataFrame([(i, f"body {i}") for i in range(50)] + [(7, "body 7"), (None, "a"), (None, "b")], "id long, body string")
    left = drop_copies(rows, "id")
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, [*((i, f"body {i}") for i in range(50)), (None, "a"), (None, "b")]))
    plan = plan_of(left)
    assert "LeftAnti" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
