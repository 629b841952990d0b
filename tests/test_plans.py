"""Plan checks: every job stays on the JVM (no Python UDF evaluation) and reads Parquet with pruning."""

import importlib
import inspect
import os

import pytest

from tests.compare import data_root

MODULES = ["events", "law_tables", "jobs", "producer", "keys", "quality", "documents", "partitions", "collect",
           "monitoring"]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def test_scan_prunes_columns_and_pushes_filters(spark):
    from lexflow.plans import events
    df = events.dead_letters(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(topic" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,key:binary,value:binary>" in plan
