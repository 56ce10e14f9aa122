"""Every job that has a plain-SQL statement returns the same rows as DuckDB does for it.

Jobs are paired with statements by name: ``plans.<module>.<job>`` with
``plans.<module>.<JOB>_SQL``. The odd tables carry NULLs, repeated rows and
repeated keys; the smallest stored ledger carries the ordinary shapes.
"""

from __future__ import annotations

import importlib

import pytest
from compare import assert_same, scale_root

MODULES = ["reports", "receivables", "payables", "exports", "billing", "settlement", "streams", "clients", "planning", "books"]


def pairs():
    found = []
    for module_name in MODULES:
        module = importlib.import_module(f"ledgerline.plans.{module_name}")
        for attr in dir(module):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[:-4].lower(), None)
                if callable(job):
                    found.append(pytest.param(job, getattr(module, attr), id=f"{module_name}.{job.__name__}"))
    return found


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,statement", pairs())
def test_job_matches_sql(spark, data_dir, scale, job, statement):
    root = scale_root(data_dir, scale)
    assert_same(job(spark, root), root, statement)


def test_every_module_has_pairs():
    assert len(pairs()) >= 60


@pytest.mark.parametrize("job,statement", pairs())
def test_plans_have_no_cross_or_nested_loop_joins(spark, data_dir, job, statement):
    plan = job(spark, scale_root(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
