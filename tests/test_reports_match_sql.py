"""Test that every report with a reference SQL query returns exactly the same rows as DuckDB."""

import re
from importlib import import_module
from importlib.util import find_spec

import pytest

from meritline.plans.registry import REPORTS
from tests.support import assert_matches_sql, physical_plan

pytestmark = pytest.mark.sweep


def get_reference_sql(name):
    module_name = f"{REPORTS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


REFERENCE_SQL = {
    name: get_reference_sql(name) for name in REPORTS if get_reference_sql(name)
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_sql(spark, data_dir, name):
    result = REPORTS[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )
    assert_matches_sql(result, REFERENCE_SQL[name], data_dir)
