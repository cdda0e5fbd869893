"""Test reports on empty and edge-case inputs that the sample tables do not cover."""

import pytest

from meritline.plans.registry import REPORTS
from tests.support import assert_matches_sql, settings, write_tables
from tests.tangled import generate_edge_case_tables
from tests.test_reports_match_sql import REFERENCE_SQL

pytestmark = pytest.mark.sweep


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def tangled_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables()
    )


@pytest.mark.parametrize("name", REPORTS)
def test_empty_tables_produce_empty_report(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_edge_case_tables_in_non_utc_time_zone(spark, tangled_dir, name):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        result_df = REPORTS[name](spark, tangled_dir)
        if name in REFERENCE_SQL:
            assert_matches_sql(result_df, REFERENCE_SQL[name], tangled_dir)
        else:
            assert result_df.collect()
