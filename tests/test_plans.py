"""Tests comparing each plan with its reference SQL on realistic, edge-case and empty tables."""

import pytest

from changewell.plans.cross_checks import load_statements
from changewell.plans.registry import all_plans
from tests.compare import assert_matches_sql

PLANS = all_plans()
STATEMENTS = load_statements()
PLANS_WITH_SQL = sorted(STATEMENTS)

# These plans use approximations, trained models or a secret key. Their own test modules verify their guarantees.
PLANS_WITHOUT_SQL = sorted(set(PLANS) - set(STATEMENTS))


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(PLANS[name](spark, sample_dir), STATEMENTS[name], sample_dir)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, many_tasks, awkward_dir, name):
    rows = assert_matches_sql(
        PLANS[name](spark, awkward_dir), STATEMENTS[name], awkward_dir
    )
    assert rows, "the awkward tables should give every plan something to find"


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(PLANS[name](spark, empty_dir), STATEMENTS[name], empty_dir)


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).isEmpty()
