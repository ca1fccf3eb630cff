"""Test that every plan with a reference SQL query returns the same schema and rows as DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from embergrid.plans.catalog import discover_plans
from tests.support.compare import assert_same_rows, query

DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def iter_plans_with_sql():
    for name, plan in discover_plans().items():
        sql_module_name = f"{plan.__module__}_sql"
        if find_spec(sql_module_name) and (
            sql := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield pytest.param(plan, sql, id=name)


@pytest.mark.parametrize(("plan", "sql"), list(iter_plans_with_sql()))
def test_plan_matches_sql(spark, data_dir, plan, sql):
    actual = plan(spark, data_dir)
    expected = query(data_dir, sql)
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(actual, expected.fetchall())
