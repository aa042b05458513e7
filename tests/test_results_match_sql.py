"""Compare every report and job that has a SQL equivalent with its result in DuckDB.

The reference SQL for function ``f`` in module ``m`` is the constant ``F`` in module ``m_sql``.
"""

import importlib
import pkgutil

import pytest

import filmlake
from tests.support import assert_matches_sql


def _discover_query_cases():
    for module_info in pkgutil.walk_packages(filmlake.__path__, "filmlake."):
        if module_info.name.endswith("_sql") and module_info.name.split(".")[1] not in (
            "functions",
            "plans",
        ):
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, sql in vars(importlib.import_module(module_info.name)).items():
                if (
                    name[0].isupper()
                    and isinstance(sql, str)
                    and hasattr(module, name.lower())
                ):
                    yield pytest.param(
                        getattr(module, name.lower()), sql, id=name.lower()
                    )


parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), list(_discover_query_cases())
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample, query, sql):
    assert assert_matches_sql(query(spark, sample), sample, sql) > 0


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_input_plans(
    spark, awkward, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward), awkward, sql)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty, query, sql):
    assert_matches_sql(query(spark, empty), empty, sql)
