"""Check that each query with reference SQL returns the same columns and rows as that SQL does in DuckDB."""

import importlib
import pkgutil

import pytest

from forecourt import queries
from forecourt.operators import ordering
from tests.support import assert_same_rows, collect_validated_records, run_sql

ORDERED_BY_KEY = (
    "price_versions",
    "price_at_delisting",
    "relisted_vehicles",
    "status_transitions",
    "stream_price_alerts",
)


def discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            functions = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, statement in vars(importlib.import_module(module.name)).items():
                if name[0].isupper() and callable(functions.get(name.lower())):
                    yield pytest.param(
                        functions[name.lower()], statement, id=name.lower()
                    )


parametrize_queries = pytest.mark.parametrize(
    ("query", "statement"), list(discover_sql_queries())
)


def assert_query_matches_sql(spark, query, statement, input_dir) -> list[dict]:
    result_df = query(spark, input_dir)
    expected = run_sql(statement, input_dir)
    assert_same_rows(collect_validated_records(query.__name__, result_df), expected)
    assert all(list(row) == result_df.columns for row in expected[:1])
    return expected


@parametrize_queries
def test_matches_sql_on_sample_data(spark, query, statement, data_dir):
    assert assert_query_matches_sql(spark, query, statement, data_dir)


@parametrize_queries
def test_matches_sql_on_edge_case_data(spark, query, statement, awkward_dir):
    assert assert_query_matches_sql(spark, query, statement, awkward_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in discover_sql_queries() if case.id in ORDERED_BY_KEY],
)
def test_matches_sql_with_skewed_keys(
    spark, query, statement, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "CROWDED_ROWS", 8)
    monkeypatch.setattr(ordering, "BLOCK_BITS", 2)
    assert assert_query_matches_sql(spark, query, statement, awkward_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, query, statement, empty_dir):
    assert_query_matches_sql(spark, query, statement, empty_dir)
