"""Check that each built-in query with a ``_SQL`` constant matches DuckDB's result for that SQL.

Queries run on sample tables, edge-case tables (forcing large-table code paths), and empty tables.
"""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import duckdb
import pytest

from cardlens import queries
from cardlens.sources import tables
from tests.awkward_tables import write_table
from tests.builders import assert_same_rows, collect_rows
from tests.conftest import pretending_tables_are_huge


def _discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if sql is not None and query.__module__ == module.__name__:
                yield query, sql


SQL_BY_QUERY = dict(_discover_queries_with_sql())


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for table in vars(tables).values():
        if isinstance(table, tables.InputTable):
            write_table(directory, table, [], files=1)
    return str(directory)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


@pytest.fixture(scope="module")
def runs(request, spark, data_dir, awkward_dir):
    """Return a completed future for each selected query.

    Small queries spend most of their time waiting, so they run concurrently.
    """

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, collect_rows(result_df)

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    selected_queries = dict.fromkeys(
        test.callspec.params["query"] for test in module_tests
    )
    size_context = (
        pretending_tables_are_huge(spark) if data_dir == awkward_dir else nullcontext()
    )
    with size_context, ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(runs, database, data_dir, empty_dir, query):
    columns, rows = runs[query].result()
    expected = database.sql(SQL_BY_QUERY[query])
    assert columns == expected.columns
    assert rows or data_dir == empty_dir
    assert_same_rows(rows, expected.fetchall())
