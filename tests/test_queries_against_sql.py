"""Test every query with an exact result against its DuckDB reference SQL."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, run_sql
from wickline.session import BLOCK_ROWS


def _queries_with_sql() -> Iterator[tuple[str, tuple[Callable, str]]]:
    for module in ("universe", "ingest", "history", "features", "baselines", "streams"):
        queries, statements = (
            vars(importlib.import_module(f"wickline.queries.{module}{suffix}"))
            for suffix in ("", "_sql")
        )
        for name, query in queries.items():
            if callable(query) and name.upper() in statements:
                yield name, (query, statements[name.upper()])


CASES = dict(_queries_with_sql())


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield futures for the Spark and DuckDB results of each selected case.

    Cases run concurrently because a single small query leaves most cores idle.
    """
    small_block_session = spark.newSession()
    small_block_session.conf.set(BLOCK_ROWS, "210")
    setups = {
        "sample": (spark, str(data_dir / "sf0.01")),
        "odd_rows_in_small_blocks": (small_block_session, odd.folder),
    }

    def run_case(tables: str, name: str) -> tuple:
        (session, folder), (query, sql) = setups[tables], CASES[name]
        return query(session, folder).toArrow(), run_sql(sql, folder)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=3) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("tables", ["sample", "odd_rows_in_small_blocks"])
def test_query_matches_reference_sql(results, tables, name):
    actual, expected = results[tables, name].result()
    assert expected.num_rows
    assert_tables_equal(actual, expected)
