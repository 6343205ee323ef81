"""Compare exactly specified text queries with their DuckDB equivalents on the sample plus edge-case rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal
from tests.llm.helpers import run_sql, read_sample_rows
from wickline.llm import queries, queries_sql


@pytest.fixture(scope="module")
def with_odd_rows(sample, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("odd_texts")
    for table_name, id_column, text_column in (
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ):
        rows = read_sample_rows(sample, table_name)
        texts = [
            None,
            None,
            "",
            " ",
            *["é" * 500, "x" * 999] * 2,
            *(row[text_column] for row in rows[:20] * 2),
        ]
        rows += [
            {id_column: -index, text_column: text}
            for index, text in enumerate(texts, 1)
        ]
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{table_name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    ],
    ids=["exact_duplicates", "near_duplicate_groups", "archived_pages"],
)
def test_query_matches_reference_sql(spark, with_odd_rows, query, statement):
    assert_tables_equal(query(spark, with_odd_rows), run_sql(statement, with_odd_rows))
