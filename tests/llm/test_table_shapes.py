"""Check that text operators and pipeline stages accept empty input and pass through columns of any name and type."""

from __future__ import annotations

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import prose, read_sample_rows
from wickline.llm.exact_dedup import mark_exact_duplicates
from wickline.llm.html_text import extract_main_text
from wickline.llm.jaccard import JaccardJoin
from wickline.llm.line_dedup import drop_repeated_lines
from wickline.llm.pieces import encode
from wickline.llm.pii import sanitise
from wickline.llm.quality import OrdinalModel, grade_documents

INTERNAL_COLUMN_NAMES = [
    "id",
    "block",
    "row",
    "key",
    "group",
    "line",
    "score",
    "size",
    "entities",
    "other_3",
    "a.b",
    "`",
    "id",
]
OUTPUT_COLUMN_NAMES = ["KEPT", "keep", "spans", "n_lines_removed", "piece_ids"]
EXTRA_COLUMN_EXPRS = [
    "map('k', array(1.5))",
    "named_struct('x', timestamp_seconds(1))",
    "string(NULL)",
    "X'FF'",
    "NULL",
]

ADDED_COLUMNS = {
    "exact": ["keep_id", "group_size", "kept"],
    "graded": ["expected_grade", "tail_probability", "keep"],
    "lines": ["n_lines_removed"],
    "sanitised": ["spans"],
    "encoded": ["piece_ids"],
    "extracted": ["text"],
} | {name: [] for name, _ in corpus_pipeline.STAGES[:-1]}


@pytest.fixture(scope="module")
def steps(spark, sample, piece_model):
    model = OrdinalModel((0, 1), (-1.0,), 4, np.zeros(0, int), np.zeros(0))
    return {
        "exact": mark_exact_duplicates,
        "graded": partial(grade_documents, model=model, min_grade=1),
        "lines": drop_repeated_lines,
        "sanitised": sanitise,
        "encoded": partial(encode, model=piece_model),
        "extracted": partial(extract_main_text, id_column="doc_id", html_column="text"),
        "groups": lambda docs: JaccardJoin(docs).groups(),
    } | {
        name: partial(stage, spark, sf_dir=sample)
        for name, stage in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def cluttered(documents, sample):
    clean_doc_id = next(
        row["doc_id"]
        for row in read_sample_rows(sample, "labels")
        if (row["quality"], row["toxic"]) == (1, 0)
    )
    text = next(
        row["text"]
        for row in read_sample_rows(sample, "documents")
        if row["doc_id"] == clean_doc_id
    )
    extra_columns = (
        F.expr(EXTRA_COLUMN_EXPRS[index % len(EXTRA_COLUMN_EXPRS)]).alias(name)
        for index, name in enumerate(INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES)
    )
    return documents([(1, text)]).select("*", *extra_columns)


@pytest.mark.parametrize("name", ADDED_COLUMNS)
def test_input_columns_pass_through_unless_replaced_by_output_columns(
    steps, cluttered, name
):
    (row,) = (result := steps[name](cluttered)).collect()
    passthrough = [
        pair
        for pair in zip(cluttered.columns, cluttered.first())
        if pair[0].lower() not in ADDED_COLUMNS[name]
    ]
    assert result.columns == [column for column, _ in passthrough] + ADDED_COLUMNS[name]
    assert all(
        expected == actual or column == "text"
        for (column, expected), actual in zip(passthrough, row)
    )


@pytest.mark.parametrize("name", ["groups", "packing"])
def test_steps_with_fixed_output_schema_ignore_extra_columns(steps, cluttered, name):
    assert (
        steps[name](cluttered).collect()
        == steps[name](cluttered.select("doc_id", "text")).collect()
    )


@pytest.mark.parametrize("name", [*ADDED_COLUMNS, "groups", "packing"])
def test_empty_input_returns_empty_result(steps, documents, name):
    assert (
        steps[name](documents([(1, prose(0, 9))]).where("doc_id < rand()")).collect()
        == []
    )


@pytest.mark.parametrize(
    "name",
    [
        "exact",
        "graded",
        "lines",
        "sanitised",
        "encoded",
        "extracted",
        "groups",
        "packing",
    ],
)
def test_all_null_input_preserves_rows(steps, documents, name):
    assert [
        row.doc_id
        for row in steps[name](documents([(None, None), (None, None)])).collect()
    ] == [None, None]
