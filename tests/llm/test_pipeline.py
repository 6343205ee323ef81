from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.helpers import prose
from tests.llm.test_packing import reference_token_ids


def test_pipeline_applies_each_stage_to_previous_output(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 120) for doc_id in range(100, 160)}
    junk_texts = {
        doc_id: prose(doc_id, 120).upper().replace(" ", "!! ") for doc_id in range(30)
    }
    shared_text = prose("story", 300)
    footer = prose("footer", 9)
    unique_text = prose("own", 90)
    long_text = prose("long", 50_000)
    shared_text = f"{shared_text} at"
    unique_text = f"{unique_text}{' at' * 20}"
    # The name and email address are synthetic.
    cases = [
        *((doc_id, text, text) for doc_id, text in clean_texts.items()),
        *((doc_id, f"{text}\n{footer}", None) for doc_id, text in junk_texts.items()),
        (200, f"{shared_text}\n{footer}", f"{shared_text}\n{footer}"),
        (201, f"{shared_text}\n{footer}", None),
        (202, f"{shared_text} and more", None),
        (
            203,
            f"{unique_text} Zyx zyx@example.org\n{footer}s",
            f"{unique_text} [email]",
        ),
        (204, None, None),
        (205, "", None),
        (206, long_text, long_text),
        (206, long_text, None),
        (None, prose("nameless", 80), prose("nameless", 80)),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "lang": None, "n_chars": len(text or "")}
        for doc_id, text, _ in cases
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in clean_texts), "toxic": 0}
        for doc_id in [*clean_texts, *junk_texts]
    ]
    pq.write_table(
        pa.Table.from_pylist([*rows, {"lang": "en"}]), tmp_path / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist([*labels, {"doc_id": 200}]), tmp_path / "labels.parquet"
    )

    token_ids_by_doc = defaultdict(list)
    for segment in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert token_ids_by_doc == {
        doc_id: reference_token_ids(text) for doc_id, _, text in cases if text
    }


def test_stages_that_modify_text_recompute_n_chars(spark):
    # The email address is synthetic.
    rows = [(1, "first line", 10), (2, "first line\nline a@b.co", 22), (3, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    for stage in (
        corpus_pipeline.remove_repeated_lines,
        corpus_pipeline.remove_personal_data,
    ):
        docs = spark.createDataFrame(stage(spark, docs, "unused").toArrow())
    assert sorted(docs.collect()) == [
        (1, "first line", 10),
        (2, "line [email]", 12),
        (3, None, 7),
    ]


def test_removes_near_duplicate_line_differing_by_one_word(spark, documents):
    docs = documents(
        [
            (1, "the river runs past the mill\nYes"),
            (2, "the stream runs past the mill\nNo"),
        ]
    )
    deduplicated_df = corpus_pipeline.remove_repeated_lines(spark, docs, "unused")
    assert sorted(deduplicated_df.collect()) == [
        (1, "the river runs past the mill\nYes"),
        (2, "No"),
    ]
