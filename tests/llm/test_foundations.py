"""Tests for block storage, corpus-wide key frequencies and connected components."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.helpers import to_multiset, get_query_plan
from wickline.llm import commonness, components
from wickline.llm.arrays import (
    TokenizedTexts,
    expand_counts,
    hash_strings,
    rebatch,
    row_bytes,
    get_text_array,
)
from wickline.llm.blocks import BlockStore
from wickline.llm.commonness import Keys
from wickline.llm.components import connected_components


@given(
    st.lists(st.lists(st.text(max_size=40), max_size=6), max_size=5),
    st.integers(1, 200),
)
def test_rebatch_preserves_rows_in_order_and_splits_at_byte_budget(batches, budget):
    tables = list(
        rebatch(
            (
                pa.record_batch({"text": pa.array(texts, pa.string())})
                for texts in batches
            ),
            budget,
        )
    )
    assert [text for table in tables for text in table["text"].to_pylist()] == sum(
        batches, []
    )
    row_sizes = [
        np.concatenate([row_bytes(batch) for batch in table.to_batches()])
        for table in tables
    ]
    assert all(sizes[:-1].sum() < budget for sizes in row_sizes) and all(
        sizes.sum() >= budget for sizes in row_sizes[:-1]
    )


@given(st.lists(st.text("ab \t\n\x0b\x0c\r\x1c\xa0é", max_size=12), max_size=6))
def test_tokenization_splits_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    expected = [text.encode().split() for text in texts]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.vocabulary.take(tokenized.codes).cast(
        pa.binary()
    ).to_pylist() == sum(expected, [])


def test_attach_joins_annotations_without_shuffling_text(spark, documents, capsys):
    blocks = BlockStore(
        documents((doc_id, "x" * doc_id) for doc_id in range(200)), budget=1000
    )
    positions_df = blocks.scan(
        lambda rows: {"row": np.arange(len(rows)), "number": rows["doc_id"]},
        "row int, number long",
    )
    annotations_df = spark.createDataFrame(
        positions_df.where("number % 2 = 0").toArrow()
    )
    assert annotations_df.select("block").distinct().count() > 15

    joined_df = blocks.attach(annotations_df)
    assert to_multiset(joined_df) == Counter(
        (doc_id, "x" * doc_id, None if doc_id % 2 else doc_id) for doc_id in range(200)
    )
    plan = get_query_plan(joined_df.where("doc_id >= 0"), capsys)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert not spark.catalog.listTables(pattern="wickline_blocks*")


def test_key_frequencies_are_aggregated_across_blocks_and_shards(
    documents, monkeypatch
):
    rng = random.Random(0)
    texts = [
        " ".join({str(int(rng.paretovariate(0.4))) for _ in range(9)})
        for _ in range(300)
    ] + [None, ""]

    def extract_keys(rows: pa.Table) -> Keys:
        tokenized = TokenizedTexts.of(get_text_array(rows))
        words = tokenized.vocabulary.take(tokenized.codes)
        return Keys(expand_counts(tokenized.counts)[0], hash_strings(words), words)

    monkeypatch.setattr(commonness, "_SHARD_WEIGHT", 700)
    blocks = BlockStore(documents(enumerate(texts)), budget=900)
    schema = "word string, level int"
    result_df = commonness.map_with_key_frequencies(
        blocks,
        extract_keys,
        lambda _, keys, levels: {"word": keys.details, "level": levels},
        schema,
    )
    counts = Counter(word for text in texts for word in (text or "").split())
    assert to_multiset(result_df, "word", "level") == {
        (word, np.ceil(4 * np.log2(n))): n for word, n in counts.items()
    }


@pytest.mark.parametrize("task_links", [0, 30, 10_000])
def test_components_are_independent_of_single_task_edge_limit(spark, task_links):
    rng = random.Random(1)
    nodes = rng.sample(range(-(2**40), 2**40), 150)
    chain = nodes[:40]
    star = nodes[40:100]
    rest = nodes[100:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(rest[::2], rest[1::2]),
        (7, 7),
    ]
    groups = [chain, star, *zip(rest[::2], rest[1::2])]
    labels_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), task_links
    )
    assert to_multiset(labels_df) == Counter(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )


def test_no_task_receives_all_edges_of_partitioned_graph(spark, configure, monkeypatch):
    original_contract = components._contract

    def guarded_contract(edges):
        if len(edges) == 200:
            raise ValueError("one task holds every link")
        return original_contract(edges)

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.files.minPartitionNum", 8)
    monkeypatch.setattr(components, "_contract", guarded_contract)
    labels_df = connected_components(
        spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    )
    assert to_multiset(labels_df) == Counter((node, 0) for node in range(1, 201))


def test_empty_graph_returns_no_labels(spark):
    assert (
        connected_components(
            spark.range(0).select(F.col("id").alias("a"), F.col("id").alias("b"))
        ).count()
        == 0
    )
