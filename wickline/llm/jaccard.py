"""Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

If two sets are similar enough, their prefixes overlap under *any* global ordering of the shingles. Candidate pairs
come from an equi-join on the prefixes under a rarest-first ordering. Their prefixes must also overlap under additional
pseudo-random orderings, and only pairs that pass every filter are verified. The filters produce no false negatives.

A shingle unique to one document sorts first in every ordering and cannot be in any intersection, so it is counted but
not stored. Documents with identical sets are deduplicated into one *node*. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    TokenizedTexts,
    expand_counts,
    hash_strings,
    mix64,
    counts_to_offsets,
    run_start_mask,
    get_text_array,
)
from wickline.llm.blocks import ROW_LOCATION_COLUMNS, BlockStore, Columns
from wickline.llm.commonness import Keys, map_with_key_frequencies
from wickline.llm.components import connected_components, relabel
from wickline.llm.frames import Corpus, id_sort_keys, stage


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts match if their shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms one
    shingle, and a text with no words never matches. ``orders`` affects only performance, not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.orders) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and orders must be at least 1, and threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so that rounding cannot drop pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


class JaccardJoin:
    """Find near-duplicates in ``docs`` and expose them as groups, representative rows or pairs."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        self._similarity = similarity
        self._corpus = Corpus(docs, id_column, text_column)
        self._blocks = BlockStore(self._corpus.rows)
        schema = f"row int, id {self._corpus.id_type}, size long, digest binary, shingles array<long>"
        compute_keys = partial(_compute_shingles, similarity.shingle_words)
        find_shared = partial(_find_shared_shingles, similarity.ratio)
        self._sets = stage(
            map_with_key_frequencies(self._blocks, compute_keys, find_shared, schema)
        )
        self._nodes = stage(self._distinct_sets())

    def groups(self) -> DataFrame:
        """Return each row's id, ``n_shingles``, ``component_id``, ``component_size`` and ``kept``.

        Each connected component of the similarity graph is identified by its smallest id. Exactly one row with that id
        is marked ``kept`` per component. A row with no words forms a singleton component.
        """
        return self._corpus.restore(
            self._grouped(),
            n_shingles=F.col("size"),
            component_id=F.col("component_id"),
            component_size=F.col("component_size"),
            kept=F.col("kept"),
        )

    def representatives(self) -> DataFrame:
        """Return the deduplicated input: the rows that :meth:`groups` marks as ``kept``."""
        duplicates_df = (
            self._grouped().where("NOT kept").select(*ROW_LOCATION_COLUMNS, "kept")
        )
        return self._corpus.restore(
            self._blocks.attach(duplicates_df).where("kept IS NULL")
        )

    def copies(self) -> DataFrame:
        """Return each row's id and ``set_id``, the smallest id among rows with an identical, non-empty shingle set."""
        joined_df = self._sets.join(
            self._nodes.select("digest", "first"), "digest", "left"
        )
        return self._corpus.restore(joined_df, set_id=F.coalesce("first.id", "id"))

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` once for each matching pair of distinct sets.

        The ids are the set ids from :meth:`copies`. Unlike :meth:`groups`, the output is inherently quadratic in the
        size of a near-duplicate group.
        """
        matches_df = self._verified(self._across(None))
        return matches_df.select(
            F.least("first_a", "first_b")["id"].alias("left_id"),
            F.greatest("first_a", "first_b")["id"].alias("right_id"),
            F.expr("common / (size_a + size_b - common)").alias("jaccard"),
        )

    def _distinct_sets(self) -> DataFrame:
        numerator, denominator = self._similarity.ratio
        grouped_sets = self._sets.where("shingles IS NOT NULL").groupBy(
            "digest", "size"
        )
        nodes_df = grouped_sets.agg(
            F.first("shingles").alias("shingles"),
            F.min(F.struct(*id_sort_keys(), "digest", *ROW_LOCATION_COLUMNS)).alias(
                "first"
            ),
            F.count("*").alias("copies"),
        )
        prefix_length = F.expr(
            f"int(size(shingles) - (size * {numerator} + {denominator - 1}) div {denominator} + 1)"
        )

        def build_prefix(seed: int) -> Column:
            return F.slice(
                F.sort_array(
                    F.transform(
                        "shingles", lambda shingle: F.hash(shingle, F.lit(seed))
                    )
                ),
                1,
                prefix_length,
            )

        prefix_columns = {
            f"prefix_{seed}": build_prefix(seed)
            for seed in range(1, self._similarity.orders)
        }
        return nodes_df.withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "prefix_length": prefix_length,
                **prefix_columns,
            }
        )

    def _postings(self, nodes_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Build an inverted index with one row per shingle in each node's rarest-first prefix.

        ``reach`` is the size of the largest set the node can match if this is their first shared shingle.
        """
        numerator, denominator = self._similarity.ratio
        exploded_prefix = F.posexplode("prefix").alias("place", "shingle")
        max_match_size = F.expr(
            f"bigint(shared - place) * {numerator + denominator} div {numerator} - size"
        ).alias("reach")
        return nodes_df.select("*", exploded_prefix).select(
            "shingle", "node", "size", max_match_size, *extra_columns
        )

    def _prefixes(self) -> DataFrame:
        prefix = F.slice("shingles", 1, F.col("prefix_length")).alias("prefix")
        return self._nodes.select(
            "node", "size", F.size("shingles").alias("shared"), prefix
        )

    def _stars(self) -> DataFrame:
        """Generate candidates by pairing each node only with the hub (highest ``reach / size``) of each prefix shingle."""
        postings_df = self._postings(self._prefixes())
        hub_rank = F.struct(
            (F.col("reach") / F.col("size")).alias("promise"), "node", "size", "reach"
        )
        buckets_df = postings_df.groupBy("shingle").agg(
            F.max(hub_rank).alias("hub"), F.count("*").alias("nodes")
        )
        hub_pairs_df = postings_df.join(
            stage(buckets_df.where("nodes > 1").drop("nodes")), "shingle"
        )
        candidates_df = hub_pairs_df.where(
            "node != hub.node AND size <= hub.reach AND hub.size <= reach"
        )
        return candidates_df.select(
            F.col("node").alias("a"), F.col("hub.node").alias("b")
        )

    def _across(self, labels_df: DataFrame | None) -> DataFrame:
        """Generate all candidate pairs whose nodes are in different components of ``labels_df``.

        Nodes are first joined to a shingle's other *components*, so pairs within a component are never generated.
        The smaller set in a match must have ``reach >= size``, so only part of its prefix needs to be searched.
        """
        nodes_df = self._prefixes().withColumn("component", F.col("node"))
        postings_df = self._postings(
            (
                nodes_df
                if labels_df is None
                else stage(relabel(nodes_df, "component", labels_df))
            ),
            "component",
        )
        smaller_sets_df = postings_df.where("reach >= size").toDF(
            "shingle", "b", "size_b", "reach_b", "other"
        )
        bounds_df = smaller_sets_df.groupBy("shingle", "other").agg(
            F.min("size_b").alias("least"), F.max("reach_b").alias("most")
        )
        cross_component_df = postings_df.join(bounds_df, "shingle").where(
            "component != other AND size BETWEEN least AND most"
        )
        pairs_df = cross_component_df.where("least <= reach").join(
            smaller_sets_df, ["shingle", "other"]
        )
        ordered_pairs_df = pairs_df.where("size_b < size OR size_b = size AND b < node")
        return ordered_pairs_df.where("size <= reach_b AND size_b <= reach").select(
            F.col("node").alias("a"), "b"
        )

    def _verified(self, candidates_df: DataFrame) -> DataFrame:
        """Return the candidates that pass the remaining prefix filters and then the exact Jaccard check."""
        numerator, denominator = self._similarity.ratio
        prefix_columns = [
            f"prefix_{seed}" for seed in range(1, self._similarity.orders)
        ]
        pairs_df = candidates_df.distinct()
        for side in "ab":
            columns = (
                F.col(name).alias(f"{name}_{side}")
                for name in ("first", "size", "shingles", *prefix_columns)
            )
            pairs_df = pairs_df.join(
                self._nodes.select(F.col("node").alias(side), *columns), side
            )
        prefixes_overlap = F.lit(True)
        for prefix in prefix_columns:
            prefixes_overlap &= F.arrays_overlap(f"{prefix}_a", f"{prefix}_b")
        overlaps_df = pairs_df.withColumn(
            "common",
            F.when(
                prefixes_overlap, F.size(F.array_intersect("shingles_a", "shingles_b"))
            ),
        )
        return overlaps_df.where(
            f"bigint(common) * {numerator + denominator} >= (size_a + size_b) * {numerator}"
        )

    def _labels(self) -> DataFrame:
        """Label nodes by connected component.

        Hub pairs connect a near-duplicate group in linear time; an exhaustive search then finds any missed edges.
        """
        labels_df = connected_components(self._verified(self._stars()))
        missed_edges_df = stage(
            self._verified(self._across(labels_df)).select("a", "b")
        )
        return (
            labels_df
            if missed_edges_df.isEmpty()
            else connected_components(missed_edges_df.union(labels_df))
        )

    def _grouped(self) -> DataFrame:
        nodes_df = self._nodes.select(
            "digest", "first", "copies", F.col("node").alias("component")
        )
        nodes_df = relabel(nodes_df, "component", self._labels())
        components_df = nodes_df.groupBy("component").agg(
            F.min("first").alias("best"), F.sum("copies").alias("members")
        )
        membership_df = nodes_df.join(stage(components_df), "component").select(
            "digest", "best", "members"
        )
        return self._sets.join(membership_df, "digest", "left").select(
            *ROW_LOCATION_COLUMNS,
            "id",
            "size",
            F.coalesce("best.id", "id").alias("component_id"),
            F.coalesce("members", F.lit(1)).alias("component_size"),
            F.expr("best IS NULL OR block = best.block AND row = best.row").alias(
                "kept"
            ),
        )


def _compute_shingles(width: int, rows: pa.Table) -> Keys:
    """Return each row's distinct shingle hashes in ascending order."""
    tokens = TokenizedTexts.of(pc.ascii_lower(get_text_array(rows)))
    row_indices, positions = expand_counts(tokens.counts)
    remaining_tokens = tokens.counts[row_indices] - positions - 1
    shingle_hashes = token_hashes = hash_strings(tokens.vocabulary)[tokens.codes]
    for offset in range(1, width):
        shingle_hashes = mix64(shingle_hashes) + np.roll(token_hashes, -offset) * (
            remaining_tokens >= offset
        )
    is_shingle_start = (remaining_tokens >= width - 1) | (positions == 0)
    row_indices = row_indices[is_shingle_start]
    shingle_hashes = shingle_hashes[is_shingle_start]
    for start, end in pairwise(counts_to_offsets(np.bincount(row_indices)).tolist()):
        shingle_hashes[start:end].sort()
    distinct_mask = run_start_mask(row_indices, shingle_hashes)
    return Keys(row_indices[distinct_mask], shingle_hashes[distinct_mask])


def _find_shared_shingles(
    ratio: tuple[int, int], rows: pa.Table, keys: Keys, commonness: np.ndarray
) -> Columns:
    """Return each row's set size, digest and shared shingles (rarest first, or null if there are too few to match)."""
    set_sizes = np.bincount(keys.owners, minlength=len(rows))
    shared_counts = np.bincount(keys.owners[commonness > 0], minlength=len(rows))
    can_match = (shared_counts > 0) & (shared_counts * ratio[1] >= set_sizes * ratio[0])
    key_indices = np.flatnonzero(can_match[keys.owners] & (commonness > 0))
    key_indices = key_indices[
        np.lexsort((commonness[key_indices], keys.owners[key_indices]))
    ]
    offsets = pa.array(counts_to_offsets(shared_counts * can_match), pa.int32())
    return {
        "row": np.arange(len(rows)),
        "id": rows["id"],
        "size": set_sizes,
        "digest": [
            xxhash.xxh3_128_digest(keys.values[start:end])
            for start, end in pairwise(counts_to_offsets(set_sizes))
        ],
        "shingles": pa.ListArray.from_arrays(
            offsets, keys.values[key_indices].view(np.int64), mask=pa.array(~can_match)
        ),
    }
