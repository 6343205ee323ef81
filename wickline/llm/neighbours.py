"""Maximum inner product search using one vantage-point tree per shard.

A shard's vectors are scaled into the unit ball and augmented with a coordinate that puts them on the unit sphere. The
largest inner product is then the smallest Euclidean distance, which satisfies the triangle inequality. A tree
(Yianilos, 1993) splits its vectors at their median distance from a vantage point, and a search prunes a branch if
``relaxation`` times its distance lower bound exceeds the distance of the worst neighbour found so far. With 1 the
search is exact; above 1, each neighbour returned is at most that many times as far as the true one of the same rank.

That guarantee is weak when all distances are similar, such as when one vector has a far larger norm than the rest. So a
branch is never pruned if it could contain one of the top ``min_recall`` fraction of neighbours, which gives a lower
bound on recall for any data.

Pruning is effective on data of low intrinsic dimension. On vectors spread uniformly over many dimensions, nothing can
be pruned and the search costs as much as a brute-force scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import expand_counts
from wickline.llm.frames import stage

_LEAF_ROWS = 256
_MIN_SHARD_ROWS = 1_000
# Tolerances for rounding error in cosines, and in the distances derived from them by a square root.
_SCORE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class VantagePointIndex:
    """A sharded vantage-point tree index.

    ``entries`` has one row per distinct ``vector`` in a ``shard``, with its ``ids``, ``slot`` and ``radius``.
    The slot order encodes the tree. A branch starts with its vantage point; of the rest, the first half lies within
    that point's radius and the second half outside it. The entries can be written to any table and read back.
    """

    entries: DataFrame
    shards: int


def build_index(
    vectors: DataFrame,
    shard_rows: int = 65_536,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VantagePointIndex:
    """Index every valid row, in shards of about ``shard_rows`` or fewer. Ids must be integers.

    A row is invalid if its id is null, or its vector is null, empty, all zeros or contains a null or non-finite value.
    Rows are deduplicated by id, keeping the first valid vector in sort order. Shards are assigned by a hash of the id,
    so duplicate vectors are distributed evenly.
    """
    valid_vectors = stage(_select_valid_vectors(vectors, id_column, vector_column))
    num_rows = valid_vectors.count()
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        1,
        math.ceil(num_rows / shard_rows),
        min(parallelism, num_rows // _MIN_SHARD_ROWS),
    )
    sharded = valid_vectors.withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)).cast("int")
    )
    grouped = sharded.repartitionById(num_shards, "shard").groupBy("shard", "vector")
    entries = grouped.agg(F.sort_array(F.collect_list("id")).alias("ids"))
    schema = (
        "shard int, vector array<double>, ids array<long>, slot long, radius double"
    )
    return VantagePointIndex(
        stage(entries.groupBy("shard").applyInArrow(_build_tree, schema)), num_shards
    )


def nearest_neighbours(
    index: VantagePointIndex,
    queries: DataFrame,
    neighbours: int = 20,
    relaxation: float = 1.5,
    min_recall: float = 0.9,
    block_rows: int = 8_192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``neighbour_id`` and ``score`` for each valid query's nearest neighbours.

    A query's own id is excluded. Scores are double-precision inner products, and ties go to the smaller id. Shorter
    vectors are zero-padded. The top ``min_recall`` fraction of each query's neighbours is exact; with 0, only
    ``relaxation`` controls pruning. Each task searches one shard for one block of about ``block_rows`` queries.
    """
    if neighbours < 1 or relaxation < 1 or not 0 <= min_recall <= 1:
        raise ValueError(
            "neighbours and relaxation must be at least 1, and min_recall must lie in [0, 1]"
        )
    valid_queries = stage(_select_valid_vectors(queries, id_column, vector_column))
    num_shards = index.shards
    num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))
    first_cell = F.pmod(F.xxhash64("id"), F.lit(num_blocks)) * num_shards
    query_blocks = valid_queries.withColumn(
        "cell", F.explode(F.sequence(first_cell, first_cell + num_shards - 1))
    )
    cells = F.sequence(
        F.col("shard").cast("long"),
        F.lit(num_shards * num_blocks - 1),
        F.lit(num_shards),
    )
    trees = index.entries.withColumn("cell", F.explode(cells))

    def search_cell(tree: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_tree(
            tree.sort_by("slot"),
            query_block,
            neighbours,
            relaxation,
            math.ceil(min_recall * neighbours),
        )

    # Cells are more expensive than their size in bytes suggests, so Spark must not coalesce their partitions.
    num_tasks = min(
        num_shards * num_blocks,
        max(
            num_shards,
            int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    trees, query_blocks = (
        df.repartition(4 * num_tasks, "cell").groupBy("cell")
        for df in (trees, query_blocks)
    )
    candidates = trees.cogroup(query_blocks).applyInArrow(
        search_cell, "query_id long, neighbour_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbour_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "neighbour_id", "score"
    ).where(F.col("rank") <= neighbours)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours (from a search with relaxation 1) that appear in ``retrieved``."""
    hits = exact.join(
        retrieved.withColumn("hit", F.lit(1)), ["query_id", "neighbour_id"], "left"
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")
    ).toDF("id", "vector")
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_vectors = vectors.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table to a matrix with one row per vector, all zero-padded to the same width."""
    lengths_by_table = [
        np.asarray(pc.list_value_length(table["vector"])) for table in tables
    ]
    columns = np.arange(max(lengths.max(initial=0) for lengths in lengths_by_table))
    matrices = [np.zeros((len(table), len(columns))) for table in tables]
    for matrix, lengths, table in zip(matrices, lengths_by_table, tables, strict=True):
        matrix[columns < lengths[:, None]] = pc.list_flatten(table["vector"])
    return matrices


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute Euclidean norms, rescaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, initial=0)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def _build_tree(entries: pa.Table) -> pa.Table:
    (vectors,) = _to_padded_matrices(entries)
    norms = _norms(vectors)
    points = np.column_stack(
        [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
    )
    order = np.argsort(pc.list_element(entries["ids"], 0))
    radii = np.zeros(len(entries))
    stack = [(0, len(entries))]
    while stack:
        start, end = stack.pop()
        if end - start > _LEAF_ROWS:
            distances = _cosine_to_euclidean(
                points[order[start + 1 : end]] @ points[order[start]]
            )
            by_distance = np.argsort(distances, kind="stable")
            order[start + 1 : end] = order[start + 1 : end][by_distance]
            stack.extend(children := _child_ranges(start, end))
            radii[start] = distances[by_distance[children[1][0] - start - 1]]
    ordered = entries.take(order)
    list_columns = {
        "vector": ordered["vector"].cast(pa.list_(pa.float64())),
        "ids": ordered["ids"].cast(pa.list_(pa.int64())),
    }
    return pa.table(
        {
            "shard": ordered["shard"],
            **list_columns,
            "slot": np.arange(len(order)),
            "radius": radii,
        }
    )


def _search_tree(
    tree: pa.Table,
    query_block: pa.Table,
    neighbours: int,
    relaxation: float,
    num_exact: int = 0,
) -> pa.Table:
    """Find each query's nearest neighbours in one tree. The first ``num_exact`` are guaranteed to be exact.

    Queries traverse the tree as a batch, so one matrix product scores a leaf against all queries that reach it.
    """
    vectors, queries = _to_padded_matrices(tree, query_block)
    radii = np.asarray(tree["radius"])
    query_norms = _norms(queries)
    max_norm = _norms(vectors).max(initial=0)
    unit_queries = queries / query_norms[:, None]
    # Keep one extra neighbour, since a query may match itself.
    top_k = _TopK(
        queries,
        vectors,
        np.asarray(pc.list_element(tree["ids"], 0)),
        query_norms * max_norm,
        neighbours + 1,
    )

    def get_distance_at_rank(rank: int, query_indices: np.ndarray) -> np.ndarray:
        return _cosine_to_euclidean(
            top_k.scores[query_indices, rank] / query_norms[query_indices] / max_norm
        )

    def get_search_radius(query_indices: np.ndarray) -> np.ndarray:
        """Return the distance beyond which each query prunes a branch."""
        relaxed = get_distance_at_rank(neighbours, query_indices) / relaxation
        return (
            np.maximum(
                relaxed,
                get_distance_at_rank(num_exact, query_indices) if num_exact else 0,
            )
            + _DISTANCE_TOLERANCE
        )

    def visit(
        start: int,
        end: int,
        query_indices: np.ndarray,
        lower_bounds: np.ndarray,
        first_pass: bool,
    ) -> None:
        """Search the branches containing a query (negative lower bound) on the first pass, the rest on the second."""
        if not len(query_indices):
            return
        if end - start <= _LEAF_ROWS:
            top_k.offer(
                query_indices if first_pass else query_indices[lower_bounds >= 0],
                start,
                end,
            )
            return
        if not first_pass:
            top_k.offer(query_indices, start, start + 1)
        signed_distances = (
            _cosine_to_euclidean(
                unit_queries[query_indices] @ (vectors[start] / max_norm)
            )
            - radii[start]
        )
        for child, margin in zip(
            _child_ranges(start, end),
            (signed_distances, -signed_distances),
            strict=True,
        ):
            child_bounds = np.maximum(lower_bounds, margin)
            should_visit = (
                child_bounds < 0
                if first_pass
                else child_bounds <= get_search_radius(query_indices)
            )
            visit(
                *child,
                query_indices[should_visit],
                child_bounds[should_visit],
                first_pass,
            )

    for first_pass in (True, False):
        visit(
            0,
            len(tree),
            np.arange(len(query_block)),
            np.full(len(query_block), -np.inf),
            first_pass,
        )

    query_rows, ranks = np.nonzero(top_k.scores > -np.inf)
    ids = pc.list_slice(tree["ids"].combine_chunks(), 0, neighbours + 1).take(
        top_k.slots[query_rows, ranks]
    )
    hit_indices = np.asarray(pc.list_parent_indices(ids))
    id_columns = {
        "query_id": query_block["id"].take(query_rows[hit_indices]),
        "neighbour_id": ids.flatten(),
    }
    table = pa.table(
        id_columns | {"score": top_k.scores[query_rows, ranks][hit_indices]}
    )
    return table.filter(pc.not_equal(*id_columns.values()))


class _TopK:
    """Each query's running top-k ``scores``, in descending order, and the corresponding tree ``slots``."""

    def __init__(
        self,
        queries: np.ndarray,
        vectors: np.ndarray,
        ids: np.ndarray,
        scales: np.ndarray,
        size: int,
    ):
        self._queries = queries
        self._vectors = vectors
        self._ids = ids
        self._slack = _SCORE_TOLERANCE * scales
        self.scores = np.full((len(queries), size), -np.inf)
        self.slots = np.zeros((len(queries), size), np.int64)

    def offer(self, query_indices: np.ndarray, start: int, end: int) -> None:
        """Update the given queries' top k with the vectors in slots ``start:end``.

        Rounding in a matrix product depends on position, so it is only a prefilter. Candidates that pass are rescored
        with a fixed summation order.
        """
        size = self.scores.shape[1]
        approx_scores = self._queries[query_indices] @ self._vectors[start:end].T
        thresholds = self.scores[query_indices, -1]
        if end - start > size:
            is_unset = np.isinf(thresholds)
            thresholds[is_unset] = np.partition(approx_scores[is_unset], -size, axis=1)[
                :, -size
            ]
        rows, columns = np.nonzero(
            approx_scores >= (thresholds - self._slack[query_indices])[:, None]
        )
        if not len(rows):
            return
        exact_scores = np.cumsum(
            self._queries[query_indices[rows]] * self._vectors[start + columns], axis=1
        )[:, -1]

        updated_queries, counts = np.unique(query_indices[rows], return_counts=True)
        padding = ((0, 0), (0, counts.max()))
        scores = np.pad(self.scores[updated_queries], padding, constant_values=-np.inf)
        slots = np.pad(self.slots[updated_queries], padding)
        target_rows, positions = expand_counts(counts)
        scores[target_rows, size + positions], slots[target_rows, size + positions] = (
            exact_scores,
            start + columns,
        )
        top_indices = np.lexsort((self._ids[slots], -scores))[:, :size]
        self.scores[updated_queries] = np.take_along_axis(scores, top_indices, 1)
        self.slots[updated_queries] = np.take_along_axis(slots, top_indices, 1)
