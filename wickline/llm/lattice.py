"""Minimum-cost segmentation of words into subword pieces, using a vocabulary join and Viterbi decoding.

For a unigram model, a path's cost is the sum of its piece costs. Summing the scores of a BPE model would not reproduce
BPE's segmentation. However, BPE always applies the earliest available merge, so its result is the path whose sorted
merge list is lexicographically smallest. The same Viterbi pass finds that path by using sorted lists as costs.
"""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.piece_model import START_STEP, PieceModel
from wickline.llm.spans import let, slice_array

_CHUNK_SIZE = 256
_MAX_MERGES = 96
# Sentinel that terminates every merge list, so that a list sorts before any of its prefixes.
_NO_MERGE = 2**63 - 1


def cheapest_paths(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``key`` with the packed ``ids`` of the minimum-cost segmentation of its ``word``.

    If ``words`` is already partitioned by key, the lattice edges are not shuffled.
    """
    max_piece_length = pc.max(pc.utf8_length(model.table["piece"])).as_py()
    pieces_df = words.sparkSession.createDataFrame(model.table)

    # Spark's substring scans from the start of the string, so split long words into chunks first.
    substrings_df = (
        words.selectExpr(
            "*", f"explode(sequence(0, length(word) - 1, {_CHUNK_SIZE})) AS base"
        )
        .selectExpr(
            "* EXCEPT (word)",
            f"substring(word, base + 1, {_CHUNK_SIZE + max_piece_length}) AS chunk",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(length(chunk), {_CHUNK_SIZE}) - 1)) AS step",
        )
        .selectExpr(
            "* EXCEPT (chunk)",
            f"substring(chunk, step + 1, {max_piece_length}) AS ahead",
        )
        .selectExpr("*", "explode(sequence(1, length(ahead))) AS chars")
        .selectExpr(
            "*", "base + step + chars AS end", "substring(ahead, 1, chars) AS piece"
        )
    )
    # An out-of-vocabulary character still gets an edge, with a null cost and its raw bytes in place of ids.
    joined_df = substrings_df.join(F.broadcast(pieces_df), "piece", "left").where(
        "ids IS NOT NULL OR chars = 1"
    )
    edge_expr = "struct(end, chars - 1 AS back, cost, coalesce(ids, binary(piece)) AS ids) AS edge"
    lattices_df = (
        joined_df.selectExpr("key", edge_expr)
        .groupBy("key")
        .agg(F.collect_list("edge").alias("edges"))
    )
    return lattices_df.select(
        "key",
        let(F.sort_array("edges"), lambda edges: _viterbi(edges, model)).alias("ids"),
    )


def _viterbi(edges: Column, model: PieceModel) -> Column:
    """Run Viterbi decoding over a word. The accumulator holds the best paths to the last few positions, latest first."""
    is_bpe = model.unknown_cost is None

    def extend_path(paths: Column, edge: Column) -> Column:
        prev_path = paths[edge["back"]]
        if is_bpe:
            offset = (edge["end"] - edge["back"]).cast("long") * START_STEP
            merges = F.flatten(
                F.array(
                    prev_path["cost"],
                    F.transform(edge["cost"], lambda merge: merge + offset),
                )
            )
            cost = F.when(edge["back"] == 0, prev_path["cost"]).otherwise(
                F.sort_array(merges)
            )
        else:
            cost = prev_path["cost"] + F.coalesce(
                edge["cost"], F.lit(model.unknown_cost)
            )
        ids = F.when(edge["cost"].isNull(), _byte_ids(edge["ids"], model)).otherwise(
            edge["ids"]
        )
        # Break cost ties in favor of the path with the longer final piece.
        return F.struct(
            cost.alias("cost"),
            (-edge["back"]).alias("tie"),
            F.concat(prev_path["ids"], ids).alias("ids"),
        )

    def advance(paths: Column, incoming_edges: Column) -> Column:
        best_path = F.array_min(
            F.transform(incoming_edges, lambda edge: extend_path(paths, edge))
        )
        next_paths = F.transform(
            paths,
            lambda _, index: F.when(index == 0, best_path).otherwise(paths[index - 1]),
        )
        if not is_bpe:
            return next_paths
        return F.when(
            F.size(paths[0]["cost"]) > _MAX_MERGES, let(next_paths, _drop_common_merges)
        ).otherwise(next_paths)

    initial_cost, cost_type = (
        (f"array({_NO_MERGE})", "array<long>") if is_bpe else ("0", "double")
    )
    initial_paths = F.array_repeat(
        F.expr(f"struct({initial_cost}, 0, X'')"), F.array_max(edges["back"]) + 1
    )
    initial_paths = initial_paths.cast(
        f"array<struct<cost: {cost_type}, tie: int, ids: binary>>"
    )
    return F.aggregate(_group_edges_by_end(edges), initial_paths, advance)[0]["ids"]


def _group_edges_by_end(edges: Column) -> Column:
    """Group sorted ``edges`` into one array per end position. Each group starts with its single-character edge."""

    def split_groups(group_starts: Column) -> Column:
        def get_group_end(index: Column) -> Column:
            return F.coalesce(F.get(group_starts, index + 1), F.size(edges))

        return F.transform(
            group_starts,
            lambda start, index: slice_array(
                edges, start, get_group_end(index) - start
            ),
        )

    return let(
        F.array_compact(
            F.transform(
                edges["back"], lambda lookback, index: F.when(lookback == 0, index)
            )
        ),
        split_groups,
    )


def _drop_common_merges(paths: Column) -> Column:
    """Drop merges common to all paths. They cannot affect the ranking and would make long words take quadratic time."""
    common_merges = F.aggregate(
        paths, paths[0]["cost"], lambda acc, path: F.array_intersect(acc, path["cost"])
    )

    def remove_merges(merges: Column) -> Column:
        return F.transform(
            paths,
            lambda path: path.withField("cost", F.array_except(path["cost"], merges)),
        )

    return let(F.array_remove(common_merges, _NO_MERGE), remove_merges)


def _byte_ids(char_bytes: Column, model: PieceModel) -> Column:
    lookup_table = F.lit(model.byte_ids.tobytes())
    id_width = model.byte_ids.itemsize

    def append_byte_id(ids: Column, hex_byte: Column) -> Column:
        return F.concat(
            ids,
            F.substring(
                lookup_table,
                F.conv(hex_byte, 16, 10).cast("int") * id_width + 1,
                id_width,
            ),
        )

    return F.aggregate(
        F.regexp_extract_all(F.hex(char_bytes), F.lit(".."), 0),
        F.lit(b""),
        append_byte_id,
    )
