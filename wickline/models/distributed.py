"""Distributed training for models whose training data is too large for a single task.

The rows stay partitioned and cached, as blocks of one-byte bins with a residual per target. For each level of each
tree, one Spark job shuffles the per-partition histograms by model, sums them and selects each node's split, all in the
executors' JVMs. Only the splits, a few numbers per node, are collected to the driver. Residuals are periodically
checkpointed to shared scratch space, so losing an executor only requires replaying the trees since the last checkpoint.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import batched, chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.batches import group_sorted_batches, to_feature_matrix
from wickline.models.compiled import new_java_instance
from wickline.models.model import LABEL_OVERFLOW_REASON, model_columns, to_bins
from wickline.models.trees import BINS, BestSplits, boost, exact_sum_unit
from wickline.session import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    run_concurrently,
)
from wickline.settings import Boosting
from wickline.sources import folders

# Maximum groups per wave (a batch of groups that share Spark jobs), which bounds broadcast and collect sizes. Several
# waves run concurrently to keep the cluster busy while one of them waits for its next job.
WAVE_GROUPS = 64
MAX_CONCURRENT_WAVES = 4

_TREES_PER_SAVE = 25
# Small row groups let checkpointed blocks be read back into evenly sized partitions.
_SAVE_OPTIONS = {"parquet.block.size": 1 << 20, "parquet.page.size.row.check.min": 1}
_BLOCK_DDL = "group bigint, rows bigint, values binary, residuals binary"

_Batches = Iterator[pa.RecordBatch]
_Parts = Iterator[tuple[int, np.ndarray]]


def fit_distributed(
    examples: DataFrame,
    keys: list[str],
    targets: Sequence[str],
    schema: StructType,
    settings: Boosting,
) -> DataFrame:
    """Fit models for every group in ``examples`` and return the model table. Unlike most operators, this runs eagerly."""
    spark = examples.sparkSession
    models_dir = create_scratch_folder(spark, "models")

    def fit_bucket(bucket_id: int, members: DataFrame, group_stats: DataFrame) -> None:
        for wave_index, wave in enumerate(
            batched(group_stats.orderBy(*keys).toLocalIterator(), WAVE_GROUPS)
        ):
            with scratch_scope(spark):
                records = _fit_wave(members, keys, targets, wave, settings)
            models = spark.createDataFrame(
                pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
            )
            models.write.parquet(f"{models_dir}/{bucket_id}-{wave_index}")

    buckets = enumerate(_iter_buckets(examples, keys, targets))
    run_concurrently(
        spark,
        [partial(fit_bucket, bucket_id, *bucket) for bucket_id, bucket in buckets],
        MAX_CONCURRENT_WAVES,
    )
    return spark.read.schema(schema).parquet(f"{folders.escape_glob(models_dir)}/*")


def _iter_buckets(
    examples: DataFrame, keys: list[str], targets: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield examples and group statistics in hash buckets of about one wave each, avoiding a full scan per wave."""
    group_stats = examples.groupBy(*keys).agg(
        F.count("*").alias("train_rows"),
        F.unix_micros(F.min("ts")).alias("train_from"),
        F.unix_micros(F.max("ts")).alias("train_to"),
        F.array(*map(F.stddev_pop, targets)).alias("deviations"),
    )
    spark = examples.sparkSession
    group_stats = materialize(group_stats)
    num_buckets = math.ceil(group_stats.count() / (0.8 * WAVE_GROUPS))
    if num_buckets <= 1:
        yield examples, group_stats
        return
    bucket_expr = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    path = f"{create_scratch_folder(spark, 'examples')}/rows"
    bucketed = examples.withColumn("bucket", bucket_expr)
    bucketed.write.partitionBy("bucket").parquet(path)
    partitioned = spark.read.schema(bucketed.schema).parquet(folders.escape_glob(path))
    for bucket_id in range(num_buckets):
        yield partitioned.where(F.col("bucket") == bucket_id), group_stats.where(
            bucket_expr == bucket_id
        )


def _fit_wave(
    examples: DataFrame,
    keys: list[str],
    targets: Sequence[str],
    wave: tuple[Row, ...],
    settings: Boosting,
) -> list[dict]:
    """Fit model ``g * len(targets) + t`` for each group ``g`` and target ``t``.

    A model whose labels overflow is trained on zeros and reported as failed.
    """
    group_lookup = examples.sparkSession.createDataFrame(
        [
            (*group[: len(keys)], group_id, [*map(math.isfinite, group.deviations)])
            for group_id, group in enumerate(wave)
        ],
        f"{examples.select(*keys).schema.toDDL()}, group bigint, usable array<boolean>",
    )
    labels = {
        name: F.when(F.col("usable")[index], F.col(name)).otherwise(0.0)
        for index, name in enumerate(targets)
    }
    blocks = materialize(
        _to_blocks(
            examples.join(F.broadcast(group_lookup), keys).withColumns(labels), targets
        )
    )
    feature_names = examples.schema["features"].dataType.names
    group_sizes = np.array([group.train_rows for group in wave])
    bin_edges = _compute_exact_quantiles(blocks, group_sizes, len(feature_names))

    def bin_features(batches: _Batches) -> _Batches:
        for group, features, residuals in _unpack_blocks(batches, np.float32):
            yield _block(group, to_bins(features, bin_edges[group]).T, residuals)

    with _ClusterRows(
        blocks.mapInArrow(bin_features, _BLOCK_DDL), len(wave) * len(targets)
    ) as rows:
        means = rows.take_off_means(group_sizes.repeat(len(targets)))
        ensembles = boost(rows, settings)
        rmse = np.sqrt(
            rows.total(lambda _, residuals: np.square(residuals))
            / group_sizes.repeat(len(targets))
        )

    records = []
    for model_id, (group_id, target_index) in enumerate(
        product(range(len(wave)), range(len(targets)))
    ):
        label_std = wave[group_id].deviations[target_index]
        fit_columns = model_columns(
            ensembles[model_id], bin_edges[group_id], means[model_id], feature_names
        ) | {"train_rmse": rmse[model_id]}
        record = wave[group_id].asDict() | {
            "target": targets[target_index],
            "label_mean": means[model_id],
            "label_std": label_std,
        }
        records.append(
            record
            | (
                fit_columns
                if math.isfinite(label_std)
                else {"label_mean": None, "error": LABEL_OVERFLOW_REASON}
            )
        )
    return records


def _to_blocks(members: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Range-partition the rows evenly, with few groups per task, and pack each batch of a group into one block row."""

    def pack_blocks(batches: _Batches) -> _Batches:
        for batch in chain.from_iterable(group_sorted_batches(batches, ["group"])):
            yield _block(
                batch["group"][0].as_py(),
                to_feature_matrix(batch),
                np.array(batch.select(targets).columns),
            )

    partitioned = members.repartitionByRange(
        _get_default_parallelism(members), "group", F.xxhash64("ts", "features")
    )
    return partitioned.sortWithinPartitions("group").mapInArrow(pack_blocks, _BLOCK_DDL)


def _block(group: int, values: np.ndarray, residuals: np.ndarray) -> pa.RecordBatch:
    packed = {"values": [values.tobytes()], "residuals": [residuals.tobytes()]}
    return pa.record_batch({"group": [group], "rows": [residuals.shape[1]], **packed})


def _unpack_blocks(
    batches: _Batches, kind: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for group, num_rows, values, residuals in zip(*batch.columns):
            values = np.frombuffer(values.as_buffer(), kind)
            residuals = np.frombuffer(residuals.as_buffer())
            yield group.as_py(), values.reshape(
                -1, num_rows.as_py()
            ), residuals.reshape(-1, num_rows.as_py())


def _compute_exact_quantiles(
    blocks: DataFrame, group_sizes: np.ndarray, features: int
) -> np.ndarray:
    """Compute 255 exact quantiles per group and feature, without a global sort or shuffle of the rows.

    The quantile at rank k is the largest float with at most k values below it. Each job counts the
    values below three candidates, which determines the next two of its 32 bits.
    """
    ranks = group_sizes.reshape(-1, 1, 1) * np.arange(1, BINS)[:, None] // BINS
    quantile_bits = np.full((len(group_sizes), features, BINS - 1), -(2**31))

    def count_below(batches: _Batches, shift: int) -> _Parts:
        for group, values, _ in _unpack_blocks(batches, np.float32):
            candidates = quantile_bits[group][..., None] + (np.arange(1, 4) << shift)
            yield group, np.ravel(
                [
                    *map(
                        np.searchsorted,
                        np.sort(_flip_float_bits(values.view(np.int32))),
                        candidates,
                    )
                ]
            )

    def select_next_bits(group: int, counts_below: np.ndarray) -> np.ndarray:
        return (counts_below.reshape(features, BINS - 1, -1) <= ranks[group]).sum(
            axis=-1
        )

    for shift in range(30, -1, -2):
        quantile_bits += (
            _add_up(blocks, partial(count_below, shift=shift), select_next_bits)
            .astype(int)
            .reshape(quantile_bits.shape)
            << shift
        )
    return _flip_float_bits(quantile_bits.astype(np.int32)).view(np.float32)


def _flip_float_bits(bits: np.ndarray) -> np.ndarray:
    """Map float bit patterns to integers with the same sort order. The mapping is its own inverse."""
    return bits ^ ((bits >> 31) & 0x7FFFFFFF)


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _add_up(
    blocks: DataFrame,
    measure: Callable[[_Batches], _Parts],
    conclude: Callable[[int, np.ndarray], np.ndarray] = lambda _, total: total,
) -> np.ndarray:
    """Map the blocks to ``(key, vector)`` pairs with ``measure`` and sum the vectors by key, in one job.

    ``conclude`` finalizes each key's sum on the executors. Only its results are collected, ordered by key.
    """

    def sum_by_key(pairs: _Parts) -> dict[int, np.ndarray]:
        sums = defaultdict(float)
        for key, vector in pairs:
            sums[key] = sums[key] + vector
        return sums

    def to_batch(key: int, vector: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"slot": [key], "vector": [np.asarray(vector, float).tobytes()]}
        )

    def iter_pairs(batches: _Batches) -> _Parts:
        for batch in batches:
            yield from zip(
                batch["slot"].to_pylist(),
                map(np.frombuffer, batch["vector"].to_pylist()),
            )

    def compute_partial_sums(batches: _Batches) -> _Batches:
        return (to_batch(*entry) for entry in sum_by_key(measure(batches)).items())

    def finalize_sums(batches: _Batches) -> _Batches:
        return (
            to_batch(key, conclude(key, total))
            for key, total in sum_by_key(iter_pairs(batches)).items()
        )

    schema = "slot bigint, vector binary"
    partial_sums = (
        blocks.coalesce(_get_default_parallelism(blocks))
        .mapInArrow(compute_partial_sums, schema)
        .repartition("slot")
    )
    results = partial_sums.mapInArrow(finalize_sums, schema).toArrow().sort_by("slot")
    return np.array([vector for _, vector in iter_pairs(results.to_batches())])


class _ClusterRows:
    """Distributed training rows. Tracks tree state on the driver, while ``java/ClusterRows.java`` runs the jobs."""

    def __init__(self, blocks: DataFrame, num_models: int):
        self._spark = blocks.sparkSession
        self._models = num_models
        self._folder = create_scratch_folder(self._spark, "residuals")
        self._jobs = new_java_instance(self._spark, "ClusterRows")
        self._schema = blocks._jdf.schema()
        self._held, self._trees = ExitStack(), 0
        self._save(blocks)

    def __enter__(self) -> _ClusterRows:
        return self

    def __exit__(self, *error: object) -> None:
        with self._held:
            self._jobs.release()

    def total(self, values: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the sum of ``values(model_id, residuals)`` for each model."""

        def compute_block_sums(batches: _Batches) -> _Parts:
            for group, _, residuals in _unpack_blocks(batches, np.uint8):
                for model_id, model_residuals in enumerate(
                    residuals, group * len(residuals)
                ):
                    yield model_id, values(model_id, model_residuals).sum(keepdims=True)

        return _add_up(self._blocks(), compute_block_sums)[:, 0]

    def masses(self) -> np.ndarray:
        return np.frombuffer(self._jobs.masses())

    def take_off_means(self, row_counts: np.ndarray) -> np.ndarray:
        """Center the labels into residuals by applying a root-only tree, and return each model's label mean."""
        units = exact_sum_unit(self.masses())
        self.begin_tree(units)
        means = (
            self.total(lambda model_id, labels: np.rint(labels / units[model_id]))
            * units
            / row_counts
        )
        self.finish_tree(means)
        return means

    def begin_tree(self, quantization_units: np.ndarray) -> None:
        self._last_bits, self._cells = quantization_units, np.zeros(
            self._models, np.int32
        )

    def best_splits(
        self, nodes: np.ndarray, node_sizes: np.ndarray, l2_penalty: float
    ) -> BestSplits:
        # Below the root level, build a histogram only for the smaller child of each split.
        needs_histogram = np.zeros(len(node_sizes), bool)
        left = nodes // 2 * 2
        needs_histogram[
            (
                nodes
                if len(node_sizes) == self._models
                else left + (node_sizes[left + 1] < node_sizes[left])
            )
        ] = True
        packed = [
            array.tobytes() for array in (self._cells, self._last_bits, needs_histogram)
        ]
        splits = np.frombuffer(
            self._jobs.bestSplits(*packed, float(l2_penalty))
        ).reshape(-1, 7)
        splits_by_node = np.zeros((len(node_sizes), 6))
        splits_by_node[splits[:, 0].astype(int)] = splits[:, 1:]
        encoded_splits, *split_stats = splits_by_node[nodes].T
        return BestSplits(
            nodes, *np.divmod(encoded_splits.astype(int), BINS), *split_stats
        )

    def descend(self, feature: np.ndarray, cut: np.ndarray) -> None:
        self._cells = np.concatenate(
            [self._cells, feature * BINS + cut], dtype=np.int32
        )

    def finish_tree(self, leaf_values: np.ndarray) -> None:
        self._jobs.finishTree(self._cells.tobytes(), leaf_values.tobytes())
        self._trees += 1
        if self._trees % _TREES_PER_SAVE == 0:
            self._save(self._blocks())

    def _blocks(self) -> DataFrame:
        return DataFrame(
            self._spark._jsparkSession.createDataFrame(
                self._jobs.blocks(), self._schema
            ),
            self._spark,
        )

    def _save(self, blocks: DataFrame) -> None:
        """Checkpoint ``blocks`` to Parquet, resume from that checkpoint and release the previous one."""
        with self._held.pop_all():
            checkpoint_dir = self._held.enter_context(
                folders.temporary(self._spark, self._folder, f"tree-{self._trees}")
            )
            blocks.write.options(**_SAVE_OPTIONS).mode("append").parquet(checkpoint_dir)
            checkpoint = self._spark.read.schema(_BLOCK_DDL).parquet(
                folders.escape_glob(checkpoint_dir)
            )
            self._jobs.start(
                checkpoint.coalesce(
                    _get_default_parallelism(checkpoint)
                )._jdf.javaRDD(),
                self._models,
            )
