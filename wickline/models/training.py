"""Train one model per group and target, for any number of groups of any size.

Groups within the session's fit limit are distributed across tasks, each of which fits many sequentially. Larger
groups stay partitioned and use distributed training. Both paths use every row and produce identical trees.
Each row carries the labels for all targets, so they share one shuffle and one binning pass.

A model is usually far larger than its predictions, so it is applied within its task if only predictions are needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.batches import group_sorted_batches, to_feature_matrix
from wickline.models.compiled import fit_boosted_trees, predicted, unpack_trees
from wickline.models.distributed import fit_distributed
from wickline.models.model import (
    MODEL_DDL,
    LABEL_OVERFLOW_REASON,
    model_columns,
    to_bins,
)
from wickline.models.trees import BINS, exact_sum_unit
from wickline.session import get_max_fit_rows, materialize, task_count
from wickline.settings import Boosting

# Cost is measured in rows. A model's first ``_SPARSE_ROWS`` rows fill new bins, so each costs ``_SPARSE_COST`` extra.
_SPARSE_ROWS = 300
_SPARSE_COST = 4
_MIN_TASK_COST = 4_000
_TASK_COST = 400_000

_FIT_RESULT_COLUMNS = ("trees", "train_rmse", "feature_use", "model", "predictions")
_TEST_PREDICTIONS_DDL = "tested_rows array<bigint>, predictions array<double>"
_PACKED_DDL = "cuts binary, bins binary, residuals binary, tested binary"


def fit_models(
    train_df: DataFrame,
    keys: Sequence[str],
    settings: Boosting = Boosting(),
    targets: Sequence[str] = ("label",),
    tested: DataFrame | None = None,
) -> DataFrame:
    """Fit one model on the ``features`` struct for each target column and each group of non-null ``keys``.

    ``ts`` is the timestamp of each training row. A group that cannot be fitted gets an ``error`` instead of a model.

    ``tested`` is an optional test set with the keys, ``features`` and a non-null ``row_no``. If it is given, groups
    fitted in a single task return its row numbers in ``tested_rows`` and their ``predictions`` instead of a model.
    """
    keys, spark = list(keys), train_df.sparkSession
    train_df = train_df.select(*keys, "ts", "features", *targets)
    schema = StructType(
        [
            *train_df.select(*keys).schema,
            *StructType.fromDDL(f"target string, {MODEL_DDL}"),
        ]
    )
    parallelism = spark.sparkContext.defaultParallelism
    max_rows = get_max_fit_rows(spark)

    group_sizes = train_df.groupBy(*keys).count()
    total_cost, max_group_size, hot_keys = _collect_group_stats(
        group_sizes, keys, max_rows, parallelism
    )

    input_df, output_schema = train_df, schema
    if tested is not None:
        input_df = train_df.unionByName(
            tested.select(*keys, "features", "row_no"), allowMissingColumns=True
        )
        output_schema = StructType(
            [*schema, *StructType.fromDDL(_TEST_PREDICTIONS_DDL)]
        )

    def fit_small_groups(df: DataFrame) -> DataFrame:
        return _fit_in_tasks(
            _repartition_by_cost(df, keys, len(targets), total_cost, hot_keys),
            keys,
            targets,
            output_schema,
            settings,
        )

    if max_group_size <= max_rows:
        return fit_small_groups(input_df)
    large_keys = materialize(group_sizes.where(F.col("count") > max_rows).select(*keys))
    large_models = fit_distributed(
        train_df.join(large_keys, keys, "left_semi"), keys, targets, schema, settings
    )
    return fit_small_groups(input_df.join(large_keys, keys, "left_anti")).unionByName(
        large_models, allowMissingColumns=True
    )


def _collect_group_stats(
    group_sizes: DataFrame, keys: list[str], max_rows: int, parallelism: int
) -> tuple[int, int, list[int]]:
    """Collect the total cost of groups within ``max_rows``, the largest group size and hot key hashes in one job."""
    cost = F.expr(
        f"if(count <= {max_rows}, count + least(count, {_SPARSE_ROWS}) * {_SPARSE_COST}, 0)"
    )
    groups = group_sizes.withColumn("hash", F.xxhash64(*keys)).rollup("hash")
    groups = groups.agg(F.sum(cost).alias("effort"), F.max("count").alias("largest"))
    top = groups.orderBy(F.desc("effort"), "hash").take(parallelism + 1)
    if not top:
        return 0, 0, []
    # To avoid stragglers, a group that costs more than a typical task must start early, even if its share is small.
    hot_threshold = max(
        _MIN_TASK_COST, min(top[0].effort / (4 * parallelism), _TASK_COST)
    )
    return (
        top[0].effort,
        top[0].largest,
        [group.hash for group in top[1:] if group.effort >= hot_threshold],
    )


def _repartition_by_cost(
    df: DataFrame, keys: list[str], targets: int, total_cost: int, hot_keys: list[int]
) -> DataFrame:
    """Repartition by training cost, which size in bytes underestimates.

    Groups whose hash is in ``hot_keys`` are scheduled first, with a dedicated task per target. The ``only`` column
    holds the index of that target, or -1 for all targets.
    """
    num_shared = task_count(
        df.sparkSession, total_cost * targets, least=_MIN_TASK_COST, usual=_TASK_COST
    )
    key_hash = F.xxhash64(*keys)
    num_reserved = len(hot_keys) * targets
    rank = F.array_position(F.lit(hot_keys).cast("array<bigint>"), key_hash) - 1
    exploded = df.withColumn(
        "only",
        F.explode(F.when(rank >= 0, F.lit([*range(targets)])).otherwise(F.lit([-1]))),
    )
    partition_id = F.when(rank >= 0, rank * targets + F.col("only")).otherwise(
        num_reserved + F.pmod(key_hash, F.lit(num_shared))
    )
    return exploded.repartitionById(num_reserved + num_shared, partition_id.cast("int"))


def _fit_in_tasks(
    df: DataFrame,
    keys: list[str],
    targets: Sequence[str],
    schema: StructType,
    settings: Boosting,
) -> DataFrame:
    """Pack each model's binned data into one row, fit its trees, then summarize or predict, all in a single stage."""
    feature_names = df.schema["features"].dataType.names
    has_test_set = "predictions" in schema.names
    prepare, sort_cols = (
        (_prepare_fit_and_test_inputs, ["row_no", "ts"])
        if has_test_set
        else (_prepare_fit_inputs, ["ts"])
    )
    metadata_fields = [
        field for field in schema if field.name not in _FIT_RESULT_COLUMNS
    ]
    packed_schema = StructType([*metadata_fields, *StructType.fromDDL(_PACKED_DDL)])
    packed_arrow_schema = to_arrow_schema(packed_schema)
    arrow_schema = to_arrow_schema(schema)

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in group_sorted_batches(batches, keys):
            for record in prepare(parts, keys, targets):
                yield pa.RecordBatch.from_pylist([record], packed_arrow_schema)

    def summarize_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = zip(
                batch["grown"], batch["cuts"], batch["label_mean"], batch["train_rows"]
            )
            summaries = [
                _summarize_model(
                    *(value.as_py() for value in model), feature_names, settings
                )
                for model in models
            ]
            columns = {
                name: [summary.get(name) for summary in summaries]
                for name in _FIT_RESULT_COLUMNS
            }
            yield pa.record_batch(
                {field.name: batch[field.name] for field in metadata_fields} | columns,
                schema=arrow_schema,
            )

    packed = df.sortWithinPartitions(*keys, *sort_cols, *targets).mapInArrow(
        pack_groups, packed_schema
    )
    if has_test_set:
        predictions = predicted(
            df.sparkSession, "bins", "residuals", "tested", "label_mean", settings
        )
        return packed.withColumn("predictions", predictions).to(schema)
    fitted = packed.withColumn(
        "grown", fit_boosted_trees(df.sparkSession, "bins", "residuals", settings)
    )
    return fitted.drop("bins", "residuals").mapInArrow(summarize_models, schema)


def _prepare_fit_inputs(
    parts: Iterator[pa.RecordBatch], keys: list[str], targets: Sequence[str]
) -> Iterator[dict]:
    """Yield one record per target of a group, with the model's pre-fit metadata and its binned training data."""
    first_batch = next(parts)
    features = []
    label_parts = []
    for batch in chain([first_batch], parts):
        features.append(to_feature_matrix(batch))
        label_parts.append(
            np.array(
                [batch[target].to_numpy(zero_copy_only=False) for target in targets],
                float,
            )
        )
    labels_by_target = dict(zip(targets, np.hstack(label_parts)))
    target_index = first_batch["only"][0].as_py()
    cuts, bins = _bin_features(features)
    del features, label_parts
    base_record = {key: first_batch[key][0].as_py() for key in keys} | {
        "cuts": cuts.tobytes(),
        "bins": bins.tobytes(),
    }
    base_record |= {
        "train_rows": len(bins),
        "train_from": first_batch["ts"][0].value,
        "train_to": batch["ts"][-1].value,
    }
    for target in targets if target_index < 0 else [targets[target_index]]:
        labels = labels_by_target[target]
        with np.errstate(over="ignore", invalid="ignore"):
            sum_unit = exact_sum_unit(np.abs(labels).sum())
            mean, std = (
                np.rint(labels / sum_unit).sum() * sum_unit / len(labels),
                labels.std(),
            )
        payload = (
            {"residuals": (labels - mean).tobytes()}
            if math.isfinite(std)
            else {"error": LABEL_OVERFLOW_REASON}
        )
        yield base_record | {
            "target": target,
            "label_mean": mean,
            "label_std": std,
        } | payload


def _prepare_fit_and_test_inputs(
    parts: Iterator[pa.RecordBatch], keys: list[str], targets: Sequence[str]
) -> Iterator[dict]:
    """Yield the records of :func:`_prepare_fit_inputs` with the group's binned test rows added.

    Training rows, which have a null ``row_no``, must precede the test rows.
    """
    first_batch = next(parts)
    row_numbers = []
    test_features = []
    if not first_batch["row_no"].null_count:
        return

    def iter_train_batches() -> Iterator[pa.RecordBatch]:
        for batch in chain([first_batch], parts):
            num_train_rows = batch["row_no"].null_count
            row_numbers.append(np.array(batch["row_no"][num_train_rows:], np.int64))
            test_features.append(to_feature_matrix(batch[num_train_rows:]))
            if num_train_rows:
                yield batch[:num_train_rows]

    records = list(_prepare_fit_inputs(iter_train_batches(), keys, targets))
    # NaN never compares greater than a threshold, so it belongs in the first bin.
    values = np.fmax(np.hstack(test_features), -np.inf)
    bins = to_bins(
        values, np.frombuffer(records[0]["cuts"], np.float32).reshape(len(values), -1)
    )
    test_fields = {
        "tested_rows": np.hstack(row_numbers),
        "tested": bins.T.tobytes(),
        "cuts": None,
    }
    yield from (record | test_fields for record in records)


def _bin_features(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's quantile cut points and the bins indexed by (row, feature).

    Only one feature is copied and sorted at a time.
    """
    num_rows = sum(part.shape[1] for part in parts)
    num_features = len(parts[0])
    cuts = np.empty((num_features, BINS - 1), np.float32)
    bins = np.empty((num_features, num_rows), np.uint8)
    for feature in range(num_features):
        values = np.concatenate([part[feature] for part in parts])
        cuts[feature] = np.sort(values)[np.arange(1, BINS) * num_rows // BINS]
        bins[feature] = cuts[feature].searchsorted(values)
    return cuts, bins.T


def _summarize_model(
    packed_trees: bytes | None,
    cuts: bytes,
    mean: float,
    num_rows: int,
    feature_names: list[str],
    settings: Boosting,
) -> dict:
    if packed_trees is None:
        return {}
    trees, sse = unpack_trees(packed_trees, settings)
    cuts_by_feature = np.frombuffer(cuts, np.float32).reshape(len(feature_names), -1)
    return model_columns(trees, cuts_by_feature, mean, feature_names) | {
        "train_rmse": math.sqrt(sse / num_rows)
    }
