"""Batch scoring of feature rows with a model table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.batches import to_feature_matrix
from wickline.models.model import Model
from wickline.session import block_rows, materialize

TARGETS = ("next_high", "next_low")

# Large enough to amortize replicating the models, and small enough to spread a large group over many tasks.
_CHUNK_ROWS = 5_000


def score(rows: DataFrame, models: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``features`` with the predictions ``pred_high`` and ``pred_low``. Rows missing either model are dropped.

    ``mean_high`` and ``mean_low`` are the models' mean training labels, which serve as a naive baseline.
    """

    def predict(band_models: list[Model], features: np.ndarray) -> list:
        means = [np.full(features.shape[1], model.mean) for model in band_models]
        return [*[model.predict(features) for model in band_models], *means]

    return _apply_models(
        rows,
        models,
        keys,
        predict,
        "pred_high double, pred_low double, mean_high double, mean_low double",
    )


def score_test_rows(
    rows: DataFrame, fit_results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`score`, for the rows passed as ``tested`` when producing the materialized ``fit_results``.

    Most fit results already include predictions. Distributed fits include a model instead, which is applied here.
    """
    pivot_exprs = [
        F.max(F.when(F.col("target") == target, F.col(column))).alias(
            target.replace("next", prefix)
        )
        for prefix, column in (("pred", "predictions"), ("mean", "label_mean"))
        for target in TARGETS
    ]
    pivoted = fit_results.groupBy(*keys).agg(
        F.max("tested_rows").alias("row_no"), *pivot_exprs
    )
    pivoted = pivoted.where("pred_high IS NOT NULL AND pred_low IS NOT NULL")
    exploded_predictions = F.inline(F.arrays_zip("row_no", "pred_high", "pred_low"))
    # Force a sort-merge join: Spark estimates the size before the explode and would broadcast millions of rows.
    bands = pivoted.select(*keys, exploded_predictions, "mean_high", "mean_low").hint(
        "merge"
    )
    scored = rows.drop("features").join(bands, [*keys, "row_no"])
    models = fit_results.where(F.col("model").isNotNull())
    if models.isEmpty():
        return scored
    large_group_rows = rows.join(
        materialize(models.select(*keys)), list(keys), "left_semi"
    )
    return scored.unionByName(score(large_group_rows, models, keys))


def score_stages(
    rows: DataFrame, models: DataFrame, keys: Sequence[str], stages: Sequence[int]
) -> DataFrame:
    """Like :func:`score`, but return arrays of predictions from the first ``n`` trees, for each ``n`` in ``stages``."""

    def predict(band_models: list[Model], features: np.ndarray) -> list:
        offsets = np.arange(features.shape[1] + 1) * len(stages)
        return [
            pa.ListArray.from_arrays(
                offsets, model.predict_stages(features, stages).T.ravel()
            )
            for model in band_models
        ]

    return _apply_models(
        rows, models, keys, predict, "pred_high array<double>, pred_low array<double>"
    )


def _validated_model_column(feature_names: Sequence[str]) -> Column:
    """Return the ``model`` column, failing on a feature name or order mismatch since models index features by position."""
    features_match = F.array_join("feature_use.feature", ",") == ",".join(feature_names)
    return F.when(features_match, F.col("model")).otherwise(
        F.raise_error("the models were trained on other features")
    )


def _apply_models(
    rows: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    predict_fn: Callable,
    prediction_ddl: str,
) -> DataFrame:
    """Salt each key's rows into chunks of bounded size, cogroup them with the replicated models and score each chunk."""
    keys, passthrough_schema = list(keys), rows.drop("features").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(prediction_ddl)])
    passthrough_columns = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    chunk_size = min(_CHUNK_ROWS, block_rows(rows.sparkSession))
    chunk_counts = materialize(
        rows.groupBy(*keys).agg(F.ceil(F.count("*") / chunk_size).alias("pieces"))
    )
    salt = F.pmod(F.xxhash64("ts", "features"), "pieces").alias("piece")
    salted_rows = rows.join(chunk_counts, keys, "left").select(*rows.columns, salt)
    replicated_models = models.where(F.col("model").isNotNull()).join(
        chunk_counts, keys, "left"
    )
    replicated_models = replicated_models.select(
        *[F.col(key).alias(f"model_{key}") for key in keys],
        F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("model_piece"),
        "target",
        _validated_model_column(rows.schema["features"].dataType.names).alias("model"),
    )

    def score_chunk(chunk: pa.Table, chunk_models: pa.Table) -> pa.Table:
        models_by_target = dict(
            zip(chunk_models["target"].to_pylist(), chunk_models["model"].to_pylist())
        )
        if not len(chunk) or len(models_by_target) < len(TARGETS):
            return arrow_schema.empty_table()
        predictions = predict_fn(
            [Model.from_bytes(models_by_target[target]) for target in TARGETS],
            to_feature_matrix(chunk),
        )
        return pa.table(
            [*chunk.select(passthrough_columns).columns, *predictions],
            schema=arrow_schema,
        )

    cogrouped = salted_rows.groupBy(*keys, "piece").cogroup(
        replicated_models.groupBy(*replicated_models.columns[:-2])
    )
    return cogrouped.applyInArrow(score_chunk, schema)
