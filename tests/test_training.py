from __future__ import annotations

import threading
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_tables_equal
from tests.exhaustive import brute_force_staged_predictions
from wickline.models import compiled, distributed, training
from wickline.models.model import LABEL_OVERFLOW_REASON, Model, model_columns, to_bins
from wickline.models.splits import HistogramRows, SortedRows
from wickline.models.training import fit_models
from wickline.models.trees import BINS, BestSplits, boost
from wickline.session import FIT_ROWS
from wickline.settings import Boosting


def sample(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate five features and a label. One feature is constant, one has low cardinality and one is noise."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(5, size)).astype(np.float32)
    features[2], features[3] = 7, np.round(features[3]) + 0
    return features, 100 + 3 * np.sin(2 * features[0]) + features[1] * features[
        3
    ] + rng.normal(0, 0.1, size)


@pytest.fixture
def examples(spark):
    def build(**groups: tuple[np.ndarray, np.ndarray]):
        tables = [
            pa.table(
                {
                    "name": [name] * len(labels),
                    "ts": pa.array(range(len(labels)), pa.timestamp("us", "UTC")),
                    "features": pa.StructArray.from_arrays(features, list("abcde")),
                    "label": labels,
                }
            )
            for name, (features, labels) in groups.items()
        ]
        return spark.createDataFrame(pa.concat_tables(tables))

    return build


def fit_models_by_name(train_df, settings: Boosting) -> dict[str, dict]:
    return {
        row["name"]: row
        for row in fit_models(train_df, ["name"], settings).toArrow().to_pylist()
    }


def test_default_model_matches_brute_force_search(examples):
    (features, labels), settings = sample(80, 1), Boosting()
    expected = brute_force_staged_predictions(features, labels)
    row = fit_models_by_name(examples(only=(features, labels)), settings)["only"]
    staged_predictions = Model.from_bytes(row["model"]).predict_stages(
        features, range(settings.trees + 1)
    )
    np.testing.assert_allclose(staged_predictions, expected, rtol=0, atol=1e-9)
    assert row["train_rmse"] == pytest.approx(
        np.sqrt(np.mean((labels - expected[-1]) ** 2)), abs=1e-9
    )


@pytest.mark.parametrize(
    "settings",
    [Boosting(trees=40), Boosting(trees=9, depth=1, learning_rate=1, l2_penalty=0.1)],
)
def test_in_task_training_runs_in_jvm_and_matches_numpy_exactly(
    examples, settings, capsys
):
    groups = {str(size): sample(size, size) for size in (2, 7, 255, 256, 3000)}
    models_df = fit_models(examples(**groups), ["name"], settings)
    models_df.explain()
    assert capsys.readouterr().out.count("wickline_boost") == 1
    for row in models_df.collect():
        features, labels = groups[row.name]
        bin_edges = np.sort(features)[:, np.arange(1, BINS) * len(labels) // BINS]
        histogram_rows = HistogramRows(
            to_bins(features, bin_edges),
            np.zeros(len(labels), int),
            labels - row.label_mean,
        )
        expected = model_columns(
            boost(histogram_rows, settings)[0], bin_edges, row.label_mean, "abcde"
        )
        assert (row.model, [*map(tuple, row.feature_use)]) == (
            expected["model"],
            expected["feature_use"],
        )


def make_edge_case_residuals() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "few": rng.normal(size=3),
        "tied": rng.integers(-1, 2, 700).astype(float),
        "of one sign": 1 + rng.random(2500),
        "dwarfed": np.concatenate([[1e13], rng.normal(size=300)]),
        "tiny": rng.normal(size=200) * 1e-320,
        "heavy tailed": rng.standard_cauchy(4096),
        "beyond the count bits": rng.normal(size=20_000),
    }


def test_sum_based_pruning_keeps_best_split(spark):
    rng = np.random.default_rng(2)
    settings = Boosting(trees=12)
    cases = make_edge_case_residuals()
    bins_per_feature = [[256], [256], [40], [3], [1]]
    bins = {
        name: rng.integers(bins_per_feature, size=(5, len(residuals)), dtype=np.uint8)
        for name, residuals in cases.items()
    }
    bins = {
        name: np.vstack([case_bins, 255 - case_bins[:1], case_bins[2:3] * 6])
        for name, case_bins in bins.items()
    }
    packed_cases = [
        (name, bins[name].T.tobytes(), residuals.tobytes())
        for name, residuals in cases.items()
    ]
    df = spark.createDataFrame(
        packed_cases, "name string, bins binary, residuals binary"
    )
    for name, packed_trees in df.select(
        "name", compiled.fit_boosted_trees(spark, "bins", "residuals", settings)
    ).collect():
        (expected,) = boost(
            HistogramRows(bins[name], np.zeros(len(cases[name]), int), cases[name]),
            settings,
        )
        assert all(
            map(
                np.array_equal,
                compiled.unpack_trees(packed_trees, settings)[0],
                expected,
            )
        ), name


@pytest.mark.parametrize("penalty", [1e-60, 1e-4, 1.0, 1e30])
def test_approximate_scores_keep_best_split_across_penalties_and_feature_counts(
    spark, penalty
):
    rng = np.random.default_rng(4)
    settings = Boosting(trees=4, depth=8, l2_penalty=penalty)
    bins = [
        rng.integers(256, size=shape, dtype=np.uint8)
        for shape in ((1, 33), (8, 255), (9, 5000), (23, 400))
    ]
    # Create splits whose scores differ by far less than float precision can resolve.
    cases = [
        (
            case_bins,
            rng.choice([-1, 1], case_bins.shape[1])
            + rng.normal(0, 1e-10, case_bins.shape[1]),
        )
        for case_bins in bins
    ]
    packed_cases = [
        (case_bins.T.tobytes(), residuals.tobytes()) for case_bins, residuals in cases
    ]
    df = spark.createDataFrame(packed_cases, "bins binary, residuals binary")
    results = df.select(
        compiled.fit_boosted_trees(spark, "bins", "residuals", settings)
    ).collect()
    for (case_bins, residuals), (packed_trees,) in zip(cases, results, strict=True):
        (expected,) = boost(
            HistogramRows(case_bins, np.zeros(len(residuals), int), residuals), settings
        )
        assert all(
            map(
                np.array_equal,
                compiled.unpack_trees(packed_trees, settings)[0],
                expected,
            )
        ), case_bins.shape


def test_histograms_are_exact_across_multiple_chunks():
    rng = np.random.default_rng(0)
    bins = rng.integers(256, size=(3, 70_000), dtype=np.uint8)
    model_ids = rng.integers(2, size=70_000)
    residuals = rng.integers(-(2**35), 2**35, 70_000)
    histogram_rows = HistogramRows(bins, model_ids, residuals.astype(float))
    histogram_rows.begin_tree(np.ones(2))
    histogram = histogram_rows.histograms(np.array([1, 0]), 2)[0].ravel()
    left_masks = [
        (feature_bins <= threshold) & (model_ids == 1)
        for feature_bins in bins
        for threshold in range(256)
    ]
    assert histogram.real.tolist() == [residuals[mask].sum() for mask in left_masks]
    assert histogram.imag.tolist() == [mask.sum() for mask in left_masks]


@pytest.mark.parametrize("search", [SortedRows, HistogramRows])
def test_model_is_independent_of_split_algorithm_row_order_and_batching(search):
    rng = np.random.default_rng(0)
    bins = rng.integers([[256], [256], [9], [2], [1]], size=(5, 900), dtype=np.uint8)
    settings = Boosting(trees=30)
    residuals = rng.normal(size=900) * np.repeat([1e9, 1, 1e-9], 300)
    shuffled_indices = 300 + rng.permutation(300)
    batched_trees = boost(search(bins, np.repeat([0, 1, 2], 300), residuals), settings)[
        1
    ]
    (standalone_trees,) = boost(
        SortedRows(
            bins.take(shuffled_indices, axis=1),
            np.zeros(300, int),
            residuals[shuffled_indices],
        ),
        settings,
    )
    assert all(map(np.array_equal, batched_trees, standalone_trees))


def test_model_outperforms_mean_baseline_on_holdout_data(examples):
    (features, labels), (test_features, test_labels) = sample(3000, 2), sample(500, 3)
    model = Model.from_bytes(
        fit_models_by_name(examples(only=(features, labels)), Boosting())["only"][
            "model"
        ]
    )
    assert (
        np.abs(model.predict(test_features) - test_labels).mean()
        < np.abs(test_labels - labels.mean()).mean() / 7
    )


def test_models_serialize_with_zstd_and_still_load_from_zlib():
    model = Model(
        2.5,
        np.zeros((4, 1), np.int16),
        np.ones((4, 1), np.float32),
        np.arange(8.0).reshape(4, 2),
    )
    decompressed = pa.input_stream(pa.py_buffer(model.to_bytes()), "zstd").read()
    for serialized in (model.to_bytes(), zlib.compress(decompressed, 1)):
        assert all(map(np.array_equal, Model.from_bytes(serialized), model))


@pytest.mark.parametrize(("depth", "rows"), [(1, 3), (4, 0), (4, 300)])
def test_staged_predictions_accumulate_leaf_values(depth, rows):
    rng = np.random.default_rng(3)
    num_splits = 2**depth - 1
    feature, threshold = rng.integers(5, size=(2, 6, num_splits), dtype=np.int16)
    model = Model(
        2.5, feature, threshold.astype(np.float32), rng.normal(size=(6, num_splits + 1))
    )
    feature_values = rng.integers(6, size=(5, rows)).astype(np.float32)
    leaf_values = np.zeros((7, rows))
    for tree, row in np.ndindex(6, rows):
        node = 0
        while node < num_splits:
            node = (
                2 * node
                + 1
                + (feature_values[feature[tree, node], row] > threshold[tree, node])
            )
        leaf_values[tree + 1, row] = model.leaf[tree, node - num_splits]
    assert np.array_equal(
        model.predict_stages(feature_values, range(7)), 2.5 + leaf_values.cumsum(axis=0)
    )


def make_outlier_label_groups() -> dict:
    features, labels = sample(400, 4)
    return {
        str(outlier): (features, np.concatenate([[outlier], labels[1:]]))
        for outlier in (999_999.99, 99_999_999)
    }


def test_predictions_are_robust_to_single_outlier_label(examples):
    test_features, test_labels = sample(500, 3)
    models = fit_models_by_name(
        examples(clean=sample(400, 4), **make_outlier_label_groups()), Boosting()
    )
    predictions = {
        name: Model.from_bytes(row["model"]).predict(test_features)
        for name, row in models.items()
    }
    errors = {
        name: np.median(abs(predicted - test_labels))
        for name, predicted in predictions.items()
    }
    assert max(errors.values()) < 2 * errors["clean"]


def test_multi_target_fit_shares_one_shuffle_and_matches_single_target_fits(
    examples, capsys
):
    train_df = examples(first=sample(60, 7), second=sample(90, 8)).selectExpr(
        "*", "-label AS other"
    )
    settings = Boosting(trees=9)
    models_df = fit_models(train_df, ["name"], settings, ["label", "other"])
    multi_target_models = {
        (row.name, row.target): row.model for row in models_df.collect()
    }
    models_df.explain("formatted")
    assert "rowCount=150" in capsys.readouterr().out
    for target in ("label", "other"):
        single_target_rows = fit_models(
            train_df, ["name"], settings, [target]
        ).collect()
        assert [
            multi_target_models[row.name, target] for row in single_target_rows
        ] == [row.model for row in single_target_rows]


def test_training_error_never_increases_and_informative_features_dominate_gain(
    examples,
):
    features, labels = sample(3000, 2)
    row = fit_models_by_name(examples(only=(features, labels)), Boosting())["only"]
    model = Model.from_bytes(row["model"])
    errors = np.sqrt(
        np.mean((model.predict_stages(features, range(201)) - labels) ** 2, axis=1)
    )
    assert errors[0] == pytest.approx(row["label_std"]) == labels.std()
    assert errors[-1] == pytest.approx(row["train_rmse"])
    assert (np.diff(errors) <= 0).all()

    importances = {entry["feature"]: entry for entry in row["feature_use"]}
    assert importances["c"] == {"feature": "c", "splits": 0, "gain_share": 0}
    assert importances["a"]["gain_share"] > 0.7 > 0.02 > importances["e"]["gain_share"]
    assert sum(entry["gain_share"] for entry in importances.values()) == pytest.approx(
        1
    )


def make_edge_case_groups() -> dict:
    features, labels = sample(60, 6)
    extreme_features = features.copy()
    extreme_features[0, :4] = [np.inf, -np.inf, 1e-45, 0]
    return {
        "single": sample(1, 5),
        "constant": (features, np.full(60, 0.25)),
        "extreme": (extreme_features, labels),
        "overflowing": (features, (labels - 100) * 1e300),
    }


def test_edge_case_groups_are_fitted_or_report_an_error(examples):
    groups = make_edge_case_groups()
    models = fit_models_by_name(examples(**groups), Boosting(trees=20))
    assert (models["overflowing"]["error"], models["overflowing"]["model"]) == (
        LABEL_OVERFLOW_REASON,
        None,
    )
    for name in ("single", "constant"):
        assert (
            Model.from_bytes(models[name]["model"]).predict(groups[name][0]).tolist()
            == groups[name][1].tolist()
        )
        assert not any(
            entry["splits"] or entry["gain_share"]
            for entry in models[name]["feature_use"]
        )
    assert models["extreme"]["train_rmse"] < models["extreme"]["label_std"] / 2


def test_prediction_only_trees_stay_in_jvm_and_match_saved_model_on_edge_values(
    examples, capsys
):
    features, labels = sample(300, 5)
    features[0, :40], features[1, 40:44] = np.nan, [np.inf, -np.inf, -0.0, 1e-45]
    train_df = examples(only=(features, labels))
    test_features = np.hstack([features, sample(200, 6)[0] * 2])
    test_df = examples(only=(test_features, np.zeros(500))).selectExpr(
        "*", "unix_micros(ts) AS row_no"
    )
    results_df = fit_models(train_df, ["name"], Boosting(trees=30), tested=test_df)
    results_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    saved_model = Model.from_bytes(
        fit_models_by_name(train_df, Boosting(trees=30))["only"]["model"]
    )
    assert results_df.first().predictions == saved_model.predict(test_features).tolist()


def test_empty_input_produces_no_models(examples):
    assert (
        fit_models_by_name(examples(only=sample(5, 0)).where("label < 0"), Boosting())
        == {}
    )


def test_large_group_is_prioritized_among_many_small_groups(spark):
    group_sizes = spark.range(100_000).selectExpr(
        "id", "if(id = 7, 1000000, 1000) AS count"
    )
    _, max_group_size, large_group_hashes = training._collect_group_stats(
        group_sizes, ["id"], 2_000_000, 12
    )
    assert (max_group_size, large_group_hashes) == (
        1_000_000,
        [*spark.sql("SELECT xxhash64(7L)").first()],
    )


def test_models_are_independent_of_partitioning_and_row_order(examples):
    train_df = examples(first=sample(400, 7), second=sample(90, 8))
    settings = Boosting(trees=25)
    assert fit_models_by_name(
        train_df.repartition(7).sortWithinPartitions("label"), settings
    ) == fit_models_by_name(train_df.coalesce(1), settings)


def test_distributed_fit_runs_batches_concurrently_and_matches_in_task_fit(
    examples, configure, monkeypatch
):
    train_df = examples(
        large=sample(2500, 9), **make_edge_case_groups(), **make_outlier_label_groups()
    )
    settings = Boosting(trees=6, depth=3)
    in_task_models = fit_models_by_name(train_df, settings)
    original_best_splits = distributed._ClusterRows.best_splits
    thread_ids = []

    def spy_best_splits(self, nodes, *args):
        thread_ids.append(threading.get_ident())
        splits = original_best_splits(self, nodes, *args)
        assert np.shape(splits) == (len(BestSplits._fields), len(nodes))
        return splits

    configure(FIT_ROWS, 50)
    monkeypatch.setattr(distributed, "WAVE_GROUPS", 5)
    monkeypatch.setattr(distributed._ClusterRows, "best_splits", spy_best_splits)
    distributed_models = fit_models_by_name(train_df.repartition(5), settings)

    assert np.count_nonzero(np.diff(thread_ids)) > 2
    assert (
        distributed_models.pop("overflowing")["error"]
        == in_task_models.pop("overflowing")["error"]
    )
    for name, row in in_task_models.items():
        actual = Model.from_bytes(distributed_models[name].pop("model"))
        expected = Model.from_bytes(row.pop("model"))
        assert all(map(np.array_equal, actual[1:], expected[1:]))
        assert distributed_models[name].pop("feature_use") == row.pop("feature_use")
    assert_tables_equal(
        pa.Table.from_pylist([*distributed_models.values()]),
        pa.Table.from_pylist([*in_task_models.values()]),
        tolerance=1e-6,
    )


def test_distributed_fit_avoids_per_tree_python_jobs_and_resumes_from_checkpoints(
    examples, configure, monkeypatch
):
    train_df = examples(first=sample(700, 7), second=sample(90, 8)).selectExpr(
        "*", "label * label AS other"
    )
    original_add_up = distributed._add_up
    python_jobs = []

    def fit_and_collect() -> dict:
        rows = fit_models(
            train_df, ["name"], Boosting(trees=8), ["label", "other"]
        ).collect()
        return {(row.name, row.target): (row.model, row.feature_use) for row in rows}

    in_task_models = fit_and_collect()
    configure(FIT_ROWS, 50)
    monkeypatch.setattr(distributed, "_TREES_PER_SAVE", 3)
    monkeypatch.setattr(
        distributed,
        "_add_up",
        lambda *args: python_jobs.append(1) or original_add_up(*args),
    )
    assert fit_and_collect() == in_task_models
    # Expect 16 jobs for the bin edges, one for the means and one for the errors.
    assert len(python_jobs) == 18


def test_preparing_large_group_keeps_one_copy_of_features_in_memory():
    features = np.random.default_rng(0).normal(size=(23, 10_000)).astype(np.float32)
    columns = {
        "name": ["only"] * 10_000,
        "only": [-1] * 10_000,
        "label": features[0].astype(float),
    }
    columns["ts"] = pa.array(range(10_000), pa.timestamp("us", "UTC"))
    batch = pa.record_batch(
        columns
        | {"features": pa.StructArray.from_arrays(features, [*map(str, range(23))])}
    )
    tracemalloc.start()
    try:
        assert (
            len(
                list(
                    training._prepare_fit_inputs(
                        iter([batch] * 20), ["name"], ["label"]
                    )
                )
            )
            == 1
        )
        assert tracemalloc.get_traced_memory()[1] < 2 * 20 * features.nbytes
    finally:
        tracemalloc.stop()
