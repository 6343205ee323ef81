from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import to_multiset, get_query_plan, prose
from wickline.llm.ordinal import SparseFeatures, fit_cumulative_logit
from wickline.llm.quality import TrainingConfig, fit_quality_model, grade_documents
from wickline.llm.queries import CLEAN, JUNK, TOXIC, table

RATINGS_SCHEMA = "doc_id long, grade int"


def make_graded_text(seed: int) -> str:
    """Generate synthetic text: all caps for grade 1, prose with a marker word for 3, and plain prose for 5."""
    text = prose(seed, 40)
    return [text.upper().replace(" ", "!! "), f"{text} zzyzx", text][seed % 3]


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((30_000, 6)) < 0.4
    weights = np.array([2, -1.5, 0.7, 0, 0, 0])
    thresholds = np.array([-1, 0.5, 2.5])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_thresholds, buckets, fitted_weights = fit_cumulative_logit(
        SparseFeatures(*features.nonzero(), np.ones(features.sum())), levels, 1, 20
    )
    np.testing.assert_allclose(fitted_thresholds, thresholds, atol=0.1)
    np.testing.assert_allclose(
        np.bincount(buckets, fitted_weights, 6), weights, atol=0.1
    )


def test_holdout_predictions_match_labels(spark, data_dir):
    docs, labels = (
        table(spark, str(data_dir / "sf0.1"), name) for name in ("documents", "labels")
    )
    labelled = docs.join(labels, "doc_id").withColumn(
        "grade", F.col("quality") * (2 - F.col("toxic"))
    )
    # Split on a hash of the text suffix so duplicates do not leak between the training and holdout sets.
    is_holdout = F.pmod(F.xxhash64(F.right("text", F.lit(200))), F.lit(4)) == 0
    model = fit_quality_model(docs, labelled.where(~is_holdout))
    by_grade = (
        grade_documents(labelled.where(is_holdout), model, CLEAN)
        .toPandas()
        .groupby("grade")
    )
    keep_rate = by_grade.keep.mean()
    mean_prediction = by_grade.expected_grade.mean()
    assert (
        keep_rate[CLEAN] > 0.98 and keep_rate[TOXIC] < 0.25 and keep_rate[JUNK] < 0.02
    )
    np.testing.assert_allclose(mean_prediction, [JUNK, TOXIC, CLEAN], atol=0.25)
    assert model.thresholds[0] < model.thresholds[1]


def marked_text(seed: object, count: int) -> str:
    """Generate synthetic prose in which every 60th word is a placeholder for a toxic term."""
    return " ".join(
        "zzyzx" if index % 60 == 30 else word
        for index, word in enumerate(prose(seed, count).split())
    )


def test_rejects_toxic_text_regardless_of_length(spark, documents):
    generators = [(marked_text, TOXIC), (prose, CLEAN)] * 100
    docs = documents(
        (doc_id, make_text(doc_id, 60 + doc_id))
        for doc_id, (make_text, _) in enumerate(generators)
    )
    ratings = spark.createDataFrame(
        [(doc_id, grade) for doc_id, (_, grade) in enumerate(generators)],
        RATINGS_SCHEMA,
    )
    short_text = marked_text("short", 240)
    texts = [
        short_text,
        " ".join([short_text] * 50),
        marked_text("long", 20_000),
        prose("long", 20_000),
    ]
    graded = sorted(
        grade_documents(
            documents(enumerate(texts)), fit_quality_model(docs, ratings), CLEAN
        ).collect()
    )
    assert [row.keep for row in graded] == [False, False, False, True]
    assert graded[1].tail_probability == pytest.approx(graded[0].tail_probability)


def test_handles_edge_case_ratings_and_texts(spark, documents, capsys):
    docs = documents(
        [
            *((doc_id, make_graded_text(doc_id)) for doc_id in [*range(150), 2]),
            (None, "nameless"),
        ]
    )
    ratings = [(doc_id, 1 + 2 * (doc_id % 3)) for doc_id in range(150)]
    dirty_ratings = [(0, 5), (1, None), (None, 9), (999, 9), (2, 5)]
    model, dirty_model = (
        fit_quality_model(docs, spark.createDataFrame(rows, RATINGS_SCHEMA))
        for rows in (ratings, dirty_ratings + ratings)
    )
    assert model.grades == (1, 3, 5) and model.thresholds == dirty_model.thresholds

    rows = [
        (1, None),
        (2, " \n"),
        (3, prose(7, 100_000)),
        (None, prose(8, 30)),
        *[(4, make_graded_text(301))] * 2,
    ]
    graded = grade_documents(documents(rows), model, min_grade=4)
    rounded = graded.select(
        "doc_id", F.round("expected_grade"), F.round("tail_probability"), "keep"
    )
    low = (1, 0, False)
    middle = (3, 0, False)
    high = (5, 1, True)
    assert to_multiset(rounded) == {
        (1, *low): 1,
        (2, *low): 1,
        (3, *high): 1,
        (None, *high): 1,
        (4, *middle): 2,
    }
    assert get_query_plan(graded.where("keep"), capsys).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, None, True)), ([(0, 2)], (2, 1, True)), ([(0, 1)], (1, 0, False))],
)
def test_predictions_are_constant_with_fewer_than_two_grades(
    spark, documents, ratings, expected
):
    docs = documents(enumerate(["one text", "another"]))
    graded = grade_documents(
        docs,
        fit_quality_model(docs, spark.createDataFrame(ratings, RATINGS_SCHEMA)),
        min_grade=2,
    )
    assert to_multiset(graded, "expected_grade", "tail_probability", "keep") == {
        expected: 2
    }


def test_training_respects_max_examples(spark, documents):
    ratings = spark.createDataFrame(
        [(doc_id, doc_id) for doc_id in range(30)], RATINGS_SCHEMA
    )
    docs = documents((doc_id, prose(doc_id, 5)) for doc_id in range(30))
    assert (
        len(fit_quality_model(docs, ratings, TrainingConfig(max_examples=4)).grades)
        == 4
    )
