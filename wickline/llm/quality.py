"""Text quality classifier: ordinal regression with a cumulative logit link over hashed text features.

A single weight vector maps a text to a score, and ordered thresholds map the score to grades:
``P(grade >= k) = sigmoid(score - threshold[k])`` (McCullagh, "Regression Models for Ordinal Data", 1980). This gives
an expected grade for ranking and tail probabilities for filtering.

Two feature types share the hash space: word and stem frequencies, and the fraction of words with each word shape.
An L1 penalty keeps the weights sparse, so long texts do not accumulate noise from uninformative words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.arrays import (
    WORKING_BYTES,
    TokenizedTexts,
    expand_counts,
    hash_strings,
    mix64,
    counts_to_offsets,
    to_bytes_and_offsets,
    rebatch,
    release_memory,
    run_start_mask,
    get_text_array,
)
from wickline.llm.frames import Corpus, stage
from wickline.llm.ordinal import SparseFeatures, fit_cumulative_logit

# A word's feature value is the square root of its count, taken per _SHORT_WORDS words in longer texts so that it
# reflects frequency rather than text length. A shape shared by every word in a text has the value _SHAPE_WEIGHT.
_SHORT_WORDS = 100
_SHAPE_WEIGHT = 32.0
_STEM_LENGTH = 4
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model is fitted on at most ``max_examples`` rated documents, sampled by id hash."""

    max_examples: int = 10_000
    hash_bits: int = 22
    l1_penalty: float = 1.0
    steps: int = 20

    def __post_init__(self) -> None:
        if (
            min(self.max_examples, self.steps) < 1
            or not 1 <= self.hash_bits <= 24
            or self.l1_penalty <= 0
        ):
            raise ValueError(
                "max_examples, steps and l1_penalty must be positive, and hash_bits must lie in 1..24"
            )


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: the observed ``grades`` in ascending order, the thresholds between them, and non-zero weights."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    hash_bits: int
    buckets: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> OrdinalModel:
    """Fit a model to ``ratings``, which assigns integer grades (higher is better) to a subset of the ids in ``docs``.

    Ratings that contain a null or have no matching document are ignored. Duplicate ids are reduced to one example,
    using the lowest grade and the first text in sort order.
    """
    corpus_df = Corpus(docs, id_column, text_column).rows
    labels_df = ratings.select(
        F.col(id_column).alias("id"), F.col(grade_column).cast("int").alias("grade")
    ).dropna()
    matched_df = (
        labels_df.groupBy("id")
        .agg(F.min("grade").alias("grade"))
        .join(corpus_df.select("id").distinct(), "id")
    )
    sample_df = stage(
        matched_df.orderBy(F.xxhash64("id"), "id").limit(config.max_examples)
    )
    examples_df = (
        corpus_df.join(F.broadcast(sample_df), "id")
        .groupBy("id", "grade")
        .agg(F.min("text").alias("text"))
    )

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, WORKING_BYTES):
            batch_features = _extract_features(get_text_array(batch), config.hash_bits)
            offsets = counts_to_offsets(
                np.bincount(batch_features.rows, minlength=len(batch))
            )
            feature_columns = {
                name: pa.ListArray.from_arrays(offsets, getattr(batch_features, name))
                for name in ("buckets", "values")
            }
            yield from pa.table(
                {"id": batch["id"], "grade": batch["grade"], **feature_columns}
            ).to_batches()

    schema = f"{examples_df.drop('text').schema.toDDL()}, buckets array<int>, values array<float>"
    table = examples_df.mapInArrow(featurise, schema).toArrow().sort_by("id")
    release_memory()
    grades, levels = np.unique(table["grade"], return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            tuple(grades.tolist()), (), config.hash_bits, np.zeros(0, int), np.zeros(0)
        )
    row_indices = np.repeat(
        np.arange(len(table), dtype=np.int32), pc.list_value_length(table["buckets"])
    )
    features = SparseFeatures(
        row_indices,
        *(np.asarray(pc.list_flatten(table[name])) for name in ("buckets", "values")),
    )
    thresholds, buckets, weights = fit_cumulative_logit(
        features, levels, config.l1_penalty, config.steps
    )
    return OrdinalModel(
        tuple(grades.tolist()),
        tuple(thresholds.tolist()),
        config.hash_bits,
        buckets,
        weights,
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``) and a ``keep`` flag to every row.

    A text without words gets the lowest observed grade with probability 1 and is never kept. A model trained on one
    grade predicts it for every text. A model trained on no ratings returns nulls and keeps every text that has words.
    """
    corpus = Corpus(docs, id_column, text_column)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << model.hash_bits)
        weights[model.buckets] = model.weights
        for texts in batches:
            chunks = rebatch([pa.record_batch({"text": texts})], WORKING_BYTES)
            yield pa.concat_arrays(
                [
                    _score_texts(get_text_array(chunk), weights, model.hash_bits)
                    for chunk in chunks
                ]
            )

    # Mark the UDF as nondeterministic so that a downstream filter cannot make Spark evaluate it twice.
    scored_df = corpus.rows.withColumn("score", score.asNondeterministic()("text"))
    has_words = F.col("score").isNotNull()
    tail_probs = [
        F.coalesce(1 / (1 + F.exp(threshold - F.col("score"))), F.lit(0.0))
        for threshold in model.thresholds
    ]
    if model.grades:
        increments = (
            int(grade_gap) * prob
            for grade_gap, prob in zip(np.diff(model.grades), tail_probs, strict=True)
        )
        expected_grade = sum(increments, F.lit(float(model.grades[0])))
        tail_prob = [F.lit(1.0), *tail_probs, F.lit(0.0)][
            np.searchsorted(model.grades, min_grade)
        ]
    else:
        expected_grade = tail_prob = F.lit(None).cast("double")
    keep = has_words & F.coalesce(tail_prob >= min_probability, F.lit(True))
    return corpus.restore(
        scored_df, expected_grade=expected_grade, tail_probability=tail_prob, keep=keep
    )


def _score_texts(
    texts: pa.StringArray, weights: np.ndarray, hash_bits: int
) -> pa.Array:
    features = _extract_features(texts, hash_bits)
    scores = np.bincount(
        features.rows, weights[features.buckets] * features.values, len(texts)
    )
    return pa.array(
        scores, pa.float64(), mask=np.bincount(features.rows, minlength=len(texts)) == 0
    )


def _extract_features(texts: pa.StringArray, hash_bits: int) -> SparseFeatures:
    """Extract hashed word, stem and shape features. Words and stems are lowercased, with outer punctuation stripped.
    A word's shape encodes the character classes of its first and last bytes, and whether it repeats the previous word.
    """
    words = TokenizedTexts.of(texts)
    row_indices, positions = expand_counts(words.counts)
    normalised = pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    stems = pc.utf8_slice_codeunits(normalised, 0, _STEM_LENGTH).dictionary_encode()

    byte_classes = np.arange(256, dtype=np.uint64)
    for members in _BYTE_CLASSES:
        byte_classes[list(members)] = members[0]
    data, offsets = to_bytes_and_offsets(words.vocabulary)
    data = np.append(data, np.uint8(0))
    shape_codes = (
        byte_classes[data[offsets[:-1]]] << 9 | byte_classes[data[offsets[1:] - 1]] << 1
    )
    is_repeat = (positions > 0) & (words.codes == np.roll(words.codes, 1))

    # Pack each occurrence into one integer (row, bucket, shape flag) so that sorting groups identical features.
    feature_keys = [
        (hash_strings(normalised) >> (64 - hash_bits) << 1)[words.codes],
        (mix64(hash_strings(stems.dictionary)) >> (64 - hash_bits) << 1)[
            np.asarray(stems.indices)
        ][words.codes],
        (
            mix64(np.column_stack([shape_codes, shape_codes + 1]))
            >> (64 - hash_bits)
            << 1
            | 1
        ).ravel()[2 * words.codes + is_repeat],
    ]
    keys = np.sort(
        np.stack(feature_keys) | row_indices.astype(np.uint64) << (hash_bits + 1),
        axis=None,
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts].view(np.int64)
    row_indices = keys >> (hash_bits + 1)
    lengths = words.counts[row_indices]
    frequencies = _SHORT_WORDS * counts / np.maximum(lengths, _SHORT_WORDS)
    values = np.where(keys & 1, _SHAPE_WEIGHT * counts / lengths, np.sqrt(frequencies))
    return SparseFeatures(
        row_indices,
        (keys >> 1 & (1 << hash_bits) - 1).astype(np.int32),
        values.astype(np.float32),
    )
