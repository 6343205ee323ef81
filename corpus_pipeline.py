"""Turn raw documents into training sequences: quality filtering, line and document deduplication, PII masking, packing.

Every stage takes a session, the output of the previous stage, and the input table directory. All but the last
return documents with the same columns as their input. Nulls, duplicate rows and empty tables are handled as documented
by each operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.frames import Corpus
from wickline.llm.jaccard import JaccardJoin
from wickline.llm.line_dedup import drop_repeated_lines
from wickline.llm.packing import pack_sequences, explode_sequence_pieces
from wickline.llm.pii import sanitise
from wickline.llm.quality import grade_documents
from wickline.llm.queries import CLEAN, WORD_TOKENIZER, quality_model, table
from wickline.llm.tokens import resolve_tokenizer_path
from wickline.session import create_scratch_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words, or are more likely junk or toxic than clean."""
    corpus = Corpus(docs, "doc_id", "text")
    graded_df = grade_documents(
        corpus.rows, quality_model(spark, sf_dir), CLEAN, id_column="id"
    )
    return corpus.restore(graded_df.where("keep"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates of earlier lines, and any documents left blank as a result."""
    corpus = Corpus(docs, "doc_id", "text")
    deduped_df = drop_repeated_lines(corpus.rows, id_column="id", by_words=True)
    return _update_char_counts(
        corpus.restore(deduped_df.where(r"n_lines_removed = 0 OR text RLIKE '\\S'"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return JaccardJoin(docs).representatives()


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII (addresses and numbers) and the words that could reveal it."""
    corpus = Corpus(docs, "doc_id", "text")
    return _update_char_counts(corpus.restore(sanitise(corpus.rows, id_column="id")))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per piece, with its token ``ids`` and source."""
    return explode_sequence_pieces(
        pack_sequences(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", remove_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared scratch space."""
    docs = table(spark, sf_dir, "documents")
    output_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = table(spark, output_dir, name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
