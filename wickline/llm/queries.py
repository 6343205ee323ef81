"""Predefined queries. Each takes a session and a folder of input tables, and applies one operator to a whole table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm import pieces, pii, warc
from wickline.llm.exact_dedup import WHITE_SPACE, mark_exact_duplicates
from wickline.llm.frames import stage
from wickline.llm.html_text import extract_main_text
from wickline.llm.jaccard import JaccardJoin
from wickline.llm.line_dedup import drop_repeated_lines
from wickline.llm.neighbours import build_index, nearest_neighbours
from wickline.llm.packing import pack_sequences, explode_sequence_pieces
from wickline.llm.piece_model import PieceModel
from wickline.llm.quality import OrdinalModel, fit_quality_model, grade_documents
from wickline.llm.tokens import resolve_tokenizer_path
from wickline.session import create_scratch_folder
from wickline.sources.inputs import read_with_parallelism

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Ordinal grades derived from a document's quality and toxicity labels.
JUNK, TOXIC, CLEAN = range(3)

# Pages have no capture timestamp, so use a fixed one to keep archives comparable.
CAPTURED_AT = datetime(2024, 1, 1, tzinfo=UTC)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_with_parallelism(spark.read, f"{folder}/{name}.parquet")


def quality_model(spark: SparkSession, folder: str) -> OrdinalModel:
    """Fit a quality model to the ``labels`` table, ignoring rows where a null makes the grade undefined."""
    toxicity_grade_sql = f"CASE toxic WHEN 1 THEN {TOXIC} WHEN 0 THEN {CLEAN} END"
    grade = F.expr(
        f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN {toxicity_grade_sql} END"
    )
    ratings_df = table(spark, folder, "labels").select("doc_id", grade.alias("grade"))
    return fit_quality_model(table(spark, folder, "documents"), ratings_df)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Mark exact duplicates, ignoring whitespace. Each row has its group's retained document id and content hash."""
    stripped_text = F.coalesce("text", F.lit(""))
    for character in WHITE_SPACE:
        stripped_text = F.replace(stripped_text, F.lit(character))
    marked_df = mark_exact_duplicates(_read_texts(spark, folder))
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(stripped_text, 256).alias("text_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return explode_sequence_pieces(
        pack_sequences(
            _read_texts(spark, folder), resolve_tokenizer_path(WORD_TOKENIZER)
        )
    ).drop("ids")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and whether it is more likely clean than junk or toxic."""
    return grade_documents(
        _read_texts(spark, folder), quality_model(spark, folder), CLEAN
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components, linked by at least 80% Jaccard similarity of five-word shingles."""
    return JaccardJoin(_read_texts(spark, folder)).groups()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of every page as plain text."""
    texts_df = extract_main_text(table(spark, folder, "pages"))
    return texts_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of its entity spans, all spans, and the sanitised text."""

    def format_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return pii.sanitise(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ),
        F.sha2(F.concat_ws(",", *map(format_spans, pii.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        F.concat_ws(",", *map(format_spans, [*pii.PATTERNS, pii.TERM_KIND])).alias(
            "spans"
        ),
        F.size(format_spans(pii.TERM_KIND)).cast("long").alias("n_term"),
        "text",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, or differ from one by a single character or word."""
    return drop_repeated_lines(_read_texts(spark, folder), by_words=True)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20, excluding the vector itself."""
    vectors_df = table(spark, folder, "embeddings")
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id % 20 = 0")
    )
    return neighbours_df.withColumnRenamed("neighbour_id", "vec_id")


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    round_trip_df = pieces.decode(
        pieces.encode(_read_texts(spark, folder), model), model
    )
    count_sql = "bigint(size(piece_ids)) AS n_pieces"
    round_trip_sql = "decoded = coalesce(text, '') AS round_trip"
    return round_trip_df.selectExpr("doc_id", "piece_ids", count_sql, round_trip_sql)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC and read back their metadata. Revisits report the referenced response's payload size."""
    archive_path = create_scratch_folder(spark, "archive")
    warc.write_archive(table(spark, folder, "pages"), archive_path, CAPTURED_AT)
    records_df = warc.read_records(spark, archive_path).withColumn(
        "own_bytes", F.length("payload").cast("long")
    )
    records_df = stage(records_df.drop("payload", "url", "date"))
    responses_df = records_df.where("record_type = 'response'").select(
        "record_id", "page_id", "own_bytes"
    )
    revisits_df = records_df.where("record_type = 'revisit'").join(
        responses_df.toDF("refers_to", "page", "bytes"), "refers_to"
    )
    metadata_df = records_df.where("record_type = 'response'").unionByName(
        revisits_df, allowMissingColumns=True
    )
    payload_size_sql = "coalesce(own_bytes, bytes) AS payload_bytes"
    return metadata_df.selectExpr(
        "page_id",
        payload_size_sql,
        "payload_digest",
        "record_type",
        "page AS refers_to",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")
