"""Information-theoretic PII sanitisation, implemented entirely in Spark SQL expressions.

The *protected entities* are e-mail addresses, IP addresses, card numbers and phone numbers. Masking them is not enough
if nearby words, such as a name or a street, allow re-identification. Corpus statistics are therefore used to measure
how much each nearby term ``t`` discloses about an entity ``c`` (Sanchez and Batet, "C-sanitized: A Privacy Model for
Document Redaction and Sanitization", 2016). With ``N`` documents and ``n`` denoting document frequency:

    disclosure(c, t) = PMI(c, t) / IC(c) = log(N n(c, t) / (n(c) n(t))) / log(N / n(c))

The score is 0 for a term independent of the entity, and 1 for one that never occurs without it. A term that reaches the
threshold is generalised to its prefix if the prefix is too common to reach the threshold itself, and removed otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.frames import Corpus, stage
from wickline.llm.spans import (
    between,
    let,
    find_matches,
    slice_array,
    replace,
    exclusive_scan,
)

# Regexes for the protected entities. The possessive quantifiers and lookbehinds do not affect what matches. They keep
# Java's regex engine from overflowing its stack, or taking quadratic time, on a long run of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM_KIND = "term"

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EMPTY_SPANS_SQL = "cast(array() AS array<struct<start: int, end: int, kind: string, replacement: string, entity: long>>)"


@dataclass(frozen=True)
class DisclosureRule:
    """Criteria for deciding whether a term discloses an entity.

    A term and an entity co-occur if they are within ``window_words`` words of each other, and must do so in at least
    ``min_texts`` distinct texts. The default is 1 because a name may appear only once, next to its address. The
    trade-off is that other words unique to that context are also redacted; a higher value preserves them.
    """

    threshold: float = 0.9
    window_words: int = 20
    min_texts: int = 1
    generalised_letters: int = 2

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.min_texts, self.generalised_letters) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "threshold must lie in (0, 1], and all other settings must be at least 1"
            )


def sanitise(
    docs: DataFrame,
    disclosure: DisclosureRule = DisclosureRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sanitise the text of every row and add ``spans``: the ``kind``, ``start``, ``end`` and ``replacement`` of each
    redaction, sorted by start. Offsets are in code points of the original text.

    An entity is replaced by its kind in brackets, e.g. ``[email]``. A disclosing term (kind ``term``) is generalised,
    e.g. to ``sm*``, or removed throughout each document in which it occurs near the entity. Texts without entities are
    never changed, and null texts stay null. Entities of different kinds may overlap; each is listed and replaced.
    """
    corpus = Corpus(docs, id_column, text_column)
    may_contain_pii = F.coalesce(F.col("text").rlike("[0-9@]"), F.lit(False))
    clean_df = corpus.rows.where(~may_contain_pii)
    # Identical texts have identical spans, so the join key is a hash of the text rather than the document id.
    annotated_df = corpus.rows.where(may_contain_pii).withColumns(
        {"entities": _find_entity_spans(F.col("text")), "key": _digest("text")}
    )
    annotated_df = stage(
        annotated_df.withColumn("stretches", between(F.col("text"), F.col("entities")))
    )

    masked_df = clean_df.select("text").union(
        annotated_df.select(F.array_join("stretches", " "))
    )
    cooccurrences_df = stage(_find_cooccurrences(annotated_df, disclosure.window_words))
    disclosing_df = stage(
        _find_disclosing_terms(
            cooccurrences_df, annotated_df, masked_df, corpus.rows.count(), disclosure
        )
    )
    flagged_df = stage(
        _select_strictest_replacements(
            cooccurrences_df.join(disclosing_df, ["entity", "term"])
        )
    )

    term_spans = F.when(F.col("flagged").isNull(), F.expr(_EMPTY_SPANS_SQL)).otherwise(
        _find_term_spans(F.col("flagged"))
    )
    spans_df = annotated_df.join(flagged_df, "key", "left").withColumn(
        "spans", F.sort_array(F.concat("entities", term_spans))
    )
    sanitised_df = spans_df.withColumn(
        "text", replace(F.col("text"), F.col("spans"))
    ).select(*clean_df.columns, "spans")
    output_spans = F.transform("spans", lambda span: span.dropFields("entity"))
    return corpus.restore(
        sanitised_df.union(clean_df.withColumn("spans", F.expr(_EMPTY_SPANS_SQL))),
        spans=output_spans,
    )


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(column, 256))


def _make_span(match: Column, kind: str, replacement: Column, entity: Column) -> Column:
    fields = {"kind": F.lit(kind), "replacement": replacement, "entity": entity}
    return F.struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        *(v.alias(k) for k, v in fields.items()),
    )


def _find_entity_spans(text: Column) -> Column:
    """Return the sorted spans of all valid entities. ``entity`` is a hash of the kind and the normalised value."""

    def find_spans_of_kind(kind: str) -> Column:
        def to_span(match: Column) -> Column:
            normalised = (
                _extract_digits(match["value"])
                if kind in ("card", "phone")
                else F.lower(match["value"])
            )
            return _make_span(
                match, kind, F.lit(f"[{kind}]"), F.xxhash64(F.lit(kind), normalised)
            )

        return F.transform(
            F.filter(
                find_matches(text, PATTERNS[kind]),
                lambda match: _is_valid_entity(kind, match["value"]),
            ),
            to_span,
        )

    return F.sort_array(F.concat(*map(find_spans_of_kind, PATTERNS)))


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_entity(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        )
    if kind == "card":
        return let(
            _extract_digits(value),
            lambda digits: F.length(digits).between(13, 19) & _passes_luhn(digits),
        )
    if kind == "phone":
        return F.length(_extract_digits(value)).between(9, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _find_cooccurrences(annotated_df: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct (text, entity, nearby term). ``copies`` counts the documents with that text."""
    tokenized_df = annotated_df.where("size(entities) > 0").withColumn(
        "runs", F.transform("stretches", _extract_terms)
    )
    word_counts = F.transform("runs", lambda segment_words: F.size(segment_words))
    entity_positions = F.slice(
        exclusive_scan(word_counts, lambda acc, x: acc + x), 2, F.size("entities")
    )

    def collect_pairs(words: Column) -> Column:
        def pair_with_context(span: Column, position: Column) -> Column:
            context = slice_array(
                words,
                F.greatest(position - window_words, F.lit(0)),
                F.least(position, F.lit(window_words)) + window_words,
            )
            return F.transform(
                context,
                lambda term: F.concat_ws(" ", span["entity"].cast("string"), term),
            )

        # Encode pairs as strings: Spark deduplicates strings by hashing, but compares structs pairwise.
        return F.array_distinct(
            F.flatten(F.zip_with("entities", entity_positions, pair_with_context))
        )

    pairs_df = tokenized_df.select(
        "key", F.explode(let(F.flatten("runs"), collect_pairs)).alias("pair")
    )
    entity = F.substring_index("pair", " ", 1).cast("long")
    term = F.substring_index("pair", " ", -1)
    return pairs_df.groupBy("key", entity.alias("entity"), term.alias("term")).agg(
        F.count("*").alias("copies")
    )


def _find_disclosing_terms(
    cooccurrences_df: DataFrame,
    annotated_df: DataFrame,
    masked_df: DataFrame,
    num_docs: int,
    disclosure: DisclosureRule,
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that reach the disclosure threshold, with each term's ``replacement``."""
    stem = F.substring("term", 1, disclosure.generalised_letters)
    terms_df = masked_df.select(
        F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")
    )
    terms_df = stage(terms_df.groupBy("term").agg(F.count("*").alias("with_term")))
    # A stem's most frequent term gives a lower bound on its document frequency, which errs towards removal.
    stems_df = stage(
        terms_df.groupBy(stem.alias("stem")).agg(F.max("with_term").alias("with_stem"))
    )
    entities_df = annotated_df.select(
        F.explode(F.array_distinct("entities.entity")).alias("entity")
    )
    entities_df = stage(
        entities_df.groupBy("entity").agg(F.count("*").alias("with_entity"))
    )

    pair_counts_df = cooccurrences_df.groupBy("entity", "term").agg(
        F.sum("copies").alias("with_both"), F.count("*").alias("texts")
    )
    frequencies_df = (
        pair_counts_df.where(F.col("texts") >= disclosure.min_texts)
        .join(terms_df, "term")
        .join(entities_df, "entity")
    )
    information_content = F.log(num_docs / F.col("with_entity"))
    pmi = information_content + F.log(F.col("with_both") / F.col("with_term"))
    disclosing_df = frequencies_df.where(
        (information_content > 0) & (pmi >= disclosure.threshold * information_content)
    )

    can_generalise = (
        F.log(num_docs / F.col("with_stem"))
        < disclosure.threshold * information_content
    ) & (F.col("stem") != F.col("term"))
    replacement = F.when(can_generalise, F.concat("stem", F.lit("*"))).otherwise("")
    return (
        disclosing_df.withColumn("stem", stem)
        .join(stems_df, "stem")
        .select("entity", "term", replacement.alias("replacement"))
    )


def _select_strictest_replacements(candidates_df: DataFrame) -> DataFrame:
    """Collect each text's ``flagged`` terms and their replacements. Removal takes precedence over generalisation."""
    terms_df = candidates_df.groupBy("key", "term").agg(
        F.min("replacement").alias("replacement")
    )
    return terms_df.groupBy("key").agg(
        F.collect_list(F.struct("term", "replacement")).alias("flagged")
    )


def _find_term_spans(flagged: Column) -> Column:
    """Return the spans of all occurrences of the ``flagged`` terms in the segments between a text's entities.

    Map lookups in Spark are linear scans, so large term lists are split into hash buckets with one map each.
    """
    num_buckets = F.ceil(F.sqrt(F.size(flagged)) / 4).cast("int")

    def build_bucket_map(bucket_id: Column) -> Column:
        return F.map_from_entries(
            F.filter(
                flagged,
                lambda entry: F.pmod(F.hash(entry["term"]), num_buckets) == bucket_id,
            )
        )

    def search_segments(bucket_maps: Column) -> Column:
        def find_segment_spans(segment: Column, offset: Column) -> Column:
            def to_span(word: Column) -> Column:
                absolute_bounds = F.struct(
                    *((word[bound] + offset).alias(bound) for bound in ("start", "end"))
                )
                replacement = let(
                    F.lower(word["value"]),
                    lambda term: bucket_maps[F.pmod(F.hash(term), num_buckets)][term],
                )
                return _make_span(
                    absolute_bounds, TERM_KIND, replacement, F.lit(None).cast("long")
                )

            return F.filter(
                F.transform(find_matches(segment, _WORD_PATTERN), to_span),
                lambda span: span["replacement"].isNotNull(),
            )

        offsets = exclusive_scan(
            F.array_append(F.col("entities")["end"], 0), F.greatest
        )
        return F.flatten(F.zip_with("stretches", offsets, find_segment_spans))

    return let(
        F.transform(F.sequence(F.lit(0), num_buckets - 1), build_bucket_map),
        search_segments,
    )
