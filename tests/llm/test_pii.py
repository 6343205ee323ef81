"""All names, addresses and numbers in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from tests.llm.helpers import to_multiset, get_query_plan, prose, read_sample_rows
from wickline.llm import queries
from wickline.llm.pii import DisclosureRule, sanitise

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_checksum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and luhn_checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def entities(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def reference_disclosing_spans(
    texts: list[str], rule: DisclosureRule
) -> list[set[tuple]]:
    """Return the spans of terms that disclose an entity in each text (pure-Python reference implementation)."""
    words_by_doc = []
    pairs_by_doc = []
    term_doc_freq = Counter()
    entity_doc_freq = Counter()
    texts_by_pair = defaultdict(list)
    for text in texts:
        spans, masked_chars, pairs = entities(text), list(text), set()
        for _, start, end in spans:
            masked_chars[start:end] = " " * (end - start)
        words = list(re.finditer(r"[^\W_]+", "".join(masked_chars)))
        for _, start, end in spans:
            position = sum(word.start() < start for word in words)
            context_words = words[
                max(position - rule.window_words, 0) : position + rule.window_words
            ]
            pairs |= {
                (text[start:end].lower(), word[0].lower()) for word in context_words
            }
        term_doc_freq.update({word[0].lower() for word in words})
        entity_doc_freq.update({text[start:end].lower() for _, start, end in spans})
        for pair in pairs:
            texts_by_pair[pair].append(text)
        words_by_doc.append(words)
        pairs_by_doc.append(pairs)

    def is_disclosing(entity: str, term: str) -> bool:
        pair_texts = texts_by_pair[entity, term]
        pmi = math.log(
            len(texts) * len(pair_texts) / entity_doc_freq[entity] / term_doc_freq[term]
        )
        information_content = math.log(len(texts) / entity_doc_freq[entity])
        return (
            len(set(pair_texts)) >= rule.min_texts
            and pmi >= rule.threshold * information_content
        )

    flagged_by_doc = [
        {term for entity, term in pairs if is_disclosing(entity, term)}
        for pairs in pairs_by_doc
    ]
    return [
        {("term", *word.span()) for word in doc_words if word[0].lower() in flagged}
        for doc_words, flagged in zip(words_by_doc, flagged_by_doc)
    ]


def spans_by_id(df) -> dict[int, set[tuple]]:
    return {
        row.doc_id: {(span.kind, span.start, span.end) for span in row.spans}
        for row in df.collect()
    }


def test_entities_match_reference_patterns(documents):
    rng = random.Random(0)
    parts = [
        "a@b.c",
        "_x@y.z",
        "10.0.0.255",
        "0001.2.3.4",
        "256",
        "4111 1111-1111 1111",
        "+1 (202) 555-0100",
        "😀",
        "é",
    ]
    parts += ["+4222222222222", *"..@@--  +1907a\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)]
    actual = spans_by_id(
        sanitise(documents(enumerate(texts)), DisclosureRule(min_texts=10_000))
    )
    assert actual == {doc_id: set(entities(text)) for doc_id, text in enumerate(texts)}
    assert {kind for spans in actual.values() for kind, _, _ in spans} == set(
        REFERENCE_PATTERNS
    )


def test_disclosing_terms_match_python_reference(documents):
    rng, rule, texts = (
        random.Random(1),
        DisclosureRule(threshold=0.75, window_words=4, min_texts=2),
        [],
    )
    for _ in range(400):
        parts = [f"w{int(rng.paretovariate(0.5))}x" for _ in range(rng.randint(0, 14))]
        for person_id in rng.choices(range(12), k=rng.choice([0, 0, 1, 2])):
            identifiers = [
                f"p{person_id}@example.org",
                f"Namé{person_id}x",
                f"namé{person_id}x,",
                f"town{person_id // 3}x",
            ]
            parts += rng.sample(identifiers, 3)
        texts.append(" ".join(rng.sample(parts, len(parts))))
    texts += texts[:30]
    expected = reference_disclosing_spans(texts, rule)
    assert 50 < sum(map(bool, expected)) < 300
    actual = spans_by_id(sanitise(documents(enumerate(texts)), rule))
    assert actual == {
        doc_id: expected[doc_id] | set(entities(text))
        for doc_id, text in enumerate(texts)
    }


def test_generalises_or_removes_disclosing_terms_and_preserves_clean_texts(documents):
    clean_texts = [f"write to the small shop {prose(seed, 8)}" for seed in range(60)]
    pii_texts = [
        f"Write to Smithers Qwyx: AS@example.org {'!' * count} smithers"
        for count in range(3)
    ]
    duplicate_texts = ["the rarity 10.1.2.3"] * 5
    result = sanitise(
        documents(enumerate(clean_texts + pii_texts + duplicate_texts)),
        DisclosureRule(min_texts=3),
    )
    expected = [f"Write to sm* : [email] {'!' * count} sm*" for count in range(3)] + [
        "the rarity [ip]"
    ] * 5
    assert to_multiset(result, "text") == Counter(zip(clean_texts + expected))


def test_handles_nulls_duplicates_overlapping_spans_and_long_texts(documents):
    repetitive_text = (
        f"{'a' * 200_000} {'1' * 200_000} x@y{'.z' * 50_000} +1{' 2' * 50_000}"
    )
    many_emails = "".join(f"u{index}@example.org, " for index in range(5000))
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "😀 a@b.co", "😀 [email]"),
        (3, "+4222222222222!", "[phone][card]!"),
        (3, "+4222222222222!", "[phone][card]!"),
        (3, "me@1.2.3.4.example ok", "[email][ip] ok"),
        (6, "ok", "ok"),
        (4, repetitive_text, f"  [email] +{' ' * 50_000}"),
        (5, many_emails, "[email], " * 5000),
    ]
    result = sanitise(documents(case[:2] for case in cases))
    assert to_multiset(result, "doc_id", "text") == Counter(
        (doc_id, text) for doc_id, _, text in cases
    )


def test_query_counts_and_hashes_sample_entities_without_python_udfs(
    spark, sample, capsys
):
    result = queries.personal_data(spark, sample)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result, capsys))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for document in read_sample_rows(sample, "documents"):
        spans, row = entities(document["text"]), rows_by_id.pop(document["doc_id"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            serialized_spans.count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert not entities(row.text) and (spans or row.text == document["text"])
    assert not rows_by_id
