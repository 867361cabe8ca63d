"""Tests for PII sanitisation. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callblotter.llm import jobs
from callblotter.llm.identifiers import KINDS, find_identifiers
from callblotter.llm.sanitisation import SanitisationPolicy, sanitise
from tests.comparison import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns
from tests.samples import read_stored_rows

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"a.@-_+ ()1\né",
    "b.c",
    "255",
    "256",
    "007",
    "1.2.3.4",
    CARD_NUMBER,
    "4111 1111 ",
    "+1 (555) 010-0199",
    "x@y.z",
]


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(digits[::-2])
        + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def sanitise_texts(spark, texts, policy=SanitisationPolicy()):
    result_df = sanitise(make_documents_df(spark, enumerate(texts)), policy)
    return [
        text
        for _, text in sorted(collect_rows(result_df.select("doc_id", "sanitised")))
    ]


@settings(deadline=None, database=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifier_spans_match_reference_rules(text):
    assert sorted(
        span for span in find_identifiers(text) if span.kind in KINDS
    ) == sorted(find_reference_spans(text))


def test_masks_card_number_adjacent_to_other_numbers(spark):
    cards = [
        CARD_NUMBER,
        "4111 1111 1111 1111",
        "4111-1111-1111-1111",
        "3782 822463 10005",
    ]
    templates = ["paid {} 12 2031 999", "order 5000 {} 123", "{} 4000 4000"]
    texts = [template.format(card) for template in templates for card in cards]
    non_pii_texts = [
        "4111 1111 1111 1112 12 2031",
        "1996 1997 1998 1999 2000 2001 2002 2003 2004 2005 2006 2007 2008",
    ]
    masked = [template.format("[NUMBER]") for template in templates for _ in cards]
    assert (
        sanitise_texts(
            spark, texts + non_pii_texts, SanitisationPolicy(min_support=100)
        )
        == masked + non_pii_texts
    )


@pytest.mark.parametrize("piece", ["a", "1", "@", "a@", "1 ", "+1", "1.", "-"])
def test_scans_repetitive_input_in_linear_time(piece):
    start_time = time.process_time()
    find_identifiers(f"+1{piece * 300_000}.1.1.1")
    assert time.process_time() - start_time < 5


def test_sanitises_terms_that_reach_disclosure_threshold(spark, no_broadcasts):
    rng = random.Random(4)
    entities = [f"p{i}@example.org" for i in range(6)]
    vocabulary = [
        f"{stem}{suffix}"
        for stem in ("abc", "def", "ghi", "jkl", "mno", "pqr")
        for suffix in "stuvwxyz"
    ]
    records = [(None, rng.sample(vocabulary[8:], 2)) for _ in range(80)]
    records += [
        (entities[n % 6], rng.sample(vocabulary[n % 6 * 8 :][:4], 3)) for n in range(40)
    ]
    records += records[-5:]
    texts = [" ".join([*terms, entity or ""]) for entity, terms in records]

    term_sets = [{*terms, *(f"{term[:3]}*" for term in terms)} for _, terms in records]
    term_counts = Counter(term for terms in term_sets for term in terms)
    entity_counts = Counter(entity for entity, _ in records)

    def is_risky(entity, term):
        cooccurrences = [
            text
            for text, (doc_entity, _), terms in zip(texts, records, term_sets)
            if doc_entity == entity and term in terms
        ]
        pmi = math.log(
            len(cooccurrences)
            * len(texts)
            / (entity_counts[entity] * term_counts[term])
        )
        return (
            len(set(cooccurrences)) >= 3
            and pmi >= -math.log(entity_counts[entity] / len(texts)) / 1.25
        )

    def sanitise_term(entity, term):
        return next(
            (
                candidate
                for candidate in (term, f"{term[:3]}*")
                if not entity or not is_risky(entity, candidate)
            ),
            "[TERM]",
        )

    expected = [
        " ".join(
            [
                *(sanitise_term(entity, term) for term in terms),
                "[EMAIL]" if entity else "",
            ]
        )
        for entity, terms in records
    ]
    assert "[TERM]" in "".join(expected) and "*" in "".join(expected)
    assert sanitise_texts(spark, texts, SanitisationPolicy(alpha=1.25)) == expected


def test_masks_names_and_generalises_terms_with_custom_taxonomy(spark):
    def generalise_terms(terms):
        return pa.array(
            [
                "town" if term in ("zedton", "yarrow") else term
                for term in terms.to_pylist()
            ],
            pa.string(),
        )

    texts = [
        f"{verb} Ada  QUILL of Zedton{' so' * 20} faraway"
        for verb in ("ask", "see", "meet")
    ]
    non_pii_texts = ["ask, see or meet one of Yarrow so"] * 20
    policy = SanitisationPolicy(
        names=["Ada Quill", "Ada", " "], generalise=generalise_terms
    )
    expected = [
        text.replace("Ada  QUILL of Zedton", "[NAME] of town").replace(
            "faraway", "[TERM]"
        )
        for text in texts
    ]
    assert (
        sanitise_texts(spark, texts + non_pii_texts, policy) == expected + non_pii_texts
    )


def test_sanitises_term_regardless_of_distance_from_entity(spark):
    texts = [f"Zedton{' so' * gap} a@example.org" for gap in (1, 100, 1000, 20_000)]
    non_pii_texts = ["so zed"] * 30
    expected = [
        text.replace("Zedton", "zed*").replace("a@example.org", "[EMAIL]")
        for text in texts
    ]
    assert sanitise_texts(spark, texts + non_pii_texts) == expected + non_pii_texts


def test_sanitises_standalone_token_from_email_address(spark):
    texts = [
        f"{prefix} so quill@example.org" for prefix in ("Quill", "ask", "see", "meet")
    ]
    non_pii_texts = ["ask, see or meet so quickly"] * 30
    expected = [f"{prefix} so [EMAIL]" for prefix in ("qui*", "ask", "see", "meet")]
    assert sanitise_texts(spark, texts + non_pii_texts) == expected + non_pii_texts


def test_sanitises_all_terms_in_long_address_list(spark):
    address_list = " ".join(f"town{i} p{i}@example.org" for i in range(20_000))
    verbs = ("ask", "see", "meet")
    non_pii_texts = ["ask, see or meet in town"] * 30
    expected = [verb + " tow* [EMAIL]" * 20_000 for verb in verbs]
    assert (
        sanitise_texts(
            spark, [f"{verb} {address_list}" for verb in verbs] + non_pii_texts
        )
        == expected + non_pii_texts
    )


def test_duplicate_texts_do_not_increase_support(spark):
    texts = ["rare word a@example.org"] * 9 + ["other"] * 30
    assert sanitise_texts(spark, texts) == ["rare word [EMAIL]"] * 9 + ["other"] * 30


@pytest.mark.parametrize(
    ("size", "once", "twice"),
    [(30, "Yarrow", "Zedton"), (300, "Yarrow", "zed*"), (3000, "yar*", "zed*")],
)
def test_uses_smoothed_estimate_for_rare_entities(spark, size, once, twice):
    texts = ["Yarrow a@example.org", "Zedton b@example.org", "Zedton so b@example.org"]
    non_pii_texts = ["so yard zed"] * size
    expected = [f"{once} [EMAIL]", f"{twice} [EMAIL]", f"{twice} so [EMAIL]"]
    assert sanitise_texts(spark, texts + non_pii_texts) == expected + non_pii_texts


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 800_000)
    cases = [
        *[
            (1, None, None),
            (2, "", ""),
            (3, "nothing 12", "nothing 12"),
            (None, "😀İ 10.0.0.1", "😀İ [IP]"),
        ],
        *[(4, f"{CARD_NUMBER}@example.org.", "[CARD].")] * 2,
        (4, f"call +1 (555) 010-0199 {CARD_NUMBER}", "call [NUMBER] [NUMBER]"),
        (5, f"{long_text} +44 20 7946 0000", f"{long_text} [PHONE]"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    result_df = sanitise(docs_df)
    assert result_df.columns == docs_df.columns
    assert_same_rows(result_df.select("doc_id", "text", "sanitised"), cases)
    assert collect_records(result_df.filter("doc_id IS NULL"))[0]["spans"] == [
        {"start": 3, "end": 11, "kind": "ip"}
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_report_has_expected_identifier_counts_and_digests(
    spark, sample_data
):
    expected = []
    for row in read_stored_rows(sample_data, "documents"):
        spans = find_reference_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                *(sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES),
                digest,
            )
        )
    report_df = jobs.report_personal_data(spark, sample_data)
    assert_same_rows(
        report_df.select(
            "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        ),
        expected,
    )
