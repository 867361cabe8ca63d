import itertools
import textwrap

import pytest
import regex

from callblotter.llm import jobs, license_scan
from callblotter.llm.license_scan import scan_licenses
from callblotter.llm.license_templates import LICENSE_TEXTS, get_template_texts
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.samples import make_df, read_stored_rows


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def bigrams(text):
    return set(itertools.pairwise(tokenize(text)))


def windows_and_runs(text, template_length, percent):
    ordered_bigrams = list(itertools.pairwise(tokenize(text)))
    boundaries = {
        0,
        *itertools.accumulate(
            len(tokenize(segment)) for segment in regex.split(r"\n|[.!?]\s", text)
        ),
    }
    for start in range(len(ordered_bigrams) - template_length + 1):
        yield set(ordered_bigrams[start : start + template_length])
    for start, end in itertools.combinations(sorted(boundaries), 2):
        if (end - 1 - start) * percent <= template_length * (200 - percent):
            yield set(ordered_bigrams[start : end - 1])


def brute_force_template_matches(rows, percent=80):
    templates = [
        (name, bigrams(text), len(tokenize(text)) - 1)
        for name, text in get_template_texts()
    ]
    for doc_id, text in rows:
        segments = (
            regex.split(delimiter, text)
            for delimiter in (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s")
        )
        doc_bigrams, segment_bigrams = bigrams(text), list(
            map(bigrams, {text}.union(*segments))
        )
        scores = sorted(
            (-dice, name)
            for name, template, length in templates
            if 2
            * len(doc_bigrams & template)
            / (len(doc_bigrams & template) + len(template))
            >= percent / 100
            for passage in itertools.chain(
                segment_bigrams, windows_and_runs(text, length, percent)
            )
            if (dice := 2 * len(passage & template) / (len(passage) + len(template)))
            >= percent / 100
        )
        best_match = (scores[0][1], -scores[0][0]) if scores else (None, None)
        yield doc_id, *best_match, sorted({name for _, name in scores})


@pytest.mark.parametrize("percent", [80, 55])
def test_pruning_preserves_all_matches(spark, only_built_ins, percent):
    rows = [
        (
            doc_id,
            delimiter.join(
                [
                    generate_text(doc_id, 30),
                    apply_random_edits(text, doc_id, doc_id % 5 * len(text) // 90),
                    generate_text(0, 4),
                ]
            ),
        )
        for doc_id, ((_, text), delimiter) in enumerate(
            itertools.product(get_template_texts(), ["\n", ". ", " "])
        )
    ]
    with only_built_ins():
        result_df = scan_licenses(make_documents_df(spark, rows), percent=percent)
        assert_same_rows(result_df, list(brute_force_template_matches(rows, percent)))


def format_license_paragraphs(name):
    return regex.sub(r"(?<=[.:])\n\s*", "\n\n", LICENSE_TEXTS[name])


def test_detects_multi_paragraph_license_in_long_document(spark):
    cases = [
        (name, text)
        for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
        for text in (
            f"{generate_text(1, 300)}\n\n{format_license_paragraphs(name)}\n\n{generate_text(2, 300)}",
            f"{textwrap.indent(format_license_paragraphs(name), '# ', bool)}\n{generate_text(3, 1000)}",
            f"{generate_text(4, 300)} {format_license_paragraphs(name)} {generate_text(5, 50_000)}",
            f"{generate_text(6, 300)} {format_license_paragraphs(name)}",
        )
    ]
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(text for _, text in cases))
    )
    expected = [(doc_id, name, 1.0) for doc_id, (name, _) in enumerate(cases)]
    assert_same_rows(result_df.select("doc_id", "license", "dice"), expected)


def test_detects_license_with_added_or_removed_paragraph_in_long_document(spark):
    mit = format_license_paragraphs("MIT").split("\n\n")
    bsd = format_license_paragraphs("BSD-2-Clause").split("\n\n")
    variants = [
        [mit[0], generate_text(3, 55), *mit[1:]],
        [bsd[0], *bsd[2:]],
        [*mit, generate_text(4, 20), *mit],
    ]
    rows = list(
        enumerate(
            "\n\n".join([generate_text(1, 300), *variant, generate_text(2, 300)])
            for variant in variants
        )
    )
    expected = list(brute_force_template_matches(rows))
    assert [row[1] for row in expected] == ["MIT", "BSD-2-Clause", "MIT"]
    assert_same_rows(scan_licenses(make_documents_df(spark, rows)), expected)


def test_matches_are_unchanged_when_templates_exceed_broadcast_limit(
    spark, monkeypatch, no_broadcasts
):
    recorded_calls = []
    original_candidates = license_scan._candidates
    monkeypatch.setattr(
        license_scan,
        "_candidates",
        lambda *args: recorded_calls.append(args) or original_candidates(*args),
    )
    monkeypatch.setattr(license_scan, "BROADCAST_LIMIT_BYTES", 40_000)
    rows = [
        (doc_id, apply_random_edits(text, doc_id, doc_id % 3))
        for doc_id, (_, text) in enumerate(get_template_texts())
    ]
    assert_same_rows(
        scan_licenses(make_documents_df(spark, rows)),
        list(brute_force_template_matches(rows)),
    )
    assert len(recorded_calls) > 2


def test_sample_corpus_report_matches_brute_force_scan(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_data, "documents")
    ]
    expected = list(brute_force_template_matches(rows))
    assert {"MIT", "Apache-2.0", "GPL-3.0", "CC-BY-NC-4.0"} <= {
        row[1] for row in expected
    }
    assert_same_rows(jobs.report_licenses(spark, sample_data), expected)


def test_handles_edge_case_rows_license_files_and_comment_headers(spark):
    header = textwrap.indent(textwrap.fill(LICENSE_TEXTS["GPL-3.0"], 50), "# ")
    cases = [
        *[
            (1, None, None),
            (2, "", None),
            (3, "MIT", None),
            (3, "RELEASED under the *MIT* license", "MIT"),
        ],
        *[(None, f"# Tool\n#\n{header}\n#\n{generate_text(1, 300)}", "GPL-3.0")] * 2,
        (
            4,
            f"Copyright (c) 2020 Someone\n\n{LICENSE_TEXTS['BSD-3-Clause']}",
            "BSD-3-Clause",
        ),
        (
            5,
            f"{generate_text(2, 200_000)}. All rights reserved.",
            "LicenseRef-All-Rights-Reserved",
        ),
    ]
    result_df = scan_licenses(
        with_clashing_columns(make_documents_df(spark, [case[:2] for case in cases]))
    )
    assert_same_rows(
        result_df.select("doc_id", "license"), [case[::2] for case in cases]
    )


def test_uses_custom_templates_and_breaks_ties_by_name(spark):
    templates = [
        ("B", "do as you like"),
        ("A", "Do as you like!"),
        ("C", None),
        ("D", "do"),
        (None, "do as you like"),
    ]
    docs_df = make_documents_df(spark, [(1, "do as you like")])
    result_df = scan_licenses(
        docs_df, make_df(spark, templates, "license string, text string")
    )
    assert collect_rows(result_df) == [(1, "A", 1.0, ["A", "B"])]


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
    unmatched_df = scan_licenses(
        make_documents_df(spark, [(1, LICENSE_TEXTS["MIT"])]),
        make_df(spark, [], "license string, text string"),
    )
    assert collect_rows(unmatched_df) == [(1, None, None, [])]
