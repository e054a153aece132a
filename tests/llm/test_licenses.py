from __future__ import annotations

import re
from random import Random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    keeps_clashing_columns,
    prose,
    with_clashing_columns,
)
from tillwatch.llm.licenses import LicenseNotice, scan_licenses
from tillwatch.llm.plans import license_report

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def reference_license_stats(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    ngrams = (
        (i, " ".join(words[i:end]))
        for i in range(len(words))
        for end in (i + 2, i + 4)
        if end <= len(words)
    )
    matches = [(start, PHRASES[ngram]) for start, ngram in ngrams if ngram in PHRASES]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_report_matches_reference_for_exact_notices(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by CC\nBY-SA acc by cc byé",
        "MIT License mit licence permit license MİT LICENSE",
        f"{prose(1, 3000)} GNU General Public License, Apache license",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(license_report(spark, str(tmp_path)))
    assert [tuple(row[1:6]) for row in rows] == [
        reference_license_stats(text) for text in texts
    ]
    assert {row.labels: row.score for row in rows} == {
        "": 0,
        "cc-by,cc-by-sa": 1,
        "mit": 1,
        "apache,gpl": 1,
    }


def test_reports_misspelled_notice_with_span(spark):
    text = "Ünder the GNU Genral\n * Public Licence, v3"
    (match,) = scan_licenses(documents(spark, [text])).first().notices
    assert (match.label, match.edits, match.word) == ("gpl", 2, 2)
    assert text[match.begin : match.end] == "GNU Genral\n * Public Licence"


def test_seed_based_search_matches_brute_force(spark):
    notice = LicenseNotice("gpl", "gnu general public license", 3)
    rng = Random(0)
    texts = []
    # Synthetic notices, deliberately corrupted with random edits.
    for seed in range(200):
        chars = list(notice.phrase)
        for _ in range(rng.randint(1, 5)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", " ", "e", "x", "é"])
        texts.append(
            f"{prose(seed, seed % 3)} {''.join(chars)} {prose(-seed, seed % 2)}"
        )
    for text, row in zip(
        texts,
        collect_sorted_by_id(scan_licenses(documents(spark, texts), [notice])),
        strict=True,
    ):
        words = text.split()
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(ngram, notice.phrase) for ngram in ngrams)
        assert [match.edits for match in row.notices] == (
            [min_distance] if min_distance <= 3 else []
        ), text


def test_handles_edge_case_inputs(spark):
    rows = scan_licenses(
        with_clashing_columns(documents(spark, ["cc by"] * 3, [1, 1, None]))
    ).collect()
    assert [len(row.notices) for row in rows] == [1, 1, 1] and keeps_clashing_columns(
        rows
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_unnormalized_notice_phrase():
    with pytest.raises(ValueError):
        LicenseNotice("mit", "MIT License")
