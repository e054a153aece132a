from __future__ import annotations

import hashlib
import os
from collections import Counter
from itertools import pairwise
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    keeps_clashing_columns,
    prose,
    with_clashing_columns,
)
from tillwatch.llm import repeats
from tillwatch.llm.plans import repeat_report
from tillwatch.llm.repeats import find_passages, find_repeats, remove_repeats
from tillwatch.llm.suffix_sort import SortedStrings


def brute_force_repeats(
    texts: list[str | None], min_length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        for data in encoded
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans_by_doc = []
    for doc_windows in windows:
        spans = []
        for start in (
            start
            for start, window in enumerate(doc_windows)
            if window_counts[window] > 1
        ):
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start,
                    start + min_length,
                )
            )
        spans_by_doc.append(spans)
    return spans_by_doc


def assert_matches_brute_force(spark, texts, min_length, bucket_rows):
    rows = collect_sorted_by_id(
        find_repeats(documents(spark, texts), min_length, bucket_rows)
    )
    assert [row.repeats for row in rows] == brute_force_repeats(texts, min_length)


def test_multikey_quicksort_sorts_strings_and_computes_common_prefix_lengths():
    rng = Random(0)
    strings = [
        b"a" * rng.choice([0, 6, 7, 16]) + bytes(rng.choices(b"\0a\xff", k=k % 5))
        for k in range(500)
    ]
    lengths = np.array([*map(len, strings)])
    result = SortedStrings(b"".join(strings), np.cumsum(lengths) - lengths, lengths)
    assert [strings[i] for i in result.order] == sorted(strings)
    assert result.shared.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in pairwise(sorted(strings))),
        0,
    ]


@pytest.mark.parametrize(("letters", "length"), [("ab", 14), ("aaaaab", 32)])
def test_finds_dense_random_repeats_across_bucket_boundaries(spark, letters, length):
    rng = Random(length)
    texts = [
        "".join(rng.choices(letters, k=rng.randint(0, 4 * length))) for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, length, 60)


def test_finds_frequent_passage_spanning_multiple_buckets(spark):
    rng, passage = Random(0), prose(0)[:35]

    def padding() -> str:
        return "".join(rng.choices("wxyz", k=rng.randint(0, 9)))

    assert_matches_brute_force(
        spark,
        [padding() + passage + padding() for _ in range(400)] + [prose(1, 12)] * 200,
        40,
        80,
    )


def test_repeat_report_matches_brute_force_at_production_min_length(spark, tmp_path):
    at_threshold = prose(1)[:400]
    below_threshold = prose(2)[:399]
    shared_text = prose(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{delimiter}{part}{delimiter}"
            for part in (at_threshold, below_threshold)
            for delimiter in "12"
        ),
        f"é{shared_text}é",
        f"©{shared_text}è",
        prose(4)[:200],
        prose(4)[200:400],
        prose(4),
        f"{prose(5, 12_000)}+{prose(6)}-{prose(7, 9000)}*{prose(6)}/"
        + "the " * 150
        + "of " * 133,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    candidate_spans = brute_force_repeats(texts, 99)
    for doc_id, (text, spans) in enumerate(
        zip(texts, brute_force_repeats(texts, 400), strict=True)
    ):
        data = (text or "").encode()
        deduped = b"".join(
            data[left[1] : right[0]]
            for left, right in pairwise([(0, 0), *spans, (len(data), 0)])
        )
        passages = [data[start:end] for start, end in candidate_spans[doc_id]]
        passage_bytes = sum(
            len(passage)
            for passage in passages
            if len(passage) >= 400 or len(passage.split()) >= 50
        )
        removal_stats = (
            len(data),
            len(data) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        expected.append((doc_id, *removal_stats, passage_bytes > 0, passage_bytes))
    assert collect_sorted_by_id(repeat_report(spark, str(tmp_path))) == expected


def test_repeat_report_flags_fifty_word_passage_below_removal_threshold(
    spark, tmp_path
):
    passage, phrase = prose(10, 50), prose(11, 49)
    texts = [
        f"{prose(i)}{i}{part}{i}{prose(i + 4)}"
        for i, part in enumerate([passage, passage, phrase, phrase])
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(repeat_report(spark, str(tmp_path)))
    actual = [
        (row.n_removed, row.has_repeated_passage, row.n_passage_bytes) for row in rows
    ]
    assert actual == [(0, True, len(passage))] * 2 + [(0, False, 0)] * 2


def test_only_texts_with_repeats_are_rescanned_or_joined_and_anchors_omit_key(
    spark, monkeypatch
):
    spies = {
        name: Mock(wraps=getattr(repeats, name))
        for name in ("_runs", "_with_runs", "lookup")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(repeats, name, spy)
    find_passages(
        documents(
            spark, [prose(1), prose(1), prose(2, 30), prose(2, 30), prose(3), None]
        )
    )
    input_dfs = {name: spy.call_args.args[0] for name, spy in spies.items()}
    assert [row.doc_id for row in collect_sorted_by_id(input_dfs["_runs"])] == [0, 1]
    assert [row.doc_id for row in collect_sorted_by_id(input_dfs["_with_runs"])] == [
        0,
        1,
        2,
        3,
    ]
    assert {dtype for _, dtype in input_dfs["lookup"].dtypes} == {"bigint"}


def test_find_passages_handles_duplicate_rows_and_null_or_duplicate_ids(spark):
    texts = [
        *[prose(1) + " no" * 300] * 3,
        prose(2),
        prose(3),
        f"{prose(3)}!",
        None,
        None,
        "",
        "short",
        "short",
    ]
    ids = [0, 0, 0, 0, None, None, None, 1, 2, 3, 3]
    rows = find_passages(with_clashing_columns(documents(spark, texts, ids))).collect()
    expected = zip(
        ids,
        texts,
        *(map(tuple, brute_force_repeats(texts, length)) for length in (400, 99)),
        strict=True,
    )
    assert Counter(
        (*row[:2], tuple(row.repeats), tuple(row.passages)) for row in rows
    ) == Counter(expected)
    assert keeps_clashing_columns(rows)


def test_remove_repeats_respects_utf8_boundaries_and_handles_edge_case_rows(spark):
    texts = [
        f"é{prose(1)}é",
        f"©{prose(1)}è",
        prose(2),
        prose(2),
        prose(3),
        None,
        prose(4),
    ]
    rows = remove_repeats(
        with_clashing_columns(documents(spark, texts, [0, 1, 2, 2, 2, 3, None]))
    ).collect()
    expected = [
        (0, "éé"),
        (1, "©è"),
        (2, ""),
        (2, ""),
        (2, prose(3)),
        (3, None),
        (None, prose(4)),
    ]
    assert Counter(row[:2] for row in rows) == Counter(
        expected
    ) and keeps_clashing_columns(rows)


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
    assert find_passages(documents(spark, [])).collect() == []
