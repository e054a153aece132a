from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, normalizers

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    keeps_clashing_columns,
    prose,
    with_clashing_columns,
)
from tillwatch.llm.plans import token_report
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.vocabulary import (
    load_vocabulary,
    read_tokenizer,
    resolve_tokenizer_path,
)

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\xad\u180e\u2003\u2028\u3000\u0301\u2581",
    *"  aesİΣßé'1²;!-”。の日🙂",
]
TEXT_FRAGMENTS += ["'ll", "<|endoftext|>", "</s>", "the"]


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    texts, path = [text or "" for text in texts], resolve_tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_split_encoding_matches_full_text_encoding(name):
    rng = Random(0)
    latin = [*map(chr, range(0x21, 0x250)), *" " * 100]
    texts = [
        "".join(rng.choices(alphabet, k=i % 40))
        for alphabet in (TEXT_FRAGMENTS, latin)
        for i in range(3000)
    ]
    vocab = load_vocabulary(read_tokenizer(resolve_tokenizer_path(name)))
    expected = reference_token_ids(name, texts)
    ids, counts = vocab.encode(pa.array(texts))
    assert vocab.splits_safely
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected
    assert vocab.count(pa.array(texts)).tolist() == [*map(len, expected)]


def test_texts_are_not_split_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Replace(" ", "")
    vocab = load_vocabulary(tokenizer.to_str().encode())
    assert not vocab.splits_safely
    assert vocab.count(pa.array(["t h e"])).tolist() == [1]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_count_tokens_handles_edge_case_and_long_texts_in_small_batches(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000)]
    rows = collect_sorted_by_id(
        count_tokens(
            documents(spark, texts), resolve_tokenizer_path(name), batch_bytes=1000
        )
    )
    assert [row.n_tokens for row in rows] == [
        *map(len, reference_token_ids(name, texts))
    ]
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_token_report_flags_texts_exceeding_context_window(spark, tmp_path):
    documents(spark, ["a " * 2048, "a " * 2049, None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = collect_sorted_by_id(token_report(spark, str(tmp_path)))
    assert rows == [(0, 4096, 2048, False), (1, 4098, 2049, True), (2, 0, 0, False)]


def test_handles_duplicate_ids_nulls_column_clashes_and_empty_input(spark):
    path = resolve_tokenizer_path(TOKENIZER_FILES[0])
    rows = count_tokens(
        with_clashing_columns(documents(spark, ["a b"] * 3, [1, 1, None])), path
    ).collect()
    assert [row.n_tokens for row in rows] == [2, 2, 2] and keeps_clashing_columns(rows)
    assert count_tokens(documents(spark, []), path).collect() == []
