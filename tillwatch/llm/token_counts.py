"""Compute exact token counts without shuffling text or returning token IDs to Spark."""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from tillwatch.llm.frames import map_text_batches, sanitize_text
from tillwatch.llm.vocabulary import load_vocabulary, read_tokenizer


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = 2**24
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full `text`, using a `tokenizers` (.json) or SentencePiece (.model) file.

    No BOS or EOS tokens are added, and special tokens in a text follow the tokenizer library's handling. Arrow
    batches are resized to about `batch_bytes` and texts are split at safe boundaries, so tokenizer calls stay small
    and uniform regardless of text length. Larger batches are faster because they contain more repeated words.
    """
    token_count = map_text_batches(
        partial(_count, read_tokenizer(tokenizer_path)),
        sanitize_text(),
        "long",
        batch_bytes,
    )
    return docs.withColumns(
        {
            "n_bytes": coalesce(octet_length("text"), lit(0)).cast("long"),
            "n_tokens": token_count,
        }
    )


def _count(tokenizer: bytes, texts: pa.Array) -> pa.Array:
    return pa.array(load_vocabulary(tokenizer).count(texts))
