"""Reports that run each text operator over a whole table and return per-row metrics.

Each takes a Spark session and a directory containing `documents.parquet`, `pages.parquet`, `labels.parquet` and
`benchmark.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from tillwatch.llm.contamination import find_contamination
from tillwatch.llm.language import fit_language_model, identify_languages
from tillwatch.llm.licenses import COMMON_NOTICES, scan_licenses
from tillwatch.llm.main_text import extract_main_text
from tillwatch.llm.near_duplicates import cluster_near_duplicates
from tillwatch.llm.packing import WINDOW, pack_documents
from tillwatch.llm.quality import fit_quality_rules, evaluate_quality
from tillwatch.llm.repeats import bytes_outside, find_passages, text_bytes
from tillwatch.llm.token_counts import count_tokens
from tillwatch.llm.vocabulary import resolve_tokenizer_path
from tillwatch.operators.sizing import spread

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence notices found in each document.

    The `base` metrics count only exact matches of the four common notices. `score` is the normalized edit
    similarity of the best-matching notice, or 0 if there is none.
    """

    def format_labels(notices_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{notices_col}.label")), ",")

    phrases = [notice.phrase for notice in COMMON_NOTICES]
    base_notices = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(phrases),
    )
    similarities = transform(
        "notices", lambda notice: 1 - notice["edits"] / length(notice["phrase"])
    )
    scanned = scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_notices
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        to_json("notices").alias("notices"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the fixed rules and those learned from `labels`, and which rejects it."""
    rules = fit_quality_rules(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(_read_documents(spark, data_dir), rules)
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(spread(read_table(spark, data_dir, "pages"))).select(
        "page_id", "url", "text", "n_chars"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The roughly 20% marked `held_out` are excluded from model training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, and a hash of the remaining bytes.

    The last two columns also include shorter repeats of at least 50 words.
    """
    docs = find_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).withColumn("bytes", text_bytes())
    return docs.select(
        "doc_id",
        length("bytes").cast("long").alias("n_bytes"),
        expr(
            "aggregate(repeats, 0L, (total, span) -> total + span.end - span.begin)"
        ).alias("n_removed"),
        size("repeats").cast("long").alias("n_spans"),
        sha2(bytes_outside(col("bytes"), col("repeats")), 256).alias("kept_sha256"),
        (size("passages") > 0).alias("has_repeated_passage"),
        expr(
            "aggregate(passages, 0L, (total, span) -> total + span.end - span.begin)"
        ).alias("n_passage_bytes"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains `benchmark` items, with their count, ids and maximum similarity."""
    scanned = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct("leaks.item_id"))
    return scanned.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(item_ids).cast("long").alias("n_items"),
        array_join(item_ids.cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
    )


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token windows and report each piece, with a checksum in place of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it is longer than a training window."""
    token_counts = count_tokens(
        _read_documents(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > WINDOW).alias("over_limit")
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count, using Jaccard >= 0.8 on five-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))
