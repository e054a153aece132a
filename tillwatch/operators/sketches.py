"""Bounded-size sketches for approximate distinct card counts, percentiles, heavy hitters and set membership."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillwatch.functions.cards import mask_6_4
from tillwatch.functions.columns import all_not_null
from tillwatch.functions.times import utc_date
from tillwatch.operators.enrichment import UNKNOWN, with_blocked
from tillwatch.operators.joins import lookup, with_merge_bucket
from tillwatch.storage.files import HadoopFileSystem

# 2^14 registers give a relative error of about 0.8% on distinct counts.
SKETCH_REGISTER_BITS = 14
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def daily_card_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the exact `transactions` count and a HyperLogLog `sketch` of cards per country and UTC arrival date."""
    valid = transactions.filter(all_not_null("card_number", "country"))
    # The sketch ignores empty strings, so hash the card number first to have them counted.
    sketch = hll_sketch_agg(xxhash64("card_number"), SKETCH_REGISTER_BITS)
    return valid.groupBy(
        "country", utc_date("received_at").cast("string").alias("day")
    ).agg(count("*").alias("transactions"), sketch.alias("sketch"))


def unique_cards(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cards per country and day, per country, per day and overall, using only the sketches."""
    totals = sketches.cube("country", "day").agg(
        F.sum("transactions").alias("transactions"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_cards"),
    )
    level = (
        when(all_not_null("country", "day"), "country_day")
        .when(all_not_null("country"), "country")
        .when(all_not_null("day"), "day")
        .otherwise("all")
    )
    return totals.select(level.alias("level"), "*").fillna("*", ["country", "day"])


def amount_percentiles(
    transactions: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Compute approximate `PERCENTILES` and the exact maximum of amounts per merchant category and country.

    KLL sketches are merged in two stages, so that no task receives a group's sketch from every scan task.
    """
    keys = ["merchant_category", "country"]
    bucketed = with_merge_bucket(
        transactions.filter(all_not_null("amount")).fillna(UNKNOWN, keys)
    )
    partial_sketches = bucketed.groupBy(*keys, "_lane").agg(
        count("*").alias("transactions"),
        kll_sketch_agg_double("amount", math.ceil(3 / rank_error)).alias("sketch"),
        F.max("amount").alias("max_amount"),
    )
    estimates = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch"), lit(list(PERCENTILES.values()))
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("transactions").alias("transactions"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        F.max("max_amount").alias("max_amount"),
    )


def heavy_hitters(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find cards and merchants that account for at least `min_share` of a table or stream, with estimated counts.

    Keeps one fixed-size frequent-items sketch per kind. Its error is under a tenth of `min_share`, so a threshold of
    `0.75 * min_share` includes every item above `min_share` and none below half of it.
    """
    entities = transactions.selectExpr("card_number AS card", "merchant_id AS merchant")
    values = entities.unpivot([], entities.columns, "kind", "value")
    top_k = expr(
        f"approx_top_k(value, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)})"
    )
    per_kind = (
        values.filter(all_not_null("value"))
        .groupBy("kind")
        .agg(top_k.alias("top"), count("*").alias("total"))
    )
    counts = per_kind.select(
        "kind", "total", inline("top").alias("value", "approx_count")
    )
    subject = when(col("kind") == "card", mask_6_4("value")).otherwise(col("value"))
    frequent_items = counts.filter(
        col("approx_count") >= col("total") * (0.75 * min_share)
    )
    return frequent_items.select(
        "kind", subject.alias("subject"), "approx_count", "total"
    )


@dataclass(frozen=True)
class CardBloomFilter:
    """A Bloom filter of blocklisted cards with a false positive rate of about 0.5%.

    All of a card's bits fall in one 64-bit word. The filter is a table of those words, so it is built with an
    aggregation, queried with a join, and never has to fit on a single machine.
    """

    words: DataFrame
    word_count: int

    CARDS_PER_WORD = 4
    BITS_PER_CARD = 7
    SPARE_WORDS = 32

    @classmethod
    def build(cls, blocklist: DataFrame) -> CardBloomFilter:
        word_count = (
            blocklist.select("card_number").distinct().count() // cls.CARDS_PER_WORD
            + cls.SPARE_WORDS
        )
        words = blocklist.groupBy(cls._word(word_count).alias("word")).agg(
            bit_or(cls._bits()).alias("bits")
        )
        return cls(words, word_count)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CardBloomFilter:
        words = spark.read.schema("word bigint, bits bigint").parquet(f"{path}/words")
        return cls(
            words,
            HadoopFileSystem(spark, path).read_json(f"{path}/filter.json")[
                "word_count"
            ],
        )

    def save(self, path: str) -> None:
        self.words.write.parquet(f"{path}/words")
        metadata = {"word_count": self.word_count, "size_bytes": self.size_bytes}
        HadoopFileSystem(self.words.sparkSession, path).write_json(
            f"{path}/filter.json", metadata
        )

    @property
    def size_bytes(self) -> int:
        """Upper bound on the filter's size: eight bytes per word plus eight for its index."""
        return 16 * self.word_count

    def with_maybe_listed(self, cards: DataFrame) -> DataFrame:
        """Add `maybe_listed`, which can have false positives but no false negatives."""
        joined = lookup(
            cards.withColumn("word", self._word(self.word_count)), self.words, ["word"]
        )
        missing_bits = self._bits().bitwiseAND(bitwise_not(coalesce("bits", lit(0))))
        return joined.select(*cards.columns, (missing_bits == 0).alias("maybe_listed"))

    def with_listed(self, cards: DataFrame, blocklist: DataFrame) -> DataFrame:
        """Add `maybe_listed` and the exact `listed` flag. Only possible matches are looked up in the full blocklist."""
        flagged = self.with_maybe_listed(cards)
        checked = with_blocked(
            flagged.filter("maybe_listed"), blocklist
        ).withColumnRenamed("blocked", "listed")
        return checked.unionByName(
            flagged.filter("NOT maybe_listed").withColumn("listed", lit(False))
        )

    @staticmethod
    def _word(word_count: int) -> Column:
        return pmod(xxhash64("card_number"), lit(word_count))

    @classmethod
    def _bits(cls) -> Column:
        bit_positions = (
            f"pmod(xxhash64(card_number, {hash_index}), 64)"
            for hash_index in range(cls.BITS_PER_CARD)
        )
        return expr(
            " | ".join(f"shiftleft(1L, int({position}))" for position in bit_positions)
        )
