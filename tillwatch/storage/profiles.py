"""Per-card spending statistics and most frequent country, updated incrementally from full days of transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
)

from tillwatch.functions.columns import all_non_empty
from tillwatch.functions.geo import DEFAULT_COUNTRY
from tillwatch.functions.times import utc_date
from tillwatch.operators.summaries import deduplicate_transactions
from tillwatch.schemas import to_ddl
from tillwatch.storage.table import BatchId, Table

# `scatter` is the sum of squared deviations from the mean (M2), which can be merged without losing precision.
_SPENDING_STATS_FIELDS = {
    "purchases": "bigint",
    "mean": "double",
    "scatter": "double",
    "least": "double",
    "greatest": "double",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "days_by_country": "map<string, bigint>",
}


class CardProfiles:
    """A table of running aggregates with one row per card, so loads never rescan earlier transactions.

    Each load upserts the rows and records its days in one atomic commit. Loads are therefore safe to interrupt or
    retry, and days can be loaded in any order. Only the first load of a given day takes effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark,
            path,
            [],
            to_ddl(
                {
                    "card_number": "string",
                    "stated": "string",
                    "spending": _SPENDING_STATS_FIELDS,
                }
            ),
        )

    def load_days(self, transactions: DataFrame) -> None:
        """Update the profiles from complete UTC arrival days of transactions, excluding duplicates and refunds."""
        dated_df = transactions.withColumn(
            "day", utc_date("received_at").cast("string")
        )
        batches = [
            BatchId(row.day, 0)
            for row in dated_df.select("day").dropna().distinct().collect()
        ]
        if not (batches := [batch for batch in batches if not self.table.holds(batch)]):
            return
        new_df = dated_df.filter(
            col("day").isin([batch.stream for batch in batches])
            & all_non_empty("card_number")
        )
        purchases = deduplicate_transactions(
            new_df.filter("amount > 0"),
            "card_number",
            "amount",
            "country",
            "received_at",
            "day",
        )
        joined_df = _aggregate_spending(purchases).join(
            self.table.read(), "card_number", "left"
        )
        spending = when(isnull("spending"), col("added")).otherwise(
            _merge_spending_stats(col("spending"), col("added"))
        )
        self.table.merge(
            joined_df.withColumn("spending", spending), ["card_number"], batches
        )

    def load_homes(self, profiles: DataFrame) -> None:
        """Upsert the issuer-provided `home_country`. `profiles` must have one row per card."""
        issuer_df = profiles.select("card_number", col("home_country").alias("stated"))
        self.table.merge(
            issuer_df.join(self.table.read().drop("stated"), "card_number", "left"),
            ["card_number"],
        )

    def read(self) -> DataFrame:
        """Return the profiles. `home_source` marks the home country as issuer-provided, inferred or the default."""
        spending = col("spending")
        ranked_countries = transform(
            map_entries(spending.days_by_country),
            lambda entry: entry.withField("rank", -entry.value),
        )
        usual_country = array_min(
            transform(
                ranked_countries,
                lambda entry: struct(entry.rank, entry.key.alias("country")),
            )
        ).country
        m2 = when(spending.least == spending.greatest, 0.0).otherwise(spending.scatter)
        home_source = (
            when(isnotnull("stated"), "PROFILE")
            .when(usual_country.isNotNull(), "INFERRED")
            .otherwise("DEFAULT")
        )
        return self.table.read().select(
            "card_number",
            coalesce(spending.purchases, lit(0)).alias("purchases"),
            spending.mean.alias("mean_amount"),
            sqrt(m2 / spending.purchases).alias("stddev_amount"),
            "spending.first_seen",
            "spending.last_seen",
            usual_country.alias("usual_country"),
            coalesce("stated", usual_country, lit(DEFAULT_COUNTRY)).alias(
                "home_country"
            ),
            home_source.alias("home_source"),
        )


def _aggregate_spending(purchases: DataFrame) -> DataFrame:
    """Aggregate each card's spending statistics into the struct column `added`."""
    country_days_df = (
        purchases.filter(all_non_empty("country"))
        .select("card_number", "country", "day")
        .distinct()
    )
    day_counts_df = country_days_df.groupBy("card_number", "country").count()
    countries_df = day_counts_df.groupBy("card_number").agg(
        collect_list(struct("country", "count")).alias("countries")
    )
    stats_df = purchases.groupBy("card_number").agg(
        count("*").alias("purchases"),
        avg("amount").alias("mean"),
        (var_pop("amount") * count("*")).alias("scatter"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    days_by_country = coalesce(
        map_from_entries("countries"),
        create_map().cast(_SPENDING_STATS_FIELDS["days_by_country"]),
    )
    joined_df = stats_df.join(countries_df, "card_number", "left").withColumn(
        "days_by_country", days_by_country
    )
    return joined_df.select(
        "card_number", struct(*_SPENDING_STATS_FIELDS).alias("added")
    )


def _merge_spending_stats(old: Column, new: Column) -> Column:
    """Merge two spending statistics structs using the parallel variance algorithm (Chan, Golub and LeVeque 1979)."""
    total_count = old.purchases + new.purchases
    delta = new.mean - old.mean
    merged = (
        total_count,
        old.mean + delta * (new.purchases / total_count),
        old.scatter
        + new.scatter
        + delta * delta * old.purchases * (new.purchases / total_count),
        least(old.least, new.least),
        greatest(old.greatest, new.greatest),
        least(old.first_seen, new.first_seen),
        greatest(old.last_seen, new.last_seen),
        map_zip_with(
            old.days_by_country,
            new.days_by_country,
            lambda _, a, b: coalesce(a + b, a, b),
        ),
    )
    return struct(
        *(
            value.alias(name)
            for name, value in zip(_SPENDING_STATS_FIELDS, merged, strict=True)
        )
    )
