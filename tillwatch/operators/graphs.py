"""Fraud ring detection and risk propagation on the card-merchant graph.

No step collects adjacency lists. Every operation is a join on edges or an aggregation with a map-side combine, so
the cost of a high-degree node, such as a merchant used by a third of all cards, stays linear in its edge count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwatch.functions.columns import all_non_empty
from tillwatch.functions.risk import fraud_label
from tillwatch.operators.enrichment import with_blocked
from tillwatch.operators.joins import lookup
from tillwatch.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges `(a, b)` with a representative node of its `component`, ignoring self-loops.

    Uses randomised contraction: each iteration ranks the nodes by a newly seeded hash and merges every node into
    the lowest-ranked one in its neighbourhood. This removes a constant fraction of the nodes regardless of topology,
    so even a long chain converges in a logarithmic number of ever smaller iterations. The first iteration ranks by
    node id, which immediately collapses stars centred on their minimum node, the form in which callers link a group.
    """
    mappings = []
    edges = materialize(_normalize_edges(edges), "edges")
    while not mappings or not edges.isEmpty():
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                lookup(edges, mapping.toDF(endpoint, "merged"), [endpoint], "inner")
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = materialize(_normalize_edges(edges), "edges")
    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, components.toDF("component", "final"), ["component"])
        components = materialize(
            resolved.select("node", coalesce("final", "component").alias("component")),
            "merges",
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        rank = xxhash64(lit(seed), endpoint) if seed else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("to"),
    )
    return candidates.groupBy("node").agg(F.min("to")["node"].alias("component"))


def find_fraud_rings(transactions: DataFrame, min_transactions: int = 2) -> DataFrame:
    """Find connected components of cards and merchants linked by at least `min_transactions` suspicious transactions.

    The threshold applies per card-merchant pair. A ring's id is its smallest merchant id.
    """
    suspicious = transactions.filter(
        (fraud_label() == 1) & all_non_empty("card_number", "merchant_id")
    )
    pair_counts = suspicious.groupBy("card_number", "merchant_id").agg(
        count_distinct("transaction_id").alias("shared")
    )
    edges = materialize(
        pair_counts.filter(col("shared") >= min_transactions).drop("shared"), "links"
    )

    # A card only connects its merchants, so compute the components on the much smaller merchant graph.
    min_merchants = edges.groupBy("card_number").agg(F.min("merchant_id").alias("node"))
    merchant_edges = lookup(edges, min_merchants, ["card_number"], "inner").selectExpr(
        "merchant_id AS a", "node AS b"
    )
    cards = min_merchants.selectExpr("'card' AS kind", "card_number AS member", "node")
    merchants = edges.selectExpr(
        "'merchant' AS kind", "merchant_id AS member", "merchant_id AS node"
    ).distinct()
    labelled = lookup(
        cards.unionByName(merchants), connected_components(merchant_edges), ["node"]
    )
    members = materialize(
        labelled.withColumn("component", coalesce("component", "node")), "members"
    )

    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        count_if(col("kind") == "card").alias("ring_cards"),
        count_if(col("kind") == "merchant").alias("ring_merchants"),
    )
    return lookup(members, rings, ["component"], "inner").select(
        "kind", "member", *rings.columns[1:]
    )


def propagate_risk(
    transactions: DataFrame,
    blocklist: DataFrame,
    steps: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score every card and merchant by its exposure to blocked cards.

    The base score is 1 for blocked cards and 0 for all other nodes. Starting from it, each step updates all nodes
    synchronously to `(1 - damping) * base + damping * mean(neighbour scores)`. `steps` must be even and at least 2.

    The graph is bipartite, so card scores depend only on merchant scores and vice versa. One pass over the edges
    can therefore propagate two consecutive steps, `now` and `next`, which halves the number of passes.
    """
    if steps < 2 or steps % 2:
        raise ValueError("steps must be even and at least 2")
    pairs = (
        transactions.filter(all_non_empty("card_number", "merchant_id"))
        .select("card_number", "merchant_id")
        .distinct()
    )
    edges = materialize(with_blocked(pairs, blocklist), "edges")
    base_score = col("blocked").cast("double")
    degree = count("*").alias("neighbours")

    def propagate_scores(
        scores: DataFrame, source_key: str, *target_keys: str
    ) -> DataFrame:
        scored_edges = lookup(
            edges, scores.select(source_key, "now", "next"), [source_key], "inner"
        )
        damped_means = ((avg(step) * damping).alias(step) for step in ("now", "next"))
        return scored_edges.groupBy(*target_keys).agg(degree, *damped_means)

    merchants = edges.groupBy("merchant_id").agg(
        lit(0.0).alias("now"), (avg(base_score) * damping).alias("next")
    )
    score_updates = {
        step: base_score * (1 - damping) + col(step) for step in ("now", "next")
    }
    for _ in range(steps // 2):
        cards = materialize(
            propagate_scores(
                merchants, "merchant_id", "card_number", "blocked"
            ).withColumns(score_updates),
            "cards",
        )
        merchants = materialize(
            propagate_scores(cards, "card_number", "merchant_id"), "merchants"
        )
    return cards.selectExpr(
        "'card' AS kind",
        "card_number AS member",
        "neighbours",
        "blocked AS listed",
        "next AS score",
    ).union(
        merchants.selectExpr("'merchant'", "merchant_id", "neighbours", "false", "now")
    )
