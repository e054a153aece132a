"""Jaccard similarity self-join on word shingles, producing near-duplicate clusters and link counts.

1. Documents with the same shingle set are deduplicated into one node, so exact duplicates add no further cost.
2. Nodes that share a signature band are candidates. Large LSH buckets are split into blocks, and each pair of
   blocks forms a *tile* of bounded size that any task can process. Bucket sizes are not capped.
3. Each tile prunes its candidate pairs using only signatures. Texts are joined only for the remaining nodes.
4. Each tile verifies those pairs and returns one row per node rather than per pair, with the node's link count and
   component root in that tile. Connected components then merge the clusters across tiles.

Large groups of near duplicates skip some of their buckets' tiles. When link counts are needed, texts close to the
group's centre provably form a clique, so only pairs involving other texts are compared. When only clusters are
needed, nodes that are already connected are not compared.
"""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    get,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from tillwatch.llm.arrays import to_list_array, records
from tillwatch.llm.frames import (
    make_arrow_udf,
    write_checkpoint,
    document_key,
    disable_broadcast,
    map_text_batches,
    filter_probable_matches,
    sanitize_text,
)
from tillwatch.llm.minhash import SKETCH_SCHEMA, JaccardSimilarity
from tillwatch.operators.graphs import connected_components
from tillwatch.operators.joins import lookup

NODES_PER_BLOCK = 2048
# Weight each text as one node per this many shingles, so that block size is also bounded in bytes.
_SHINGLES_PER_NODE = 512
_BUCKET_KEYS = ("value", "band")
_BUCKET_ENTRY_COLUMNS = (*_BUCKET_KEYS, "node", "block")
_CLIQUE_MEMBERS_SCHEMA = "array<struct<node long, copies long, centre binary>>"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and `n_links` for each input row, dropping other columns.

    `n_links` counts the other rows that meet the similarity threshold, including exact duplicates and repeated rows.
    A cluster is a connected component, and its `class_id` is its minimum `doc_id`. Texts without words have no links.
    """
    lsh_join = _LshSelfJoin(docs, similarity, block_nodes)
    links = lsh_join.all_links()
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = lsh_join.classes(_find_components(links).join(link_counts, "node"))
    return clustered.selectExpr(
        "doc_id",
        "class_id",
        "class_size",
        "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_nodes: int = NODES_PER_BLOCK,
) -> DataFrame:
    """Return each cluster's row with the minimum `doc_id`, unchanged. Rows with equal id and text are deduplicated."""
    lsh_join = _LshSelfJoin(docs, similarity, block_nodes)
    canonical_keys = (
        lsh_join.classes(lsh_join.components()).filter("is_leader").select("key")
    )
    keyed = docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduped = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    return deduped.join(
        disable_broadcast(canonical_keys.distinct()), "key", "left_semi"
    ).select("row.*")


class _LshSelfJoin:
    """LSH self-join that groups documents into nodes and buckets, then searches the buckets for similar pairs."""

    def __init__(
        self, docs: DataFrame, similarity: JaccardSimilarity, block_nodes: int
    ):
        self._similarity = similarity
        self._block_nodes = block_nodes
        self._texts = docs.select(
            document_key().alias("key"), "doc_id", sanitize_text().alias("text")
        )
        sketched = self._texts.withColumn(
            "sketch", map_text_batches(similarity.sketch, col("text"), SKETCH_SCHEMA)
        )
        self._sketches = write_checkpoint(
            sketched.select("key", "doc_id", "sketch.*"), "sketches"
        )
        self._nodes = write_checkpoint(_nodes(self._sketches), "nodes")
        load = ceil(col("size") / _SHINGLES_PER_NODE).alias("load")
        self._entries = self._nodes.select(
            "node", load, posexplode("signature").alias("band", "value")
        )

    def all_links(self) -> DataFrame:
        """Compare all block pairs in each bucket. Links within a clique are counted without pairwise comparison."""
        large_buckets = self._buckets.filter("blocks > 1")
        unsplit = self._members_of(self._buckets.filter("blocks = 1")).selectExpr(
            *_BUCKET_ENTRY_COLUMNS, "1 AS partners"
        )
        if large_buckets.isEmpty():
            return self._links(unsplit)
        cliques = self._cliques(large_buckets)
        roots = cliques.selectExpr("node", "root AS component")
        return self._links(
            unsplit.union(self._around_cores(large_buckets, roots)), roots
        ).union(cliques)

    def components(self) -> DataFrame:
        """Return the components that `all_links` would give, skipping pairs already known to be connected.

        Each block is first compared only with block 0 of its bucket, which connects almost all near duplicates in a
        group. Nodes outside a bucket's largest component are then compared with all other nodes in the bucket.
        """
        links = self._links(
            self._members_of(self._buckets).selectExpr(
                "*", "IF(block = 0, blocks, 1) AS partners"
            )
        )
        components = _find_components(links)
        large_buckets = self._buckets.filter("blocks > 1")
        if large_buckets.isEmpty():
            return components
        return _find_components(
            links.union(self._links(self._around_cores(large_buckets, components)))
        )

    def classes(self, components: DataFrame) -> DataFrame:
        """Return each row's `key`, `doc_id` and cluster, its node's `copies`, and the other `components` columns."""
        nodes = self._nodes.select("node", "digest", "first", "copies")
        assigned = write_checkpoint(_with_component(nodes, components), "placed")
        clusters = assigned.groupBy("component").agg(
            F.min("first").alias("leader"), F.sum("copies").alias("members")
        )
        node_clusters = lookup(assigned.drop("node", "first"), clusters, ["component"])
        return lookup(
            self._sketches.select("key", "doc_id", "digest"), node_clusters, ["digest"]
        ).selectExpr(
            "*",
            "nvl(leader.key, key) = key AS is_leader",
            "nvl(leader.doc_id, doc_id) AS class_id",
            "nvl(members, 1) AS class_size",
        )

    @cached_property
    def _buckets(self) -> DataFrame:
        """Buckets with at least two nodes, and the number of `blocks` each is split into."""
        sizes = self._entries.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("nodes"), self._blocks_needed()
        )
        return write_checkpoint(sizes.filter("nodes > 1").drop("nodes"), "buckets")

    def _members_of(self, buckets: DataFrame) -> DataFrame:
        return _assign_blocks(self._entries, buckets)

    def _cliques(self, buckets: DataFrame) -> DataFrame:
        """Return the clique members in `buckets`, each with its `links` count and its clique's minimum node as `root`.

        Each node is tested once, in its largest bucket. Every block computes its own centre, and the blocks of one
        duplicate group all reach the same centre without coordination.
        """
        largest = (
            self._members_of(buckets)
            .groupBy("node", "load")
            .agg(F.max(struct("blocks", *_BUCKET_KEYS)).alias("at"))
        )
        entries = largest.select("node", "load", "at.*").drop("blocks")
        entries = write_checkpoint(
            entries.join(self._nodes.select("node", "copies", "first.key"), "node"),
            "homes",
        )
        members = _assign_blocks(
            entries, entries.groupBy(*_BUCKET_KEYS).agg(self._blocks_needed())
        )
        members = disable_broadcast(members).join(
            filter_probable_matches(self._texts.select("key", "text"), entries), "key"
        )
        blocks = members.groupBy(*_BUCKET_KEYS, "block").agg(
            collect_set(struct("node", "copies", "text")).alias("all")
        )
        clique_udf = make_arrow_udf(
            partial(_find_cliques, self._similarity), _CLIQUE_MEMBERS_SCHEMA
        )
        cliques = write_checkpoint(
            blocks.select(inline_outer(clique_udf("all"))).filter("node IS NOT NULL"),
            "close",
        )
        totals = cliques.groupBy("centre").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
        link_counts = lookup(cliques, totals, ["centre"], "inner").selectExpr(
            "node", "root", "rows - copies AS links"
        )
        return write_checkpoint(link_counts.filter("links > 0"), "cliques")

    def _around_cores(self, buckets: DataFrame, components: DataFrame) -> DataFrame:
        """Assign blocks that cover all pairs in each bucket except those within its largest component (the *core*)."""
        members = write_checkpoint(
            _with_component(self._members_of(buckets), components), "members"
        )
        component_loads = members.groupBy(*_BUCKET_KEYS, "component").agg(
            F.sum("load").alias("load")
        )
        cores = component_loads.groupBy(*_BUCKET_KEYS).agg(
            F.max(struct("load", "component"))["component"].alias("core"),
            ceil((F.sum("load") - F.max("load")) / self._block_nodes).alias(
                "outer_blocks"
            ),
        )
        return lookup(
            members, cores.filter("outer_blocks > 0"), _BUCKET_KEYS, "inner"
        ).selectExpr(
            *_BUCKET_KEYS,
            "node",
            "IF(component = core, outer_blocks + block, pmod(xxhash64(node), outer_blocks)) AS block",
            "IF(component = core, outer_blocks, outer_blocks + blocks) AS partners",
        )

    def _blocks_needed(self) -> Column:
        return least(F.count("*"), ceil(F.sum("load") / self._block_nodes)).alias(
            "blocks"
        )

    def _links(
        self, members: DataFrame, known_components: DataFrame | None = None
    ) -> DataFrame:
        """Find links between `members` in each tile, excluding links within any of the `known_components`."""
        singletons = self._nodes.withColumn("component", col("node"))
        nodes = (
            singletons
            if known_components is None
            else _with_component(self._nodes, known_components)
        )
        tiles = _prune_candidates(_tiles(members), nodes, self._similarity)
        return write_checkpoint(
            _verify_candidates(tiles, self._texts, self._similarity), "links"
        )


def _assign_blocks(entries: DataFrame, buckets: DataFrame) -> DataFrame:
    return lookup(entries, buckets, _BUCKET_KEYS, "inner").selectExpr(
        "*", "pmod(xxhash64(node), blocks) AS block"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a `component` column, defaulting to the node's own id if it is missing from `components`."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.selectExpr("node AS a", "root AS b"))


def _nodes(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct shingle set. Node ids are stable only after the rows are written."""
    by_digest = sketches.filter("size > 0").groupBy("digest")
    return by_digest.agg(
        F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")).alias(
            "first"
        ),
        F.count("*").alias("copies"),
        any_value("size").alias("size"),
        any_value("signature").alias("signature"),
    ).withColumn("node", monotonically_increasing_id())


def _tiles(members: DataFrame) -> DataFrame:
    """Build tiles by pairing each node's `block` with the first `partners` blocks of its bucket.

    In a two-block tile, `split` is the number of `members` from the first block.
    """
    exploded = members.selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
    sorted_members = sort_array(collect_list(struct("block", "node")))
    tiles = exploded.groupBy(
        *_BUCKET_KEYS, least("block", "partner"), greatest("block", "partner")
    ).agg(
        sorted_members["node"].alias("members"),
        count_if(col("block") < col("partner")).alias("split"),
        count_if(col("block") > col("partner")).alias("beyond"),
    )
    # Similar texts share most bands. Deduplicate identical tiles, assigning all their pairs to the first band.
    valid_tiles = tiles.filter("size(members) > 1 AND (split > 0) = (beyond > 0)")
    return valid_tiles.groupBy("members", "split").agg(F.min("band").alias("band"))


def _prune_candidates(
    tiles: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Prune each tile to the `members` of plausible pairs, and encode those `pairs` as a bit matrix."""
    tile_id = unhex(md5(to_json(struct("members", "split"))))
    entries = tiles.select(tile_id.alias("tile"), "*").select(
        "tile", "split", "band", posexplode("members")
    )
    entries = entries.toDF("tile", "split", "band", "seat", "node").join(nodes, "node")
    member = struct(
        "seat",
        "node",
        "copies",
        col("first.key").alias("key"),
        "signature",
        "component",
    )
    tiles = entries.groupBy("tile", "split", "band").agg(
        sort_array(collect_list(member)).alias("members")
    )
    prune_udf = make_arrow_udf(
        partial(_prune_tiles, similarity), "seats array<long>, pairs binary"
    )
    tiles = tiles.withColumn(
        "left",
        prune_udf(col("members.signature"), col("members.component"), "split", "band"),
    )
    candidates = transform(
        "left.seats", lambda position: get("members", position.cast("int"))
    )
    members = transform(
        candidates, lambda member: member.dropFields("signature", "component")
    )
    return write_checkpoint(
        tiles.select("tile", "left.pairs", members.alias("members")), "tiles"
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Verify candidate pairs and return each linked `node` with its per-tile `links` count and component `root`."""
    entries = tiles.select("tile", inline("members"))
    entries = disable_broadcast(entries).join(
        filter_probable_matches(texts.select("key", "text"), entries), "key"
    )
    member = struct("seat", "node", "copies", "text")
    # Duplicate rows share a join key, so the join can return the same member more than once.
    tile_members = entries.groupBy("tile").agg(
        sort_array(collect_set(member)).alias("members")
    )
    verify_udf = make_arrow_udf(
        partial(_verify_tiles, similarity),
        "array<struct<node long, root long, links long>>",
    )
    links = verify_udf(
        col("members.node"), col("members.copies"), col("members.text"), "pairs"
    )
    candidates = tile_members.join(
        disable_broadcast(tiles.select("tile", "pairs")), "tile"
    )
    return candidates.select(inline_outer(links)).filter("links > 0")


def _find_cliques(similarity: JaccardSimilarity, blocks: pa.Array) -> pa.ListArray:
    cliques = []
    for block in blocks:
        nodes, copies, texts = block.values.flatten()
        centre, in_clique = similarity.clique(texts)
        cliques.append(
            records(
                node=nodes, copies=copies, centre=pa.repeat(centre, len(nodes))
            ).filter(in_clique)
        )
    return to_list_array(pa.concat_arrays(cliques), np.array([*map(len, cliques)]))


def _prune_tiles(
    similarity: JaccardSimilarity,
    signatures: pa.Array,
    components: pa.Array,
    splits: pa.Array,
    bands: pa.Array,
) -> pa.StructArray:
    signature_matrix = (
        signatures.flatten().flatten().to_numpy().reshape(-1, similarity.bands)
    )
    tiles = np.split(
        signature_matrix, np.cumsum(signatures.value_lengths().to_numpy())[:-1]
    )
    indices, pairs = [], []
    for tile, tile_components, split, band in zip(
        tiles, components, splits.to_pylist(), bands.to_pylist(), strict=True
    ):
        component_ids = tile_components.values.to_numpy()
        pair_mask = similarity.plausible_pairs(tile, split, band) & (
            component_ids[:, None] != component_ids
        )
        indices.append(np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1)))
        pairs.append(np.packbits(pair_mask[indices[-1]][:, indices[-1]]).tobytes())
    return records(
        seats=to_list_array(np.concatenate(indices), np.array([*map(len, indices)])),
        pairs=pa.array(pairs, pa.binary()),
    )


def _verify_tiles(
    similarity: JaccardSimilarity,
    nodes: pa.Array,
    copies: pa.Array,
    texts: pa.Array,
    pairs: pa.Array,
) -> pa.ListArray:
    roots, links = [], []
    for tile in range(len(nodes)):
        node_ids = nodes[tile].values.to_numpy()
        weights = copies[tile].values.to_numpy()
        count = len(node_ids)
        pair_mask = np.unpackbits(
            np.frombuffer(pairs[tile].as_py(), np.uint8), count=count * count
        ).view(bool)
        src, dst = similarity.verified_pairs(
            texts[tile].values, pair_mask.reshape(count, count)
        )
        links.append(
            np.bincount(src, weights[dst], count)
            + np.bincount(dst, weights[src], count)
        )
        roots.append(node_ids[_find_component_roots(src, dst, count)])
    results = records(
        node=nodes.flatten(),
        root=np.concatenate(roots),
        links=np.concatenate(links).astype(np.int64),
    )
    return to_list_array(results, nodes.value_lengths().to_numpy())


def _find_component_roots(src: np.ndarray, dst: np.ndarray, count: int) -> np.ndarray:
    """Return the minimum index in the connected component of each of `count` nodes."""
    roots = np.arange(count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
