"""Exact connected components of a similarity graph, without enumerating all pairs in a component.

Similar items are known to share a blocking key. Instead of comparing all pairs within a key, each
pass compares a few pivots with the items not yet connected to them. A processed pivot is removed
from the key's posting list, and a list is resolved once all its items are connected. The number
of comparisons for a dense component is therefore linear in its size.

Near-duplicates share many keys, but only need to be compared at the first. Most items in a posting
list have the same previous key. These are flagged in the ``acquainted`` column and are not
compared with each other again.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandtable.llm.corpus import settle, split_by_keys, unit_hash
from sandtable.operators.graph import find_connected_components
from sandtable.operators.hints import join_skewed

PIVOT_GROWTH = 64
TILE_ITEMS = 512
MANY_PAIRS = 100_000

Traits = Mapping[str, Column]

_EDGE_COLUMNS = ["node", "lower"]


def find_linked_components(
    postings: DataFrame,
    candidate_filter: Callable[[Traits, Traits], Column],
    verify: Callable[[DataFrame], DataFrame],
    known_components: DataFrame | None = None,
    num_pivots: int = 0,
) -> DataFrame:
    """Return the ``component`` (smallest reachable node) of every ``node`` that has an edge.

    ``postings`` is a materialized table of ``key``, ``node`` and a ``traits`` struct. Sorting by
    traits and then by key must order two keys the same way for every node that has both. Linked
    nodes must share a key, and their traits must pass ``candidate_filter`` at the first shared key.

    ``verify`` receives materialized ``(node, lower)`` pairs and returns those that are linked. It
    never receives a pair twice. ``known_components`` holds the materialized components of edges
    found earlier. If those already connect the dense components, starting with a higher
    ``num_pivots`` saves a pass.
    """
    pending = _flag_previously_compared(
        _deduplicate_posting_lists(postings)
    ).withColumn("component", F.col("node"))
    components = pending.select("node", "component").limit(0)
    seen_pairs = components.toDF(*_EDGE_COLUMNS)
    if known_components is not None:
        components = known_components
        pending = _with_components(pending.drop("component"), known_components)
    while not (unresolved := settle(_unresolved_posting_lists(pending))).isEmpty():
        members = settle(_with_pivots(pending.join(unresolved, "key"), num_pivots))
        pairs = settle(
            _generate_candidate_pairs(members, candidate_filter).join(
                seen_pairs, _EDGE_COLUMNS, "left_anti"
            )
        )
        if not pairs.isEmpty():
            seen_pairs = seen_pairs.union(pairs.select(*_EDGE_COLUMNS))
            components = _verify_and_merge(components, pairs, verify)
        pending = members.filter(~F.col("is_pivot")).select(
            "key", "node", "traits", "acquainted"
        )
        pending = _with_components(pending, components)
        num_pivots = max(num_pivots, 1) * PIVOT_GROWTH
    return components


def merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge in new ``(node, lower)`` edges and materialize each ``node`` with its ``component``."""
    edges = edges.select(*_EDGE_COLUMNS).union(components.filter("node != component"))
    return settle(
        find_connected_components(edges.withColumn("graph", F.lit(""))).select(
            "node", "component"
        )
    )


def _with_components(postings: DataFrame, components: DataFrame) -> DataFrame:
    labelled = postings.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _deduplicate_posting_lists(postings: DataFrame) -> DataFrame:
    """Keep the postings of the first key for each distinct set of two or more nodes, and add each
    node's ``previous`` retained key."""
    fingerprints = postings.groupBy("key").agg(
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64(F.lit(1), "node")).alias("nodes"),
        F.bit_xor(F.xxhash64(F.lit(2), "node")).alias("check"),
        F.min("traits").alias("traits"),
    )
    by_node_set = fingerprints.filter(F.col("size") > 1).groupBy(
        "size", "nodes", "check"
    )
    keys = by_node_set.agg(F.min(F.struct("traits", "key"))["key"].alias("key")).select(
        "key"
    )
    previous = F.lag("key").over(Window.partitionBy("node").orderBy("traits", "key"))
    return settle(
        join_skewed(postings, keys, "key", "left_semi").withColumn("previous", previous)
    )


def _flag_previously_compared(postings: DataFrame) -> DataFrame:
    """Set ``acquainted`` for nodes whose previous key is the most common one in their posting list.

    The result is materialized because the next aggregation would otherwise reuse the join's
    partitioning by key and send all rows of a hot key to one task.
    """
    previous_counts = (
        postings.filter(F.isnotnull("previous")).groupBy("key", "previous").count()
    )
    most_common = F.max(F.struct("count", "previous"))["previous"].alias("commonest")
    joined = join_skewed(
        postings, previous_counts.groupBy("key").agg(most_common), "key", "left"
    )
    already_compared = F.coalesce(F.col("previous") == F.col("commonest"), F.lit(False))
    return settle(
        joined.select("key", "node", "traits", already_compared.alias("acquainted"))
    )


def _unresolved_posting_lists(postings: DataFrame) -> DataFrame:
    """Return the keys that may still yield a new edge, with their ``size``, count of unflagged
    nodes (``strangers``), ``largest`` component and node with the smallest traits (``leader``).
    """
    component_stats = postings.groupBy("key", "component").agg(
        F.count("*").alias("size"),
        F.count_if(~F.col("acquainted")).alias("strangers"),
        F.min(F.struct("traits", "node")).alias("leader"),
    )
    key_stats = component_stats.groupBy("key").agg(
        F.sum("size").alias("size"),
        F.sum("strangers").alias("strangers"),
        F.max(F.struct("size", "component")).alias("largest"),
        F.min("leader")["node"].alias("leader"),
    )
    return key_stats.filter(
        (F.col("size") > F.col("largest.size")) & (F.col("strangers") > 0)
    )


def _with_pivots(members: DataFrame, num_pivots: int) -> DataFrame:
    """Flag each list's ``leader`` and about ``num_pivots`` nodes outside its largest component.

    Each posting list is split into tiles, with the tiles of nodes not flagged ``acquainted``
    first. A node belongs to one ``tile``, and a pivot is compared with the first ``tiles`` tiles.
    """
    outside_largest = F.col("component") != F.col("largest.component")
    is_sampled = (
        unit_hash(F.lit(num_pivots), "node") * (F.col("size") - F.col("largest.size"))
        < num_pivots
    )
    new_tiles = F.ceil(F.col("strangers") / TILE_ITEMS)
    compared_tiles = F.ceil((F.col("size") - F.col("strangers")) / TILE_ITEMS)
    already_compared = F.col("acquainted")
    node_hash = F.xxhash64("node")
    tile = F.when(
        already_compared, new_tiles + F.pmod(node_hash, compared_tiles)
    ).otherwise(F.pmod(node_hash, new_tiles))
    return members.select(
        "key",
        "node",
        "traits",
        "component",
        "acquainted",
        tile.alias("tile"),
        F.when(already_compared, new_tiles)
        .otherwise(new_tiles + compared_tiles)
        .alias("tiles"),
        ((F.col("node") == F.col("leader")) | (outside_largest & is_sampled)).alias(
            "is_pivot"
        ),
    )


def _generate_candidate_pairs(
    members: DataFrame, candidate_filter: Callable[[Traits, Traits], Column]
) -> DataFrame:
    """Pair pivots with members of other components, recording both ``components`` of each pair."""
    # Flatten the struct first, as a join condition would unpack it again for each field it reads.
    columns = ["key", "node", "component", "traits.*"]
    probe_tile = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias(
        "tile"
    )
    pivots = members.filter("is_pivot").select(*columns, probe_tile).alias("a")
    candidates = members.select(*columns, "tile").alias("b")
    a, b = (
        {name: F.col(f"{side}.{name}") for name in candidates.columns} for side in "ab"
    )
    # Comparing within tiles dominates the cost, so force a sort-merge join to distribute the tiles
    # across tasks even when one side is small.
    joined = pivots.join(candidates.hint("merge"), ["key", "tile"])
    joined = joined.filter((a["component"] != b["component"]) & candidate_filter(a, b))
    return joined.select(
        F.greatest(a["node"], b["node"]).alias("node"),
        F.least(a["node"], b["node"]).alias("lower"),
        F.sort_array(F.array(a["component"], b["component"])).alias("components"),
    ).distinct()


def _verify_and_merge(
    components: DataFrame, pairs: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Verify materialized pairs and return the merged components. For large inputs, one pair per
    component is verified first. That usually connects the other pairs, which can then be skipped.
    """
    if pairs.count() < MANY_PAIRS:
        return merge_components(components, verify(pairs.select(*_EDGE_COLUMNS)))
    min_hash_pair = F.min(F.struct(F.xxhash64(*_EDGE_COLUMNS), *_EDGE_COLUMNS)).alias(
        "lot"
    )
    exploded = pairs.withColumn("component", F.explode("components"))
    sampled = settle(
        exploded.groupBy("component")
        .agg(min_hash_pair)
        .select("lot.node", "lot.lower")
        .distinct()
    )
    components = merge_components(components, verify(sampled))

    remaining = pairs.join(sampled, _EDGE_COLUMNS, "left_anti")
    for endpoint in _EDGE_COLUMNS:
        remaining = remaining.join(
            components.toDF(endpoint, f"of_{endpoint}"), endpoint, "left"
        )
    is_disconnected = F.coalesce("of_node", "node") != F.coalesce("of_lower", "lower")
    remaining = settle(remaining.filter(is_disconnected).select(*_EDGE_COLUMNS))
    return (
        components
        if remaining.isEmpty()
        else merge_components(components, verify(remaining))
    )


def with_both(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join ``items`` to both endpoints of materialized pairs, as the structs ``a`` and ``b``."""
    attributes = F.struct(*items.drop("node").columns)
    joined = pairs
    for endpoint, alias in (("node", "a"), ("lower", "b")):
        matched, _ = split_by_keys(
            items.select(F.col("node").alias(endpoint), attributes.alias(alias)),
            pairs,
            endpoint,
        )
        joined = joined.join(matched, endpoint)
    return joined
