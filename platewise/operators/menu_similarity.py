"""Find menus that share most of their dish names, using Jaccard similarity on normalized names.

Four steps avoid an all-pairs comparison:

1. Deduplicate. Menus of equal size that differ only in a few names no other menu uses have the same
   similarity to every other menu. They form one group (``kind``), represented by its lowest menu ID.
2. Generate candidate pairs from groups that share a signature, which unrelated menus rarely do.
3. Prune most candidates inside the join with a size filter and a 256-bit bitmap filter.
4. Compute exact overlaps for the rest, one pair of near-duplicate blocks at a time. Only block pairs
   are shuffled, so the many pairs within a restaurant chain exist only inside a task.

No step collects all the names of a large menu in one place.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.functions.text import normalize_text
from platewise.scaling.checkpoints import checkpoint, stored_copy
from platewise.scaling.components import find_component_roots, with_component
from platewise.scaling.joins import skew_safe_join, tiled_join
from platewise.scaling.ordered import with_row_number
from platewise.scaling.sizes import spread

# Menus with up to this many names use pairs of rare names as signatures; larger ones would produce too many pairs.
_MAX_DIRECT_PAIRING_SIZE = 200

# A menu's names are hash-partitioned into shards of up to about a thousand. The shard count is a power of two.
_N_SHARDS_SQL = "shiftleft(1L, int(ceil(log2(ceil(size / 1024)))))"

_BITMAP_COLUMNS = [f"bits_{word}" for word in range(4)]
_GROUPS_PER_BLOCK = 128
_MAX_IN_MEMORY_GROUPS = 1_000_000

_X_IS_SMALLER = "x.size < y.size OR (x.size = y.size AND x.kind < y.kind)"
_PAIR_COLUMNS = {
    "x.kind": "a",
    "y.kind": "b",
    "x.n_menus": "n_menus_a",
    "y.n_menus": "n_menus_b",
    "x.size + y.size": "sizes",
}


class _MenuGroups(NamedTuple):
    """Groups of equivalent menus, covering every menu with at least one dish name.

    ``members`` maps each menu to its group ID (``kind``) and the group's ``n_menus``. ``kinds`` has one row
    per group and adds its ``size``, ``block``, bitmap and ``n_common``, the number of names other menus also
    use. ``names`` lists the names of every group that could reach the threshold, with the number of menus
    using each (``n_users``).
    """

    members: DataFrame
    kinds: DataFrame
    names: DataFrame


def menu_families(dishes: DataFrame, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """Assign each menu to a family: its connected component among pairs with at least ``threshold`` similarity.

    The search is exact. ``n_links`` counts the menus directly similar to this one.
    """
    menu_groups = _group_identical_menus(dishes, threshold)
    edges = _find_similar_groups(
        menu_groups, _build_prefix_signatures(menu_groups.names, threshold), threshold
    )
    edges = edges.selectExpr("a", "b", "n_menus_b", "if(a = b, -1L, n_menus_a)")
    edge_stats = stored_copy(
        edges.mapInArrow(
            _aggregate_edges, "kind BIGINT, root BIGINT, n_partners BIGINT"
        )
    )

    degrees = edge_stats.groupBy("kind").agg(
        *aliased_columns(n_links="sum(n_partners)")
    )
    groups = with_component(
        menu_groups.kinds.select("kind", "n_menus"),
        "kind",
        edge_stats.select("kind", "root"),
        "family_id",
    )
    sizes = groups.groupBy("family_id").agg(
        *aliased_columns(family_size="sum(n_menus)")
    )
    families = skew_safe_join(
        menu_groups.members,
        skew_safe_join(groups, sizes, ["family_id"]).join(degrees, "kind", "left"),
        ["kind"],
    )

    menus = dishes.selectExpr("menu_id").distinct()
    return menus.join(families, "menu_id", "left").selectExpr(
        "menu_id",
        "coalesce(family_id, menu_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
        "coalesce(n_links, 0) AS n_links",
    )


def similar_menus(
    dishes: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    bands: int = 40,
    band_size: int = 4,
) -> DataFrame:
    """Return menu pairs with at least ``threshold`` similarity, found by MinHash LSH and verified exactly.

    With the default bands, recall is 99.6% at a similarity of 0.6, higher for closer pairs, and 100% for
    identical menus. The hash seeds are fixed, so results are deterministic.
    """
    menu_groups = _group_identical_menus(dishes, threshold)
    edges = _find_similar_groups(
        menu_groups,
        _build_minhash_signatures(menu_groups.names, bands, band_size),
        threshold,
    )

    left_menus = skew_safe_join(
        edges,
        menu_groups.members.selectExpr("kind", "menu_id AS one"),
        {"a": "kind"},
        "inner",
    )
    right_menus = menu_groups.members.selectExpr(
        "kind AS b", "menu_id AS other", "n_menus AS n_menus_b"
    )
    return (
        tiled_join(spread(left_menus, "one"), right_menus, "b", "n_menus_b")
        .where("a <> b OR one < other")
        .selectExpr(
            "least(one, other) AS menu_a",
            "greatest(one, other) AS menu_b",
            "n_shared",
            "similarity",
        )
    )


def _aggregate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges (two group IDs and each one's degree increment) to a root and degree per group."""
    acc = np.zeros((4, 0), np.int64)
    for chunk in batched(batches, 100):
        edges = np.hstack([acc, *(np.array(batch.columns) for batch in chunk)])
        group_ids, roots = find_component_roots(edges[:2])
        acc = np.stack([group_ids, roots, *np.zeros((2, len(group_ids)), np.int64)])
        np.add.at(acc[2], np.searchsorted(group_ids, edges[:2]), edges[2:])
        if len(group_ids) > _MAX_IN_MEMORY_GROUPS:
            yield pa.record_batch(list(acc[:3]), ["kind", "root", "n_partners"])
            acc = acc[:, :0]
    yield pa.record_batch(list(acc[:3]), ["kind", "root", "n_partners"])


def _ratio_at_least_sql(part: str, total: str, share: Fraction) -> str:
    return f"({part}) * {share.denominator} >= ({total}) * {share.numerator}"


def _group_identical_menus(dishes: DataFrame, threshold: Fraction) -> _MenuGroups:
    names = dishes.selectExpr(
        "menu_id", f"{normalize_text('dish_name')} AS name"
    ).distinct()
    name_counts = names.groupBy("name").agg(*aliased_columns(n_users="count(*)"))
    names = stored_copy(skew_safe_join(names, name_counts, ["name"])).where(
        "name IS NOT NULL"
    )

    # Each name flips one bit of the bitmap. A 128-bit fingerprint identifies the set of shared names.
    bitmap = {
        column: f"bit_xor(if(pmod(hash(name), {len(_BITMAP_COLUMNS)}) = {index}, shiftleft(1L, hash(name, 1)), 0L))"
        for index, column in enumerate(_BITMAP_COLUMNS)
    }
    fingerprint = {
        f"print_{seed}": f"bit_xor(if(n_users > 1, xxhash64({seed}, name), 0L))"
        for seed in (0, 1)
    }
    minhashes = ", ".join(
        f"min(xxhash64({seed}, name)) FILTER (WHERE n_users > 1)" for seed in range(6)
    )
    blocking_key = f"xxhash64({minhashes}, if({_N_SHARDS_SQL.replace('size', 'count(*)')} > 1, menu_id, NULL))"
    profile = aliased_columns(
        size="count(*)",
        n_common="count_if(n_users > 1)",
        likeness=blocking_key,
        **fingerprint,
        **bitmap,
    )
    menus = stored_copy(names.groupBy("menu_id").agg(*profile))

    # Menus with too many unique names are not similar to each other, so each gets its own group.
    is_groupable = _ratio_at_least_sql("n_common", "2 * size - n_common", threshold)
    menus = menus.selectExpr("*", f"if({is_groupable}, NULL, menu_id) AS loner")
    group_key = ["size", "n_common", "loner", *fingerprint]
    representatives = menus.groupBy(*group_key).agg(
        *aliased_columns(kind="min(menu_id)", n_menus="count(*)")
    )
    menus = stored_copy(skew_safe_join(menus, representatives, group_key))

    # Groups matching on several MinHash values are almost always near-duplicates. A sharded group gets its own block.
    groups = menus.where("menu_id = kind")
    groups = skew_safe_join(
        groups,
        groups.groupBy("likeness").agg(*aliased_columns(n_alike="count(*)")),
        ["likeness"],
    )
    block = f"xxhash64(likeness, pmod(hash(kind), ceil(n_alike / {_GROUPS_PER_BLOCK}))) AS block"
    groups = stored_copy(
        groups.selectExpr("kind", "n_menus", "size", block, "n_common", *bitmap)
    )
    eligible_groups = groups.where(
        _ratio_at_least_sql("n_common", "size", threshold)
    ).selectExpr("kind", "n_menus", "size", "block")
    names = skew_safe_join(
        names.withColumnRenamed("menu_id", "kind"), eligible_groups, ["kind"], "inner"
    )
    names = names.selectExpr(
        "*", "xxhash64(name) AS token", f"pmod(token, {_N_SHARDS_SQL}) AS shard"
    )
    return _MenuGroups(menus.selectExpr("menu_id", "kind", "n_menus"), groups, names)


def _build_prefix_signatures(names: DataFrame, threshold: Fraction) -> DataFrame:
    """Build prefix-filter signatures: with names sorted rarest first, similar menus have overlapping prefixes.

    If a match may lack ``k`` of a menu's names, their first two shared names are among that menu's first
    ``k + 2``. The smaller menu of a pair has a lower ``k``, so it probes with fewer signatures, flagged ``leads``.
    """
    probe_threshold = 2 * threshold / (1 + threshold)

    def in_prefix(position: str, min_overlap: int, share: Fraction) -> str:
        return _ratio_at_least_sql(f"size - {position} + {min_overlap}", "size", share)

    ranked = with_row_number(
        names.selectExpr("kind", "size", "n_users", "token"),
        ["kind"],
        ["n_users", "token"],
        "place",
    )
    prefix = checkpoint(
        ranked.where(f"n_users > 1 AND {in_prefix('place', 2, threshold)}")
    )
    single_signatures = prefix.where(
        f"size > {_MAX_DIRECT_PAIRING_SIZE} OR {_ratio_at_least_sql('1', 'size', threshold)}"
    ).selectExpr(
        "kind",
        "token AS signature",
        f"{in_prefix('place', 1, probe_threshold)} AS leads",
    )
    pair_signatures = (
        prefix.where(
            _ratio_at_least_sql(str(_MAX_DIRECT_PAIRING_SIZE), "size", threshold)
        )
        .groupBy("kind", "size")
        .agg(*aliased_columns(prefix="sort_array(collect_list(struct(place, token)))"))
        .selectExpr("*", "posexplode(prefix) AS (n_before, second)")
        .selectExpr(
            "kind", "size", "second", "explode(slice(prefix, 1, n_before)) AS first"
        )
        .selectExpr(
            "kind",
            "xxhash64(first.token, second.token)",
            in_prefix("second.place", 2, probe_threshold),
        )
    )
    return single_signatures.union(pair_signatures)


def _build_minhash_signatures(
    names: DataFrame, bands: int, band_size: int
) -> DataFrame:
    minhashes = ", ".join(
        f"min(xxhash64(token, band * {band_size} + {row}))" for row in range(band_size)
    )
    # Co-locate each shard's names so partial aggregation runs before the exploded bands can inflate the shuffle.
    return (
        spread(names, "kind", "shard")
        .selectExpr("kind", "token", f"explode(sequence(1, {bands})) AS band")
        .groupBy("kind", "band")
        .agg(*aliased_columns(signature=f"xxhash64(band, {minhashes})"))
        .selectExpr("kind", "signature", "true AS leads")
    )


def _find_candidate_blocks(
    kinds: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return block pairs whose groups share a signature and pass the bitmap filter; ``block_a`` has the smaller menu."""
    signatures = checkpoint(signatures)
    buckets = signatures.groupBy("signature").agg(
        *aliased_columns(n_kinds="count(*)", led="bool_or(leads)")
    )
    shared_signatures = skew_safe_join(
        signatures, buckets.where("n_kinds > 1 AND led"), ["signature"], "inner"
    )
    profile = f"struct(size, kind, block, {_N_SHARDS_SQL} AS n_shards, {', '.join(_BITMAP_COLUMNS)})"
    entries = checkpoint(
        skew_safe_join(
            shared_signatures,
            kinds.selectExpr("kind", f"{profile} AS profile"),
            ["kind"],
            "inner",
        )
    )
    smaller = entries.where("leads").selectExpr("signature", "n_kinds", "profile AS x")
    larger = entries.selectExpr("signature", "n_kinds", "profile AS y")

    # Each unshared name flips one bit, so the Hamming distance is a lower bound on the symmetric difference.
    hamming_distance = " + ".join(
        f"bit_count(x.{column} ^ y.{column})" for column in _BITMAP_COLUMNS
    )
    min_unshared = f"greatest(y.size - x.size, {hamming_distance})"
    return (
        tiled_join(smaller, larger, "signature", "n_kinds")
        .where(_X_IS_SMALLER)
        .where(
            _ratio_at_least_sql(
                f"x.size + y.size - {min_unshared}",
                f"x.size + y.size + {min_unshared}",
                threshold,
            )
        )
        .select(
            *aliased_columns(
                block_a="x.block",
                block_b="y.block",
                n_shards_a="x.n_shards",
                is_split="y.n_shards > 1",
            )
        )
        .distinct()
    )


def _find_similar_groups(
    menu_groups: _MenuGroups, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each pair ``a``, ``b`` of similar groups once. A group with several menus is paired with itself."""
    candidates = stored_copy(
        _find_candidate_blocks(menu_groups.kinds, signatures, threshold)
    )
    shared_names = menu_groups.names.where("n_users > 1").repartition("block", "shard")
    shards = shared_names.groupBy("block", "shard", "size", "kind", "n_menus").agg(
        *aliased_columns(tokens="collect_list(token)")
    )
    blocks = shards.groupBy("block", "shard").agg(
        *aliased_columns(kinds="collect_list(struct(size, kind, n_menus, tokens))")
    )

    def count_overlaps(block_pairs: DataFrame) -> DataFrame:
        # A shard of the larger menu can overlap only one shard of the smaller.
        with_block_b = skew_safe_join(
            block_pairs,
            blocks.toDF("block_b", "shard_b", "kinds_b"),
            ["block_b"],
            "inner",
        )
        with_block_b = with_block_b.selectExpr("*", "shard_b % n_shards_a AS shard_a")
        with_both_blocks = skew_safe_join(
            with_block_b,
            blocks.toDF("block_a", "shard_a", "kinds_a"),
            ["block_a", "shard_a"],
            "inner",
        )
        return (
            spread(with_both_blocks, "block_a", "block_b", "shard_b")
            .selectExpr("kinds_b", "explode(kinds_a) AS x")
            .selectExpr("x", "explode(kinds_b) AS y")
            .where(_X_IS_SMALLER)
            .selectExpr(
                *map(" AS ".join, _PAIR_COLUMNS.items()),
                "size(array_intersect(x.tokens, y.tokens)) AS n_shared",
            )
        )

    sharded_pairs = (
        count_overlaps(candidates.where("is_split"))
        .groupBy(*_PAIR_COLUMNS.values())
        .sum("n_shared")
    )
    cross_pairs = count_overlaps(candidates.where("NOT is_split")).union(sharded_pairs)
    self_pairs = menu_groups.kinds.where("n_menus > 1").selectExpr(
        "kind", "kind", "n_menus", "n_menus", "2 * size", "n_common"
    )
    return (
        cross_pairs.union(self_pairs)
        .where(_ratio_at_least_sql("n_shared", "sizes - n_shared", threshold))
        .selectExpr("*", "n_shared / (sizes - n_shared) AS similarity")
    )
