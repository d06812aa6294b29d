"""Exact Jaccard similarity self-join on word shingles, using prefix filtering with multiple global orderings.

If two sets are similar enough, their prefixes share a shingle under any global ordering. Candidate pairs come from an
equi-join on prefixes in rarest-first order. They must also share a prefix shingle under several additional random
orderings before their full sets are compared (Rong et al., "Efficient and Scalable Processing of String Similarity
Join", 2013). Six optimizations keep the cost close to linear:

- Documents with identical sets are deduplicated into one equivalence class, which is compared once.
- Every ordering starts with the shingles unique to one class. A class whose prefix contains only such shingles cannot
  match, and counting over part of the hash range is enough to prune most of a corpus this way.
- Shingles that occur in the same classes, such as those of one passage, form a shingle group (the ``circle`` column).
  They are adjacent in rarest-first order and the group is the join key, so two classes join once per shared passage
  instead of once per shingle.
- For connected components, each class is first compared with the most representative class of each shingle group in
  its prefix. This connects a cluster of near-duplicates in a linear number of comparisons, after which only classes
  in different components need to be paired.
- The classes of a shingle group are blocked by size, and the length and positional filters are applied to each block
  before its members are paired. Texts that share a template but fall below the threshold are therefore never joined.
- Joined pairs are immediately filtered by parity bitmap: each differing bit implies a shingle that is in only one of
  the sets (Sandes et al., "Bitmap Filter", 2017). This prunes texts assembled from the same few passages.

The number of candidates is not capped: all remaining pairs are evaluated in a tiled join.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from platewise.functions.columns import aliased_columns
from platewise.llm.bloom import bloom_filter_join
from platewise.llm.expressions import TEXT, unique_column_name
from platewise.llm.shingles import parity_bitmap, shingle_set
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.components import with_component
from platewise.scaling.joins import skew_safe_join, tiled_join

# Identifies a row up to exact duplicates, even when ids are null or not unique.
_ROW_KEY = f"named_struct('no_id', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', xxhash64({TEXT}))"
# Blocks together the classes of a shingle group whose sizes are within about 3% of each other.
_BLOCKING_KEY = "named_struct('circle', circle, 'band', int(32 * ln(size))) AS cell"
# Bitmap size limit in 64-bit words, as it is shuffled with every shingle group of a prefix. Larger sets are pruned less.
_MAX_BITMAP_WORDS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``."""

    width: int = 5
    threshold: float = 0.75
    n_orders: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1 or self.n_orders < 2:
            raise ValueError(
                "Needs a threshold in (0, 1], a positive width and at least two orders."
            )

    def least_overlap(self, size: str, other_size: str | None = None) -> str:
        """Return exact integer SQL for the minimum overlap needed to match a set of ``other_size`` (default: any size)."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        if other_size:
            size = f"({size} + {other_size})"
            denominator = numerator + denominator
        return f"(({numerator} * {size} + {denominator - 1}) DIV {denominator})"


def near_duplicate_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_id`` for every input row.

    ``component_id`` is the smallest id in the row's connected component, and ``class_id`` is the smallest id with an
    identical shingle set. Null, empty or blank texts have no shingles and never match. Duplicate rows are preserved,
    and rows that share only an id are treated as different documents. Rows with a null id match like any others, so
    each output id is null only if all ids in that component or class are null. Other columns are ignored.
    """
    with Steps(docs.sparkSession) as steps:
        members = _SimilarityJoin(docs, similarity, steps).labelled_members()
        columns = [
            "key.doc_id",
            "size AS n_shingles",
            "leader.doc_id AS component_id",
            "class_id",
        ]
        return stored_copy(members.selectExpr(*columns))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each connected component, with all its columns."""
    with Steps(docs.sparkSession) as steps:
        members = _SimilarityJoin(docs, similarity, steps).labelled_members()
        key_stats = members.groupBy("key").agg(
            *aliased_columns(stays="any(key = leader)", n_rows="count(*)")
        )
        duplicate_keys = stored_copy(key_stats.where("NOT stays OR n_rows > 1"))
    key_col = unique_column_name(docs, "key")
    keyed_docs = docs.selectExpr("*", f"{_ROW_KEY} AS {key_col}")
    deduplicated = bloom_filter_join(
        keyed_docs, duplicate_keys.selectExpr(f"key AS {key_col}"), key_col, "anti"
    )
    retained_keys = duplicate_keys.where("stays").selectExpr(f"key AS {key_col}")
    if not retained_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            bloom_filter_join(
                keyed_docs, retained_keys, key_col, "semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def find_similar_class_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching class pairs: ``class_a``, ``class_b``, ``n_shared`` shingles and ``jaccard`` similarity.

    Class ids are those of ``near_duplicate_components``. The output is quadratic in the size of a near-duplicate cluster.
    """
    with Steps(docs.sparkSession) as steps:
        join = _SimilarityJoin(docs, similarity, steps)
        pairs = join.verified(
            join.pairs_across(join.nodes.selectExpr("node", "node AS part"))
        )
        for side in "ab":
            pairs = skew_safe_join(
                pairs,
                join.nodes.selectExpr("node", f"key.doc_id AS id_{side}"),
                {side: "node"},
            )
        id_exprs = (
            "if(id_b < id_a, id_b, id_a) AS class_a",
            "if(id_b < id_a, id_a, id_b) AS class_b",
        )
        return stored_copy(
            pairs.selectExpr(
                *id_exprs,
                "n_shared",
                "n_shared / (size_a + size_b - n_shared) AS jaccard",
            )
        )


class _SimilarityJoin:
    """Checkpointed stages of a similarity self-join. ``nodes`` assigns an id to each class that may have a match."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig, steps: Steps):
        self._similarity, self._steps = similarity, steps
        self._docs = docs.select("doc_id", "text").selectExpr(
            f"{_ROW_KEY} AS key", "text"
        )
        self._members = steps.store(self._find_members())
        non_empty = self._members.where("size > 0")
        self._classes = steps.store(
            non_empty.groupBy("fingerprint", "size").agg(
                *aliased_columns(key="min(key)")
            )
        )
        self.nodes = steps.store(
            self._without_loners().selectExpr(
                "*", "monotonically_increasing_id() AS node"
            )
        )
        shingle_sets = steps.store(self._whole_sets())
        self._sets = steps.store(
            self._in_rarity_order(shingle_sets), replacing=shingle_sets
        )

    def labelled_members(self) -> DataFrame:
        """Return each row's ``key``, ``size`` and ``class_id``, plus the smallest key in its component as ``leader``."""
        nodes = self._sets.select("node")
        seed_edges = self.verified(self._pairs_with_typical()).select("a", "b")
        seed_components = self._steps.store(
            with_component(nodes, "node", seed_edges, "part")
        )
        cross_edges = self.verified(self.pairs_across(seed_components)).select("a", "b")
        components = skew_safe_join(
            with_component(nodes, "node", seed_components.union(cross_edges), "root"),
            self.nodes,
            ["node"],
        )
        leaders = skew_safe_join(
            components,
            components.groupBy("root").agg(*aliased_columns(leader="min(key)")),
            ["root"],
        )

        classes = self._classes.selectExpr("fingerprint", "key AS first")
        classes = classes.join(
            leaders.select("fingerprint", "leader"), "fingerprint", "left"
        )
        return skew_safe_join(self._members, classes, ["fingerprint"]).selectExpr(
            "key",
            "size",
            "coalesce(first, key).doc_id AS class_id",
            "coalesce(leader, first, key) AS leader",
        )

    def pairs_across(self, parts: DataFrame) -> DataFrame:
        """Return node pairs from different components that pass the rarest-first prefix, positional and bitmap filters."""
        extra_cols = ["part", "n_common", "bitmap"]
        postings = skew_safe_join(self._sets, parts, ["node"]).selectExpr(
            "node", "size", *extra_cols, "inline(circles)"
        )
        group_stats = (
            postings.groupBy("circle", "part")
            .agg(*aliased_columns(n="count(*)"))
            .groupBy("circle")
        )
        group_stats = group_stats.agg(
            *aliased_columns(n_parts="count(*)", largest="max(struct(n, part)).part")
        ).where("n_parts > 1")
        shared_postings = self._steps.store(
            skew_safe_join(postings, group_stats, ["circle"], "inner").selectExpr(
                "*", _BLOCKING_KEY
            )
        )

        # Every such pair has a side outside the group's largest component, so that component is never self-joined.
        probe_postings = shared_postings.where("part <> largest").selectExpr(
            "circle", *_pair_side_columns("a", *extra_cols)
        )
        block_aggs = aliased_columns(
            n_postings="count(*)", size_b="min(size)", left_b="max(left)"
        )
        blocks = shared_postings.groupBy("circle", "cell").agg(*block_aggs)
        probe_side = skew_safe_join(probe_postings, blocks, ["circle"], "inner").where(
            self._enough_left()
        )
        index_side = skew_safe_join(
            shared_postings, blocks.select("cell", "n_postings"), ["cell"], "inner"
        )
        index_side = index_side.selectExpr(
            "cell", "n_postings", "largest", *_pair_side_columns("b", *extra_cols)
        )
        joined = tiled_join(
            probe_side.drop("circle", "size_b", "left_b"),
            index_side,
            "cell",
            "n_postings",
        )
        is_candidate = (
            f"(part_b = largest OR part_a < part_b) AND {self._enough_left()}"
        )
        return self._within_bounds(
            joined.where(f"{is_candidate} AND {self._bitmaps_allow()}")
        )

    def filtered(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose prefixes also overlap under every additional ordering, with their set sizes."""
        min_overlap = self._similarity.least_overlap("size_a", "size_b")
        for side in "ab":
            side_cols = [
                f"size AS size_{side}",
                f"n_common AS n_{side}",
                f"prefixes AS prefixes_{side}",
            ]
            pairs = skew_safe_join(
                pairs,
                self._sets.selectExpr("node", *side_cols),
                {side: "node"},
                "inner",
            )
        # Both set sizes are now known, so the filter can use shorter prefixes.
        prefix_a, prefix_b = (
            f"slice({arg}, 1, greatest(n_{side} - {min_overlap} + 1, 0))"
            for arg, side in zip("xy", "ab")
        )
        prefixes_overlap = f"forall(zip_with(prefixes_a, prefixes_b, (x, y) -> arrays_overlap({prefix_a}, {prefix_b})), yes -> yes)"
        return pairs.where(prefixes_overlap).select("a", "b", "size_a", "size_b")

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that pass all filters and exact verification, with their overlap as ``n_shared``."""
        pairs = self.filtered(candidates)
        min_overlap = self._similarity.least_overlap("size_a", "size_b")
        for side in "ab":
            pairs = skew_safe_join(
                pairs,
                self._sets.selectExpr("node", f"common AS set_{side}"),
                {side: "node"},
                "inner",
            )
        overlaps = pairs.selectExpr(
            "a",
            "b",
            "size_a",
            "size_b",
            "size(array_intersect(set_a, set_b)) AS n_shared",
        )
        return overlaps.where(f"n_shared >= {min_overlap}")

    def _find_members(self) -> DataFrame:
        set_col = shingle_set(self._similarity.width, share=0)
        return self._docs.select(
            "key",
            set_col["size"].alias("size"),
            set_col["fingerprint"].alias("fingerprint"),
        )

    def _without_loners(self) -> DataFrame:
        """Prune the classes that provably have too many unique shingles to match any other class."""
        set_col = shingle_set(
            self._similarity.width,
            share=min(1.0, 1.5 * (1 - self._similarity.threshold) + 0.01),
        )
        sampled_sets = self._docs.select(
            xxhash64(set_col["fingerprint"]).alias("owner"),
            set_col["shingles"].alias("shingles"),
        )
        by_shingle = sampled_sets.selectExpr(
            "owner", "explode_outer(shingles) AS shingle"
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            *aliased_columns(owner="min(owner)", other="max(owner)")
        ).where("owner = other")
        unique_counts = unique_shingles.groupBy("owner").agg(
            *aliased_columns(n_own="count(shingle)")
        )

        classes = self._classes.selectExpr("*", "xxhash64(fingerprint) AS owner").join(
            unique_counts, "owner", "left"
        )
        classes = classes.selectExpr(
            "*", "count(*) OVER (PARTITION BY owner) > 1 AS is_ambiguous"
        )
        may_match = f"is_ambiguous OR size - coalesce(n_own, 0) >= {self._similarity.least_overlap('size')}"
        return classes.where(may_match).select("fingerprint", "key")

    def _whole_sets(self) -> DataFrame:
        texts = bloom_filter_join(
            self._docs,
            self.nodes.select("key", "node"),
            "key",
            "inner",
            self._steps.store,
        )
        shingles = shingle_set(self._similarity.width)["shingles"].alias("shingles")
        return texts.dropDuplicates(["node"]).select("node", shingles)

    def _in_rarity_order(self, shingle_sets: DataFrame) -> DataFrame:
        """Return the shingles each node shares with any other (``common``) and the columns needed by the filters.

        ``circles`` lists the shingle groups in the node's rarest-first prefix, each with the number of shingles
        remaining from its first shingle onward (``left``). A hash collision between two groups only adds candidates.
        ``prefixes`` holds the prefixes for the additional orderings.
        """
        min_overlap = self._similarity.least_overlap("size")
        with_size = shingle_sets.selectExpr("*", "bigint(size(shingles)) AS size")
        postings = with_size.selectExpr("node", "size", "explode(shingles) AS shingle")
        counts = (
            postings.groupBy("shingle")
            .agg(*aliased_columns(n="count(*)", circle="bit_xor(xxhash64(node))"))
            .where("n > 1")
        )
        by_node = (
            skew_safe_join(postings, counts, ["shingle"], "inner")
            .repartition("node")
            .groupBy("node", "size")
        )
        sorted_shingles = "sort_array(collect_list(struct(n, circle, shingle)))"
        sorted_sets = by_node.agg(
            *aliased_columns(
                listed=sorted_shingles,
                n_common="count(*)",
                typicality="sum(ln(n)) / size",
            )
        )

        to_entry = "(s, i) -> named_struct('circle', s.circle, 'left', n_common - i)"
        rarity_prefix = (
            f"transform(slice(listed, 1, n_common - {min_overlap} + 1), {to_entry})"
        )
        random_prefixes = ", ".join(
            f"slice(sort_array(transform(listed, s -> hash({seed}, s.shingle))), 1, n_common - {min_overlap} + 1)"
            for seed in range(1, self._similarity.n_orders)
        )
        with_prefixes = sorted_sets.where(f"n_common >= {min_overlap}").selectExpr(
            *(
                "* EXCEPT (listed)",
                "listed.shingle AS common",
                f"array({random_prefixes}) AS prefixes",
            ),
            f"filter({rarity_prefix}, (s, i) -> NOT s.circle <=> get(listed, i - 1).circle) AS circles",
        )
        return with_prefixes.withColumn(
            "bitmap", parity_bitmap("common", expr(self._bitmap_words()))
        )

    def _bitmap_words(self) -> str:
        """Return SQL for the bitmap width: a capped power of two with 3+ bits per shingle in which matches may differ."""
        max_diff_ratio = (
            2 * (1 - self._similarity.threshold) / (1 + self._similarity.threshold)
        )
        return f"int(least(pow(2, ceil(log2(greatest(size * {3 * max_diff_ratio / 64}D, 1)))), {_MAX_BITMAP_WORDS}))"

    def _bitmaps_allow(self) -> str:
        """Return the bitmap filter predicate. The wider bitmap is first XOR-folded to the width of the narrower one."""

        def fold_bitmap(bitmap: str, other: str) -> str:
            word = f"aggregate(sequence(i, size({bitmap}) - 1, size({other})), 0L, (bits, j) -> bits ^ {bitmap}[j])"
            return f"if(size({bitmap}) <= size({other}), {bitmap}, transform({other}, (_, i) -> {word}))"

        folded_bitmaps = f"{fold_bitmap('bitmap_a', 'bitmap_b')}, {fold_bitmap('bitmap_b', 'bitmap_a')}"
        hamming_distance = f"aggregate(zip_with({folded_bitmaps}, (x, y) -> bit_count(x ^ y)), 0, (total, n) -> total + n)"
        return f"n_common_a + n_common_b - {hamming_distance} >= 2 * {self._similarity.least_overlap('size_a', 'size_b')}"

    def _pairs_with_typical(self) -> DataFrame:
        postings = self._sets.selectExpr(
            "node", "size", "typicality", "inline(circles)"
        )
        representatives = postings.groupBy("circle").agg(
            *aliased_columns(best="max(struct(typicality, node, size, left))")
        )
        representatives = representatives.selectExpr("circle", "best.*").selectExpr(
            "circle", *_pair_side_columns("b")
        )
        return self._within_bounds(
            skew_safe_join(
                postings.selectExpr("circle", *_pair_side_columns("a")),
                representatives,
                ["circle"],
                "inner",
            )
        )

    def _enough_left(self) -> str:
        """Return the positional filter predicate, applied at the first shared shingle. It implies the length filter."""
        return f"least(left_a, left_b) >= {self._similarity.least_overlap('size_a', 'size_b')}"

    def _within_bounds(self, pairs: DataFrame) -> DataFrame:
        candidates = pairs.where(f"node_a <> node_b AND {self._enough_left()}")
        return candidates.selectExpr(
            "least(node_a, node_b) AS a", "greatest(node_a, node_b) AS b"
        ).distinct()


def _pair_side_columns(end: str, *extra_cols: str) -> list[str]:
    return [f"{name} AS {name}_{end}" for name in ("node", "size", "left", *extra_cols)]
