"""Fuzzy matching of ingredient names by edit distance.

Both operators generate candidates through equi-joins on parts of the names, with no false negatives.
"""

from pyspark.sql import DataFrame

from platewise.functions.columns import aliased_columns
from platewise.functions.text import normalize_text
from platewise.operators.recipes import deduplicate_recipes, explode_slots
from platewise.scaling.checkpoints import checkpoint, stored_copy
from platewise.scaling.components import with_component
from platewise.scaling.joins import skew_safe_join
from platewise.scaling.sizes import spread
from platewise.schema import STORED_SLOTS


def match_unknown_ingredients(
    lines: DataFrame, factors: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each unknown ingredient to the closest known one and compute the footprint missed due to the typo.

    Each known name is split into ``max_distance + 1`` segments. Any match must contain at least one segment
    unchanged, shifted by at most ``max_distance``. Edit distance is computed only for pairs that share one.
    """
    usage = checkpoint(
        lines.groupBy("ingredient_key").agg(
            *aliased_columns(total_g="sum(greatest(qty_g, 0D))")
        )
    )
    unknown = skew_safe_join(
        usage, factors, {"ingredient_key": "ingredient"}, "anti"
    ).selectExpr("*", f"{normalize_text('ingredient_key')} AS typed")
    known = factors.selectExpr(
        "ingredient AS suggestion",
        "co2e_per_kg",
        f"{normalize_text('ingredient')} AS known",
    )

    explode_segments_sql = f"explode(sequence(0, {max_distance})) AS piece_no"
    start, end = (
        f"({index_sql} * known_length div {max_distance + 1})"
        for index_sql in ("piece_no", "(piece_no + 1)")
    )
    segments = known.selectExpr(
        "*", "length(known) AS known_length", explode_segments_sql
    ).selectExpr("*", f"substr(known, {start} + 1, {end} - {start}) AS piece")
    probes = (
        unknown.selectExpr(
            "*", f"explode(sequence(-{max_distance}, {max_distance})) AS excess"
        )
        .selectExpr("*", f"explode(sequence(-{max_distance}, {max_distance})) AS shift")
        .where(f"abs(shift) + abs(excess - shift) <= {max_distance}")
        .selectExpr("*", "length(typed) - excess AS known_length", explode_segments_sql)
        .where(f"{start} + shift >= 0")
        .selectExpr(
            "*", f"substr(typed, {start} + shift + 1, {end} - {start}) AS piece"
        )
    )
    matches = (
        probes.join(segments, ["known_length", "piece_no", "piece"])
        .selectExpr(
            "ingredient_key",
            "total_g",
            "suggestion",
            "co2e_per_kg",
            "levenshtein(typed, known) AS distance",
        )
        .where(f"distance <= {max_distance}")
    )
    matches_by_distance = matches.groupBy("ingredient_key", "distance").agg(
        *aliased_columns(
            n_tied="count(DISTINCT suggestion)",
            best="min(struct(suggestion, total_g / 1000D * nanvl(co2e_per_kg, 0D) + 0D AS missed_co2e_kg))",
        )
    )
    best_matches = matches_by_distance.groupBy("ingredient_key").agg(
        *aliased_columns(match="min(struct(distance, n_tied, best))")
    )
    return best_matches.selectExpr(
        "ingredient_key",
        "match.best.suggestion",
        "bigint(match.distance) AS distance",
        "match.n_tied",
        "match.best.missed_co2e_kg",
    )


def ingredient_spelling_groups(
    dishes: DataFrame, prices: DataFrame, min_length: int = 5
) -> DataFrame:
    """Map each normalized spelling to the most frequent spelling in its group, the ``standard``.

    Groups are the connected components of spellings linked by single edits. Spellings shorter than
    ``min_length`` remain singletons, since one edit to a short name usually gives a different word.
    """
    recipe_names = explode_slots(
        deduplicate_recipes(dishes, STORED_SLOTS), STORED_SLOTS
    ).selectExpr("ingredient")
    price_list_names = (
        prices.selectExpr("price_list_id", "row_no", "ingredient")
        .distinct()
        .selectExpr("ingredient")
    )
    raw_name_counts = (
        recipe_names.union(price_list_names)
        .groupBy("ingredient")
        .agg(*aliased_columns(n_uses="count(*)"))
    )
    spellings = raw_name_counts.groupBy(
        *aliased_columns(spelling=normalize_text("ingredient"))
    ).agg(*aliased_columns(n_uses="sum(n_uses)"))
    spellings = stored_copy(
        spellings.selectExpr("*", "monotonically_increasing_id() AS id")
    )
    spellings = spellings.where("spelling IS NOT NULL")

    edges = _find_single_edit_edges(
        spellings.where(f"length(spelling) >= {min_length}")
    )
    members = with_component(spellings, "id", edges, "group_id")
    groups = members.groupBy("group_id").agg(
        *aliased_columns(
            standard="min(struct(-n_uses, spelling)).spelling", group_size="count(*)"
        )
    )
    return skew_safe_join(members, groups, ["group_id"]).selectExpr(
        "spelling", "n_uses", "standard", "group_size"
    )


def _find_single_edit_edges(spellings: DataFrame) -> DataFrame:
    """Return enough edges to connect all spellings at edit distance 1, with at most two edges per character.

    Each character is deleted in turn. A variant that equals another spelling indicates a deletion. Spellings that
    share a variant at the same position differ by a substitution; each links only to the lowest ID among them.
    """
    fingerprints = checkpoint(_compute_fingerprints(spellings))
    variants = fingerprints.selectExpr("id", "gap", "rest_0", "rest_1")
    full_fingerprints = fingerprints.where("gap = 0").selectExpr(
        "whole_0 AS rest_0", "whole_1 AS rest_1", "id AS neighbour"
    )
    variant_groups = variants.groupBy("gap", "rest_0", "rest_1").agg(
        *aliased_columns(neighbour="min(id)", n="count(*)")
    )

    deletions = skew_safe_join(
        variants, full_fingerprints, ["rest_0", "rest_1"], "inner"
    )
    substitutions = skew_safe_join(
        variants, variant_groups.where("n > 1"), ["gap", "rest_0", "rest_1"], "inner"
    )
    return deletions.selectExpr("id", "neighbour").union(
        substitutions.selectExpr("id", "neighbour")
    )


def _compute_fingerprints(spellings: DataFrame) -> DataFrame:
    """For each character, fingerprint the full spelling (``whole_*``) and the variant without it (``rest_*``).

    A fingerprint has two 64-bit halves, each the XOR of the hashes of all (character, position) pairs. A deletion
    shifts later characters left by one, so cumulative XORs cover all variants in time linear in the spelling's length.
    """
    full_window = "OVER (PARTITION BY id ORDER BY gap ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    cumulative_window = "OVER (PARTITION BY id ORDER BY gap ROWS UNBOUNDED PRECEDING)"
    fingerprint_exprs = []
    for half in (0, 1):
        char_hash = f"xxhash64({half}, letter, gap)"
        shifted_hash = f"xxhash64({half}, letter, gap - 1)"
        fingerprint_exprs += [
            f"bit_xor({char_hash}) {full_window} AS whole_{half}",
            f"bit_xor({shifted_hash}) {full_window} ^ bit_xor({char_hash} ^ {shifted_hash}) {cumulative_window} ^ {char_hash} AS rest_{half}",
        ]
    characters = spread(spellings, "id").selectExpr(
        "id", "posexplode(split(spelling, '')) AS (gap, letter)"
    )
    return characters.selectExpr("id", "gap", *fingerprint_exprs)
