"""Test fuzzy name matching and menu similarity against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from platewise.operators import menu_similarity
from platewise.scaling.checkpoints import stored_copy
from tests.support.awkward import frame
from tests.support.compare import assert_same_rows, running
from tests.support.plain import (
    find_connected_components,
    edit_distance,
    fold,
    group_records,
)


@running("match_unknown_ingredients", "small", "awkward")
def test_unknown_ingredient_suggestions_match_brute_force(outcome):
    factors = {
        row["ingredient"]: row["co2e_per_kg"]
        for row in outcome.stored("carbon_factors")
    }
    expected = []
    for (key,), lines in group_records(
        outcome.stated("recipe_lines"), "ingredient_key"
    ).items():
        if key in factors or not fold(key):
            continue
        candidates = (
            name for name in factors if len(set(fold(name)) ^ set(fold(key))) <= 4
        )
        distances = sorted(
            (edit_distance(fold(key), fold(name)), name) for name in candidates
        )
        if distances and distances[0][0] <= 2:
            distance, name = distances[0]
            uncounted_co2e = (
                sum(max(line["qty_g"], 0) for line in lines) / 1000 * factors[name]
            )
            expected.append(
                (
                    key,
                    name,
                    distance,
                    sum(other == distance for other, _ in distances),
                    uncounted_co2e,
                )
            )
    assert expected
    assert_same_rows(outcome.rows, expected)


@running("ingredient_spelling_groups", "small", "awkward")
def test_spelling_groups_match_brute_force(outcome):
    dishes = group_records(outcome.stored("dishes"), "menu_id", "row_no").values()
    prices = group_records(outcome.stored("prices"), "price_list_id", "row_no").values()
    ingredients = [
        duplicates[0][f"ingredient_{slot}"]
        for duplicates in dishes
        for slot in (1, 2, 3, 4)
    ]
    counts = Counter(
        filter(
            None,
            map(
                fold,
                ingredients + [duplicates[0]["ingredient"] for duplicates in prices],
            ),
        )
    )

    pairs = combinations([spelling for spelling in counts if len(spelling) >= 5], 2)
    groups = find_connected_components(
        counts,
        [
            (a, b)
            for a, b in pairs
            if len(set(a) ^ set(b)) <= 2 and edit_distance(a, b) == 1
        ],
    )
    expected = [
        (
            spelling,
            counts[spelling],
            min(group, key=lambda member: (-counts[member], member)),
            len(group),
        )
        for spelling, group in groups.items()
    ]
    assert max(map(len, groups.values())) > 2
    assert_same_rows(outcome.rows, expected)


def build_name_token_sets(dishes):
    token_sets = defaultdict(set)
    for menu_id, name in dishes:
        token_sets[menu_id] |= {fold(name)} - {None}
    return token_sets


def find_similar_pairs(token_sets, threshold):
    overlaps = (
        (a, b, len(token_sets[a] & token_sets[b]), len(token_sets[a] | token_sets[b]))
        for a, b in combinations(sorted(token_sets), 2)
    )
    return {
        (a, b, n_shared, n_shared / n_union)
        for a, b, n_shared, n_union in overlaps
        if n_shared and n_shared >= threshold * n_union
    }


def assert_high_recall(actual, expected):
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 0
    assert {pair for pair in expected if pair[3] == 1} <= set(actual)


@running("similar_menus", "medium", "awkward")
def test_similar_menus_has_high_recall(outcome):
    token_sets = build_name_token_sets(
        (dish["menu_id"], dish["dish_name"]) for dish in outcome.stored("dishes")
    )
    assert_high_recall(outcome.rows, find_similar_pairs(token_sets, Fraction(3, 5)))


@pytest.fixture(scope="module")
def drifting_menus():
    """Generate menu revisions of varied sizes near the similarity threshold, plus many near-duplicates with unique specials."""
    rng, menus = random.Random(3), []
    for size in (1, 2, 3, 4, 5, 9, 20, 45, 190, 205, 260, 950, 1900):
        names = set(rng.sample(range(3 * size), size))
        for _ in range(14):
            menus.append(sorted(names))
            names = names ^ set(
                rng.sample(range(3 * size), rng.randint(0, size // 4 + 1))
            )
    menus += [
        [
            *range(900, 908),
            *(f"special {copy_index} {n}" for n in range(copy_index % 4)),
        ]
        for copy_index in range(80)
    ]
    return [
        (menu_id, f"dish {name}")
        for menu_id, names in enumerate(rng.sample(menus, len(menus)))
        for name in names
    ]


def test_menu_families_finds_all_similarity_edges(spark, drifting_menus):
    token_sets = build_name_token_sets(drifting_menus)
    edges = [pair[:2] for pair in find_similar_pairs(token_sets, Fraction(4, 5))]
    degree = Counter(menu_id for edge in edges for menu_id in edge)
    expected = [
        (menu_id, min(family), len(family), degree[menu_id])
        for menu_id, family in find_connected_components(token_sets, edges).items()
    ]

    families_df = menu_similarity.menu_families(
        frame(spark, "menu_id BIGINT, dish_name STRING", drifting_menus)
    )
    assert_same_rows(families_df.collect(), expected)


def test_jaccard_similarity_is_exact_for_near_duplicate_menus(spark, drifting_menus):
    pairs_df = menu_similarity.similar_menus(
        frame(spark, "menu_id BIGINT, dish_name STRING", drifting_menus)
    )
    assert_high_recall(
        list(map(tuple, pairs_df.collect())),
        find_similar_pairs(build_name_token_sets(drifting_menus), Fraction(3, 5)),
    )


def test_near_duplicate_edges_are_counted_without_being_materialized(
    spark, monkeypatch
):
    omissions = random.Random(4).sample(list(combinations(range(30), 2)), 400)
    dishes = [
        (menu, f"dish {n}")
        for menu, omitted in enumerate(omissions)
        for n in range(30)
        if n not in omitted
    ]
    session, materialized_dfs = spark.newSession(), []

    def stored_copy_spy(df):
        materialized_dfs.append(materialized_df := stored_copy(df))
        return materialized_df

    monkeypatch.setattr(menu_similarity, "stored_copy", stored_copy_spy)
    families_df = menu_similarity.menu_families(
        frame(session, "menu_id BIGINT, dish_name STRING", dishes)
    )
    assert_same_rows(
        families_df.collect(), [(menu_id, 0, 400, 399) for menu_id in range(400)]
    )
    assert (
        max(df.count() for df in materialized_dfs if df.sparkSession is session)
        <= len(dishes)
        < 400 * 399 / 2
    )
