"""Test the filter audit against a brute-force reference that applies the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from platewise.llm import queries
from platewise.llm.filter_audit import Filter, audit_filters
from tests.llm.support import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    with_conflicting_columns,
    split_words,
)
from tests.support.awkward import frame
from tests.support.compare import assert_same_rows


def make_numbered_text(n_words, n_distinct, prefix="w"):
    return " ".join(f"{prefix}{i % n_distinct}" for i in range(n_words))


def generate_texts_for_all_masks():
    for n_words in (49, 50):
        for n_distinct in (20, 50):
            for prefix in "wW":
                yield from (
                    make_numbered_text(n_words, n_distinct, prefix) + suffix
                    for suffix in ("", "|")
                )


def get_failed_rules(doc_id, text, rows):
    text, words = text or "", split_words(text)
    same_text_ids = [
        row[0] for row in rows if (row[1] or "") == text and row[0] is not None
    ]
    conditions = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": any(doc_id is None or other_id < doc_id for other_id in same_text_ids),
    }
    return {rule_id for rule_id, fails in conditions.items() if fails}


def reference_audit(rows, labels):
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} - {None}
        for column in (1, 2)
    )
    for source in {row[3] or "" for row in rows}:
        docs = [
            (row[0], get_failed_rules(*row[:2], rows))
            for row in rows
            if (row[3] or "") == source
        ]
        steps, shapley = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, rule_id in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if rule_id in failed]
                remaining = [doc for doc in remaining if rule_id not in doc[1]]
                n_redundant = sum(rule_id in failed for _, failed in docs) - len(
                    removed
                )
                n_unique = sum(failed == {rule_id} for _, failed in docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id in removed)
                    for ids in (good_ids, toxic_ids)
                ]
                steps.append(
                    (
                        source,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        n_redundant,
                        n_unique,
                        *removed_by_label,
                        rule_id,
                    )
                )
                shapley[rule_id] += len(removed)
        yield from ((*counts, shapley[rule_id], rule_id) for *counts, rule_id in steps)


@pytest.mark.parametrize("session", ["spark", "as_if_huge"])
def test_matches_reference_for_every_filter_order_and_source(request, session, corpus):
    rng = random.Random(3)
    boundary_texts = [
        make_numbered_text(100, 65),
        make_numbered_text(100, 64),
        "A" + "é" * 19,
        "A" + "🌶" * 18,
        "É" * 9,
        *"#$%&*|+",
    ]
    texts = [*generate_texts_for_all_masks(), *boundary_texts] * 3
    rows = [
        (doc_id, text, None, rng.choice(["hot", "hot", "cold", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        *make_edge_case_rows(),
        (999, make_numbered_text(60, 60), None, "spotless"),
    ]
    rows = rng.sample(rows, len(rows))
    labels = [
        (rng.choice(rows)[0], rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for _ in range(90)
    ]
    labels += [(None, 1, 1), (12345, 1, 1)]
    assert len({frozenset(get_failed_rules(*row[:2], rows)) for row in rows}) == 32

    actual = queries.filter_interactions(
        request.getfixturevalue(session), corpus(documents=rows, labels=labels)
    )
    assert_same_rows(actual.collect(), reference_audit(rows, labels))
    assert not re.search("Python|Cartesian|NestedLoop", get_executed_plan(actual))


def test_supports_custom_filters_and_grouping_with_conflicting_columns(spark):
    docs = documents(
        spark, [(1, "a", "en"), (2, "a b", "en"), (3, "b", "en"), (4, "b c", "en")]
    )
    labels = with_conflicting_columns(
        frame(spark, LABELS_SCHEMA, [(1, 1, 0), (3, 0, 1)])
    )
    filters = [
        Filter("s", "size(words) < 2"),
        Filter("a", "nullif(text LIKE 'a%', false)"),
    ]
    assert_same_rows(
        audit_filters(docs, labels, filters, part="upper(lang)").collect(),
        [
            ("EN", "sa", 1, 2, 2, 0, 1, 1, 1, 3, "s"),
            ("EN", "sa", 2, 1, 1, 1, 1, 0, 0, 3, "a"),
            ("EN", "as", 1, 2, 2, 0, 1, 1, 0, 3, "a"),
            ("EN", "as", 2, 1, 1, 1, 1, 0, 1, 3, "s"),
        ],
    )
    with pytest.raises(ValueError, match="letter of its own"):
        audit_filters(docs, labels, filters * 2)


def test_handles_empty_tables(spark, corpus):
    assert (
        queries.filter_interactions(spark, corpus(labels=[(1, 1, 1)])).collect() == []
    )
    rows = [(1, None, None, None)]
    assert_same_rows(
        queries.filter_interactions(spark, corpus(documents=rows)).collect(),
        reference_audit(rows, []),
    )
