"""Test quality metrics, policies and ablations against pure-Python reference implementations."""

import random
import re
from collections import Counter
from functools import reduce
from operator import and_

import pytest

from platewise.llm import queries
from platewise.llm.quality_rules import (
    MINIMAL_POLICY,
    POLICIES,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Rule,
    compute_ablations,
    apply_policy,
    rule_ledger,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_rows

CLEAN_TEXT = generate_text("clean", 80)

# Synthetic low-quality texts, each keyed by the name of a rule it fails.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text("short", 19),
    "repeated_passages": f"{CLEAN_TEXT} {generate_text('twice', 20)} {generate_text('twice', 20)}",
    "repeated_lines": "\n".join([CLEAN_TEXT, *[generate_text("line", 9)] * 3])
    + f"\n{generate_text('line', 9)}",
    "many_symbols": CLEAN_TEXT.replace(" ", " | "),
    "few_letters": " ".join(map(str, range(1000, 1080))),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "many_exclamations": CLEAN_TEXT.replace(" ", "! "),
    "short_words": " ".join(CLEAN_TEXT.replace(" ", "")),
    "long_words": CLEAN_TEXT.replace(" ", "ischlichkeit "),
    "mostly_bullets": "- " + CLEAN_TEXT.replace(". ", "\n • "),
    "many_ellipses": CLEAN_TEXT.replace(". ", "… \n"),
    "under_fifty_words": generate_text("brief", 49),
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("ledger") / "table")
    rule_ledger(
        documents(
            spark,
            [
                *enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]),
                *make_edge_case_rows(),
            ],
        )
    ).drop("text").write.parquet(path)
    return spark.read.parquet(path)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(8)
        }
    )
    metrics = (
        len("".join(words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        len(words),
        *metrics,
        n_repeated_words,
        len(words) < 20 or 100 * n_repeated_words > 30 * len(words),
    )


def test_base_metrics_match_reference(spark, corpus):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "a\r\n",
        "\n",
        " \n",
        "é🌶\t",
        "<#> ",
        "x\xa0y ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 10)], k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    boundary_text = (
        f"{generate_text('x', 15)} {generate_text('y', 70)} {generate_text('x', 15)}"
    )
    rows = [
        *enumerate([*texts, *LOW_QUALITY_TEXTS.values(), boundary_text]),
        *make_edge_case_rows(),
    ]

    actual = queries.quality_verdicts(spark, corpus(documents=rows)).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [reference_quality_metrics(*row[:2]) for row in rows],
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_each_rule_flags_its_low_quality_text_and_passes_clean_text(ledger):
    failed_bits = dict(
        ledger.where("doc_id < 900").select("doc_id", "failed_bits").collect()
    )
    assert [
        rule.name for index, rule in enumerate(RULES) if failed_bits[index] & rule.mask
    ] == list(LOW_QUALITY_TEXTS)
    assert failed_bits[len(LOW_QUALITY_TEXTS)] == 0


def test_policies_require_only_stored_bitmasks(ledger):
    bitmasks_df = ledger.where("doc_id < 900").select(
        "doc_id", "failed_bits", "checked_bits", "kept"
    )
    kept_ids = [
        sorted(
            row.doc_id for row in apply_policy(bitmasks_df, p).where("kept").collect()
        )
        for p in (STANDARD_POLICY, STRICT_POLICY)
    ]
    assert kept_ids == [[11, 12], [12]]


def test_ablations_match_leave_one_rule_out_reference(ledger):
    rows, expected = ledger.collect(), []
    for policy in POLICIES:
        kept_rows = [row for row in rows if not row.failed_bits & policy.mask]
        for rule in policy.rules:
            other_rules_mask = policy.mask - rule.mask
            failure_masks = [
                row.failed_bits & other_rules_mask
                for row in rows
                if row.failed_bits & rule.mask
            ]
            recovered_word_counts = [
                row.n_words
                for row in rows
                if not row.failed_bits & other_rules_mask and row not in kept_rows
            ]
            implied_mask = reduce(and_, failure_masks) if failure_masks else None
            expected.append(
                (
                    policy.version,
                    rule.name,
                    len(kept_rows),
                    len(failure_masks),
                    len(recovered_word_counts),
                    sum(recovered_word_counts),
                    implied_mask,
                )
            )
    assert_same_rows(compute_ablations(ledger).collect(), expected)


def test_rejects_unevaluated_policy_rules_and_duplicate_rule_bits(spark):
    minimal_ledger = rule_ledger(
        documents(spark, [(1, CLEAN_TEXT)]), MINIMAL_POLICY.rules
    )
    assert apply_policy(minimal_ledger, MINIMAL_POLICY).first().kept
    with pytest.raises(Exception, match="lacks rules of policy standard-1"):
        apply_policy(minimal_ledger, STANDARD_POLICY).collect()
    with pytest.raises(ValueError, match="bit of its own"):
        rule_ledger(minimal_ledger, [*RULES, Rule(0, "again", "true")])


def test_policy_filter_computes_metrics_once_without_python_udf_or_shuffle(
    spark, corpus
):
    docs = spark.read.parquet(f"{corpus()}/documents.parquet")
    plan = get_executed_plan(apply_policy(rule_ledger(docs)).where("kept"))
    assert plan.count("regexp_replace") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert queries.quality_verdicts(spark, corpus()).collect() == []
    assert queries.rule_ablations(spark, corpus()).collect() == []


def test_ablations_reuse_stored_ledger_without_reading_text(
    spark, corpus, tmp_path, monkeypatch
):
    data_dir = corpus(
        documents=list(enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]))
    )
    out_dir = f"{tmp_path}/ledger"
    n_kept = queries.quality_verdicts(spark, data_dir, out_dir).where("kept").count()
    monkeypatch.delattr("platewise.llm.quality_rules.rule_ledger")
    ablations_df = queries.rule_ablations(spark, data_dir, out_dir)

    assert {
        row.n_kept
        for row in ablations_df.collect()
        if row.policy == STANDARD_POLICY.version
    } == {n_kept}
    assert all("/ledger/" in file for file in ablations_df.inputFiles())
    with pytest.raises(FileExistsError, match="same input"):
        queries.rule_ablations(spark, corpus(documents=[(1, CLEAN_TEXT)]), out_dir)
