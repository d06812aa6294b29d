"""URL filtering with explicit allow/block rules, falling back to a classifier over the words in the URL.

Names like ``bestonlinecasino`` reveal a site's content. Each run of letters in the host or path is segmented into
words and scored with multinomial naive Bayes. All counts and weights are joined as DataFrames, never collected.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, col, lit

from platewise.functions.columns import double, literal, aliased_columns
from platewise.llm.expressions import ascii_lower, matches, unique_column_name
from platewise.llm.segmentation import LETTERS, segment_names, word_counts
from platewise.scaling.checkpoints import Steps, stored_copy
from platewise.scaling.joins import broadcast_if_small, skew_safe_join

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, pornography, drug sales, spam, tracking or piracy.
UNWANTED_WORDS = """
    bets betting blackjack casino gambling jackpot lottery poker roulette slots
    adult escort porn porno xxx
    cialis pills viagra
    spam phishing
    ads adserver
    keygen torrent warez
""".split()

# Weights and counts are fixed-point integers (millionths), so sums do not depend on summation order.
_UNITS_PER_NAT = _UNITS_PER_SITE = 10**6
_HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")
_UNESCAPED_PERCENT = literal("%(?![0-9A-Fa-f]{2})")
# DNS labels are limited to 63 characters.
_PUNYCODE_LABEL = re.compile(r"(?<![a-z0-9-])xn--([a-z0-9-]{1,59})(?![a-z0-9-])")
_ADDRESS = "unhex(md5(concat(host, path)))"
_SITE_AND_ADDRESS = "xxhash64(host) AS site", f"{_ADDRESS} AS address"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK}.")

    @property
    def name(self) -> str:
        """The host and path, e.g. ``example.com/en/``."""
        return self.host + self.path

    @property
    def fits(self) -> str:
        """A SQL predicate on ``host`` and ``path`` that is true when the rule matches."""
        return f"endswith(concat('.', host), {literal('.' + self.host)}) AND startswith(path, {literal(self.path)})"


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier: the prior log odds of blocking and a table of the ``weight`` each ``token`` adds."""

    prior: float
    weights: DataFrame


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` columns parsed from ``url``.

    ``host`` runs from the first ``://`` to the next ``/``, ``?`` or ``#``, includes any port and is ASCII-lowercased.
    ``path`` runs from there to the next ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``.
    """
    host, path = (
        f"regexp_extract(coalesce(string(url), ''), {_HOST_AND_PATH}, {group})"
        for group in (1, 2)
    )
    return urls.withColumns({"host": F.expr(ascii_lower(host)), "path": F.expr(path)})


def build_page_lexicon(
    pages: DataFrame, extra_words: Iterable[str] = UNWANTED_WORDS
) -> DataFrame:
    """Build word counts for segmentation from each page's ``html``, with tags stripped.

    Hyphen-delimited words in ``url`` are also counted, and each of ``extra_words`` is counted once.
    """
    hyphenated_words = matches(
        "coalesce(url, '')", r"(?<!\p{L})\p{L}++(?=-)|(?<=-)\p{L}+"
    )
    text_expr = f"concat_ws(' ', regexp_replace(html, '<[^<>]*+>', ' '), {hyphenated_words}) AS text"
    extra_words_df = pages.sparkSession.range(1, numPartitions=1).select(
        lit(" ".join(extra_words))
    )
    return stored_copy(word_counts(pages.selectExpr(text_expr).union(extra_words_df)))


def tokenize_urls(urls: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per word of each distinct host and path. ``site`` hashes the host; ``address`` hashes both.

    ``token`` is the ``word`` prefixed with its ``field``, e.g. ``host:casino``, since a news site may have the same
    word in a path. Percent escapes and Punycode are decoded first so that they cannot obfuscate words. Invalid
    encodings are left as is.
    """
    distinct_urls = (
        with_host_and_path(urls.select("url")).select("host", "path").distinct()
    )
    decoded_host = arrow_udf(_decode_punycode_hosts, "string")(
        F.expr(ascii_lower(_percent_decode("host")))
    )
    fields_expr = f"explode(map('host', shown_host, 'path', {_percent_decode('path')})) AS (field, text)"
    fields = distinct_urls.withColumn("shown_host", decoded_host).selectExpr(
        *_SITE_AND_ADDRESS, fields_expr
    )
    names = fields.selectExpr(
        "site",
        "address",
        "field",
        f"explode({matches('lower(text)', LETTERS)}) AS name",
    )
    with Steps(urls.sparkSession) as steps:
        names = steps.store(names)
        segmented = skew_safe_join(
            names, steps.store(segment_names(names, lexicon)), ["name"], "inner"
        )
        words = segmented.selectExpr(
            "site", "address", "field", "explode(words) AS word"
        )
        return stored_copy(words.selectExpr("*", "concat(field, ':', word) AS token"))


def labels_from_examples(examples: DataFrame) -> DataFrame:
    """Aggregate labeled URLs by ``site`` and ``address``. An address is ``blocked`` if any of its examples is."""
    labeled = with_host_and_path(
        examples.select("url", "blocked").where("blocked IS NOT NULL")
    )
    return (
        labeled.selectExpr(*_SITE_AND_ADDRESS, "blocked")
        .groupBy("site", "address")
        .agg(*aliased_columns(blocked="any(blocked)"))
    )


def weak_labels(
    words: DataFrame, unwanted: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Generate heuristic labels: an ``address`` in ``words`` is ``blocked`` if its host has an unwanted word."""
    is_unwanted = (col("field") == "host") & col("word").isin(list(unwanted))
    return words.groupBy("site", "address").agg(bool_or(is_unwanted).alias("blocked"))


def fit_url_model(
    words: DataFrame, labels: DataFrame, smoothing: float = 1.0
) -> UrlModel:
    """Fit multinomial naive Bayes on the ``tokenize_urls`` output of all labeled addresses.

    Addresses with the same site and class together count as one example. Otherwise a single large site would bias
    every word it uses, including its top-level domain.

    Each token's pseudo-count equals ``smoothing`` average addresses and is split between the classes in proportion
    to their sizes. An equal split would bias every rare word towards the minority class. If there are no blocked
    examples, nothing is blocked.
    """
    with Steps(words.sparkSession) as steps:
        labels = steps.store(labels)
        sites = steps.store(
            labels.groupBy("site", "blocked").agg(
                *aliased_columns(n_addresses="count(*)")
            )
        )
        prior_odds = "(count_if(blocked) + 1) / (count_if(NOT blocked) + 1)"
        prior, avg_site_size = sites.selectExpr(
            f"ln({prior_odds})", "coalesce(avg(n_addresses), 1)"
        ).first()

        labeled_words = words.join(labels.drop("site"), "address")
        site_counts = labeled_words.groupBy("site", "blocked", "token").agg(
            *aliased_columns(n_uses="count(*)")
        )
        normalized_expr = (
            f"bigint(round({_UNITS_PER_SITE}D * n_uses / n_addresses)) AS n"
        )
        class_aggs = {
            "n_blocked": "sum(if(blocked, n, 0))",
            "n_allowed": "sum(if(blocked, 0, n))",
        }
        normalized_counts = skew_safe_join(
            site_counts, sites, ["site", "blocked"], "inner"
        ).selectExpr("token", "blocked", normalized_expr)
        token_counts = steps.store(
            normalized_counts.groupBy("token").agg(*aliased_columns(**class_aggs))
        )

        class_totals = token_counts.selectExpr(
            *(f"greatest(sum({count_col}), 1)" for count_col in class_aggs)
        ).first()
        smoothing_term = double(
            smoothing * _UNITS_PER_SITE / avg_site_size / sum(class_totals)
        )
        p_blocked, p_allowed = (
            f"{count_col} / {total}D + {smoothing_term}"
            for count_col, total in zip(class_aggs, class_totals)
        )
        weight_expr = f"bigint(round({_UNITS_PER_NAT} * ln(({p_blocked}) / ({p_allowed})))) AS weight"
        return UrlModel(
            prior, stored_copy(token_counts.selectExpr("token", weight_expr))
        )


def with_verdicts(
    urls: DataFrame, words: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``block_score``, ``rule`` and ``verdict``, given these URLs' ``tokenize_urls`` output.

    ``block_score`` is the predicted probability that the URL is unwanted; out-of-vocabulary words are ignored. The
    longest matching rule determines the verdict, with ties broken by the longer host and then by rule order. If no
    rule matches, ``rule`` is null and a score above 0.5 blocks the URL. Null, empty and malformed URLs have no words
    and get the prior. All rows are preserved, including duplicates, and empty input produces empty output. Other
    columns pass through unless an output column has the same name.
    """
    address_col, evidence_col, rule_col = (
        unique_column_name(urls, name) for name in ("address", "evidence", "chosen")
    )
    weights_by_address = skew_safe_join(
        words, model.weights, ["token"], "inner"
    ).groupBy(col("address").alias(address_col))
    evidence_df = broadcast_if_small(
        stored_copy(weights_by_address.agg(F.sum("weight").alias(evidence_col)))
    )

    null_rule = "CAST(NULL AS STRUCT<name: STRING, verdict: STRING>)"
    rule_exprs = [
        f"if({rule.fits}, named_struct('name', {literal(rule.name)}, 'verdict', '{rule.verdict}'), NULL)"
        for rule in sorted(rules, key=lambda rule: (-len(rule.name), -len(rule.host)))
    ]
    temp_columns = {
        address_col: F.expr(_ADDRESS),
        rule_col: F.expr(f"coalesce({', '.join([*rule_exprs, null_rule])})"),
    }
    log_odds = (
        f"({double(model.prior)} + coalesce({evidence_col}, 0) / {_UNITS_PER_NAT}D)"
    )
    output_columns = {
        "block_score": F.expr(f"1 / (1 + exp(-{log_odds}))"),
        "rule": F.expr(f"{rule_col}.name"),
        "verdict": F.expr(
            f"coalesce({rule_col}.verdict, if({log_odds} > 0, '{BLOCK}', '{ALLOW}'))"
        ),
    }
    scored = skew_safe_join(
        with_host_and_path(urls).withColumns(temp_columns), evidence_df, [address_col]
    )
    return scored.withColumns(output_columns).drop(address_col, evidence_col, rule_col)


def _percent_decode(expr: str) -> str:
    return f"url_decode(regexp_replace({expr}, {_UNESCAPED_PERCENT}, '%25'))"


def _decode_punycode_hosts(hosts: pa.Array) -> pa.Array:
    """Decode the Punycode labels in each host, processing each distinct host once per batch."""
    dict_encoded = hosts.dictionary_encode()
    decoded = [
        _PUNYCODE_LABEL.sub(_decode_punycode_label, host)
        for host in dict_encoded.dictionary.to_pylist()
    ]
    return pa.array(decoded, pa.string()).take(dict_encoded.indices)


def _decode_punycode_label(label: re.Match) -> str:
    try:
        # Punycode can decode to lone surrogates, which only raise an error when encoded as UTF-8.
        return label[1].encode().decode("punycode").encode().decode()
    except UnicodeError:
        return label[0]
