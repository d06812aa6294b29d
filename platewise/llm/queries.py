"""Queries that run the corpus operators on the tables in ``data_dir``. Those that write files accept ``out_dir``."""

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.columns import literal
from platewise.llm import quality_rules, url_filter
from platewise.llm.corpus import Corpus
from platewise.llm.decontamination import with_contamination
from platewise.llm.filter_audit import audit_filters
from platewise.llm.jaccard_join import near_duplicate_components
from platewise.llm.language_id import fit_language_model, with_language
from platewise.llm.lexical_search import search
from platewise.llm.main_text import with_main_text
from platewise.llm.measurements import with_measurements
from platewise.llm.mixing import MixtureConfig, with_copy_counts
from platewise.llm.quality_classifier import fit_quality_model, with_quality_score
from platewise.llm.secret_ledger import BASE_RULES, SecretLedger
from platewise.llm.stages import StageTables
from platewise.llm.token_store import read_token_store, write_token_store
from platewise.llm.url_filter import ALLOW, BLOCK, UrlRule
from platewise.llm.web_archive import WebArchive, with_capture_history
from platewise.scaling.checkpoints import new_checkpoint_path, stored_copy
from platewise.scaling.joins import skew_safe_join

DEFAULT_MIXTURE = MixtureConfig(weights=(5, 2, 1), scale=1.5, max_copies=2)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SITE_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus and flagging the rest as held out."""
    docs_df = Corpus(spark, data_dir).documents.select("doc_id", "text", "lang")
    held_out_expr = _in_fold(2, of=4)
    predictions_df = with_language(
        docs_df, fit_language_model(docs_df.where(f"NOT {held_out_expr}"))
    )
    n_switches_expr = "greatest(size(lang_runs) - 1, 0) AS n_switches"
    return predictions_df.selectExpr(
        "doc_id", f"{held_out_expr} AS held_out", "lang_pred", "score", n_switches_expr
    )


def token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each document's offset, token count and checksum."""
    return stored_token_digests(Corpus(spark, data_dir).documents, out_dir)


def secret_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Reruns with the same ``out_dir`` are incremental."""
    ledger = SecretLedger(spark, out_dir or new_checkpoint_path(spark, "secret-ledger"))
    findings_df = ledger.with_findings(
        Corpus(spark, data_dir).documents.select("doc_id", "text")
    )

    def format_findings(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"

    kinds = [rule.kind for rule in BASE_RULES]
    base_findings_expr = (
        f"filter(findings, f -> f.kind IN ({', '.join(map(literal, kinds))}))"
    )
    count_exprs = [
        f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
        for kind in kinds
    ]
    digest_expr = f"sha2({format_findings(base_findings_expr)}, 256) AS base_sha256"
    return findings_df.selectExpr(
        "doc_id", *count_exprs, digest_expr, f"{format_findings('findings')} AS spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document, with its source's size and target."""
    mixture_df = with_copy_counts(
        Corpus(spark, data_dir).documents.select("doc_id", "text", "source"),
        DEFAULT_MIXTURE,
    )
    return mixture_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on two thirds of the labels and flagging the rest as held out."""
    corpus = Corpus(spark, data_dir)
    held_out_expr = _in_fold(1, of=3)
    measurements_df = stored_copy(
        with_measurements(corpus.documents.select("doc_id", "text")).drop("text")
    )
    scored_df = with_quality_score(
        measurements_df,
        fit_quality_model(measurements_df, corpus.labels.where(f"NOT {held_out_expr}")),
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each document's rule failures and its result under the minimal and standard policies."""
    ledger_df = _get_or_create_rule_ledger(Corpus(spark, data_dir).documents, out_dir)
    return quality_rules.apply_policy(
        ledger_df, quality_rules.STANDARD_POLICY
    ).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            f"NOT ({quality_rules.MINIMAL_POLICY.keeps}) AS base_failed",
            "kept",
            "failed_bits",
            "policy",
        ),
    )


def rule_ablations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each rule in each quality policy, count the documents that fail it and those that fail only that rule.

    Pass the ``out_dir`` used for ``quality_verdicts`` to reuse its ledger without reading any text.
    """
    return quality_rules.compute_ablations(
        _get_or_create_rule_ledger(Corpus(spark, data_dir).documents, out_dir)
    )


def web_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read each record back through the merged index, and resolve revisit records."""
    archive = WebArchive(spark, out_dir or new_checkpoint_path(spark, "web-archive"))
    archive.write(Corpus(spark, data_dir).pages)
    payload_exprs = [
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    ]
    capture_cols = ["page_id", "record_type", "url_key", "timestamp", "position"]
    records_df = archive.with_records(archive.captures())
    records_df = stored_copy(
        records_df.selectExpr(
            *capture_cols,
            "coalesce(refers_to_record, record_id) AS response",
            *payload_exprs,
        )
    )

    responses_df = records_df.where("record_type = 'response'")
    responses_df = responses_df.selectExpr(
        "response", "page_id AS response_page", "payload_bytes", "payload_digest"
    )
    return skew_safe_join(
        with_capture_history(records_df.select(*capture_cols, "response")),
        responses_df.distinct(),
        ["response"],
    ).selectExpr(
        *("page_id", "payload_bytes", "payload_digest", "record_type"),
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
        *("url_key", "timestamp", "position", "capture_no", "n_captures"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicate_components(Corpus(spark, data_dir).documents)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages_df = with_main_text(
        Corpus(spark, data_dir).pages.select("page_id", "url", "html")
    )
    return pages_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching benchmark items."""
    corpus = Corpus(spark, data_dir)
    contamination_df = with_contamination(
        corpus.documents.select("doc_id", "text"), corpus.benchmark
    )
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ',')"
    digest_expr = f"sha2({item_ids_expr}, 256) AS items_sha256"
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        digest_expr,
        "contaminated",
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 for each benchmark item. This also detects paraphrased contamination."""
    corpus = Corpus(spark, data_dir)
    return search(corpus.documents, corpus.benchmark)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five filters removes per source, for all 120 filter orderings."""
    corpus = Corpus(spark, data_dir)
    return audit_filters(corpus.documents, corpus.labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using the site rules, falling back to a classifier trained on unwanted hosts."""
    pages_df = Corpus(spark, data_dir).pages
    tokens_df = url_filter.tokenize_urls(
        pages_df, url_filter.build_page_lexicon(pages_df)
    )
    model = url_filter.fit_url_model(tokens_df, url_filter.weak_labels(tokens_df))
    verdicts_df = url_filter.with_verdicts(
        pages_df.select("page_id", "url"), tokens_df, model, SITE_RULES
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def stored_token_digests(docs_df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Run the ``token_ids`` query on any DataFrame of documents."""
    spark = docs_df.sparkSession
    store_dir = out_dir or new_checkpoint_path(spark, "token-store")
    write_token_store(
        docs_df, store_dir, get_tokenizer_path(), END_OF_DOCUMENT, by_word=True
    )
    return read_token_store(spark, store_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def get_tokenizer_path() -> str:
    """Return the path to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)
    if "TOKENIZER_DIR" not in os.environ or not os.path.isfile(path):
        raise FileNotFoundError(
            f"Set TOKENIZER_DIR to a folder that holds {TOKENIZER_FILE}."
        )
    return path


def load_duckdb_sql(name: str) -> str:
    """Load the DuckDB SQL for the named query. The SQL expects views over tables with unique ids."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )


def _get_or_create_rule_ledger(docs_df: DataFrame, ledger_dir: str | None) -> DataFrame:
    """Return the ledger in ``ledger_dir``, evaluating the rules only if no complete ledger exists there."""
    tables = StageTables(
        ledger_dir or new_checkpoint_path(docs_df.sparkSession, "rule-ledger"), docs_df
    )
    return tables.table(
        "ledger",
        lambda _: quality_rules.rule_ledger(docs_df.select("doc_id", "text")).drop(
            "text"
        ),
    )


def _in_fold(fold: int, of: int) -> str:
    """Return a SQL predicate for whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids never match."""
    return f"(crc32(binary(string(doc_id))) % {of} <=> {fold})"
