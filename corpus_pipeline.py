"""Pipeline from raw documents to training tokens: language filtering, deduplication, decontamination, mixing, tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every stage except the last
returns only the columns of the ``documents`` table. All stages accept empty input.
"""

import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from platewise.llm.corpus import DOCUMENT_COLUMNS, Corpus
from platewise.llm.decontamination import with_contamination
from platewise.llm.jaccard_join import drop_near_duplicates
from platewise.llm.language_id import fit_language_model, with_language
from platewise.llm.mixing import mix
from platewise.llm.queries import (
    DEFAULT_MIXTURE,
    stored_token_digests,
    get_tokenizer_path,
)
from platewise.llm.stages import StageTables
from platewise.scaling.checkpoints import new_checkpoint_path

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and keep documents with at least half their words in one language.

    Null texts and texts with no letters are dropped. If no document is labelled, that is the only filter applied.
    Duplicate rows are preserved.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return (
        with_language(docs, model)
        .where(f"score >= {MIN_LANGUAGE_SHARE}")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the smallest id per cluster (nulls last).

    Texts with no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share an n-gram with any item in the corpus's ``benchmark`` table. Null texts are kept."""
    flagged_docs = with_contamination(
        docs.select(DOCUMENT_COLUMNS), Corpus(spark, sf_dir).benchmark
    )
    return flagged_docs.where("NOT contaminated").select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears zero, one or two times with its original id.

    A null source is treated as a separate source. Texts with no words are dropped.
    """
    return mix(docs.select(DOCUMENT_COLUMNS), DEFAULT_MIXTURE)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a token store and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` as read back from it.

    The ``store`` column holds the store's path. Every row is written, so an upsampled document appears twice.
    A null text is encoded as just the end-of-text token.
    """
    store_path = out_dir or new_checkpoint_path(spark, "token-store")
    return stored_token_digests(docs, store_path).withColumn("store", lit(store_path))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table, each reading the previous stage's Parquet output.

    Stage tables and the token store are written to ``out_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Rerunning with the same ``out_dir`` skips completed stages. Fails fast if an input table
    or the tokenizer is missing, or if ``out_dir`` was used for anything else.
    """
    corpus = Corpus(spark, sf_dir)
    get_tokenizer_path()
    stage_tables = StageTables(
        out_dir or new_checkpoint_path(spark, "pipeline"),
        corpus.documents,
        corpus.benchmark,
    )
    docs = corpus.documents
    for name, stage in STAGES:
        try:
            docs = stage_tables.table(
                name, partial(_run_stage, stage, spark, docs, sf_dir)
            )
        except Exception as error:
            error.add_note(
                f"To go on at the stage {name}, run again with out_dir={stage_tables.folder!r}."
            )
            raise
    return docs


def _run_stage(
    stage: Callable[..., DataFrame],
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    files: str,
) -> DataFrame:
    accepts_out_dir = "out_dir" in inspect.signature(stage).parameters
    return (
        stage(spark, docs, sf_dir, out_dir=files)
        if accepts_out_dir
        else stage(spark, docs, sf_dir)
    )
