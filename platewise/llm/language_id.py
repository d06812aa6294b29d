"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored from its affixes, character n-grams and lexicon entry. Learned transition weights connect adjacent
words, and the forward-backward algorithm gives each word a marginal probability per language, including in
code-switched text. A text's predicted language is the one with the highest expected word count.

Labels are only available per document. Each sampled text is therefore split into passages, which are shuffled across
documents into chains: synthetic code-switched sequences that use every word once and have word-level labels.
The chains stay on the executors, which also aggregate the gradients; the driver only applies the parameter updates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from platewise.functions.columns import literal, aliased_columns
from platewise.llm.batches import (
    to_list_array,
    parent_indices,
    chunk_texts,
    splitmix64,
    split_words,
    start_offsets,
    iter_text_chunks,
)
from platewise.llm.crf import forward_backward, iter_segment_marginals
from platewise.llm.expressions import NOT_SPACE, TEXT, matches
from platewise.llm.sampling import sample_by_key
from platewise.scaling.checkpoints import Steps

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 4_000
MAX_LEXICON_WORDS = 20_000
N_EPOCHS = 2

_N_FEATURES = 1 << 17
_LONGEST_GRAM = 3
_LONGEST_AFFIX = 4
_LONGEST_LEXICON_WORD = 64
_PASSAGE_WORDS, _PASSAGES_PER_CHAIN = 20, 3
_UPDATES_PER_EPOCH = 4
_FEATURE_RATE = 0.1
_TRANSITION_RATE = 1.0
_MEMORY = 0.1
# Memory limits: the maximum number of letters featurized, and of (word, language) probabilities held, at a time.
_LETTERS_AT_ONCE = 1 << 18
_CHANCES_AT_ONCE = 1 << 22
# Capped because every task of an update emits a full gradient.
_MAX_TRAINING_TASKS = 64

_RESULT_COLUMNS = {
    "lang_pred": "STRING",
    "score": "DOUBLE",
    "lang_runs": "ARRAY<STRUCT<lang: STRING, first_word: BIGINT, last_word: BIGINT>>",
}


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: per-language hashed feature and transition weights, plus the lexicon and each word's entry."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: pa.Array
    entries: np.ndarray


def fit_language_model(
    docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lexicon_words: int = MAX_LEXICON_WORDS,
    n_epochs: int = N_EPOCHS,
) -> LanguageModel:
    """Train on the full ``text`` and ``lang`` of at most ``max_documents`` documents, sampled equally per language.

    Every sampled word is used once per epoch. Rows with a null ``lang`` or no letters are ignored, and duplicate
    rows count once. ``doc_id`` is used only for sampling and shuffling. If there is no usable training data, the
    model has no languages. More than 256 languages raise an error.
    """
    labelled_docs = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    with Steps(docs.sparkSession) as steps:
        sample = sample_by_key(labelled_docs, max_documents, steps, "lang")
        lexicon = _build_lexicon(sample, max_lexicon_words).toArrow()
        passages = steps.store(_split_passages(sample))
        passage_counts = dict(passages.groupBy("lang").count().collect())
        model = LanguageModel(
            sorted(passage_counts),
            weights=np.zeros((len(passage_counts), _N_FEATURES), np.float32),
            transitions=np.zeros(
                (len(passage_counts), len(passage_counts)), np.float32
            ),
            lexicon=lexicon["word"].combine_chunks(),
            entries=np.append(lexicon["entry"].to_numpy(), 0).view(np.uint64),
        )
        if passage_counts:
            _train(
                model,
                steps.store(
                    _build_training_chains(passages, sum(passage_counts.values()))
                ),
                n_epochs,
            )
    return model


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_runs`` columns, predicted only from each row's full ``text``.

    ``score`` is the expected fraction of words in ``lang_pred``; ties are broken by taking the first language in
    code point order. ``lang_runs`` lists the single-language spans by the zero-based indices of their first and last
    word. Words without letters are not labelled. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Duplicate rows are preserved, and other columns pass through unless an
    output column of the same name overwrites them.
    """
    # The broadcast size is bounded by the feature table, the number of strata in a sample and the lexicon size limit.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_COLUMNS.items())
    )
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield _identify_languages(LanguageModel(**broadcast_model.value), texts)

    prediction = identify(expr(TEXT))
    return docs.withColumns({name: prediction[name] for name in _RESULT_COLUMNS})


def _build_lexicon(sample: DataFrame, max_words: int) -> DataFrame:
    """Return the top words by document frequency, each with a hash (``entry``) of the languages it is common in."""
    normalized_text = f"lower(regexp_replace({TEXT}, {literal(r'[^\p{L}\s]+')}, ''))"
    occurrences = sample.selectExpr(
        "lang",
        f"explode(array_distinct({matches(normalized_text, r'\p{L}+')})) AS word",
    )
    occurrences = occurrences.where(f"length(word) <= {_LONGEST_LEXICON_WORD}")
    by_word = (
        occurrences.groupBy("word", "lang")
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("word")
    )
    word_stats = by_word.agg(
        *aliased_columns(
            most="max(n)", uses="sort_array(collect_list(struct(lang, n)))"
        )
    ).where("most >= 3")
    top_words = word_stats.orderBy(desc("most"), "word").limit(max_words)
    return top_words.selectExpr(
        "word", "xxhash64(filter(uses, u -> 10 * u.n >= most).lang) AS entry"
    )


def _split_passages(sample: DataFrame) -> DataFrame:
    """Split each text into short consecutive passages, each with a hash (``draw``) used for shuffling."""
    passages = matches(TEXT, rf"(?:{NOT_SPACE}++\s*+){{1,{_PASSAGE_WORDS}}}")
    df = sample.selectExpr("lang", "xxhash64(*) AS document", "text")
    df = df.selectExpr(
        "lang", "document", f"posexplode({passages}) AS (place, passage)"
    )
    with_letters = df.where(f"passage RLIKE {literal(r'\p{L}')}")
    return with_letters.selectExpr(
        "lang", "passage", "xxhash64(document, place) AS draw"
    )


def _build_training_chains(passages: DataFrame, n_passages: int) -> DataFrame:
    """Return one row per chain with its ``passages``, their ``langs`` and its mini-batch index (``update``)."""
    by_chain = passages.groupBy(
        expr(f"pmod(draw, {n_passages // _PASSAGES_PER_CHAIN + 1}) AS chain")
    )
    chains = by_chain.agg(
        *aliased_columns(parts="sort_array(collect_list(struct(draw, lang, passage)))")
    ).selectExpr(
        f"chain % {_UPDATES_PER_EPOCH} AS update",
        "parts.passage AS passages",
        "parts.lang AS langs",
    )
    return chains.coalesce(
        min(passages.sparkSession.sparkContext.defaultParallelism, _MAX_TRAINING_TASKS)
    )


@dataclass(frozen=True)
class _WordSequences:
    """The words with letters in a batch of texts, dictionary-encoded against ``forms``, with their positions."""

    forms: pa.Array
    form: np.ndarray
    place: np.ndarray
    lengths: np.ndarray


def _build_word_sequences(texts: pa.Array) -> _WordSequences:
    words = split_words(texts)
    encoded_words = words.flat.dictionary_encode()
    forms = pc.utf8_lower(
        pc.replace_substring_regex(encoded_words.dictionary, r"\P{L}+", "")
    ).dictionary_encode()
    form_ids = forms.indices.to_numpy()[encoded_words.indices.to_numpy()]
    valid_indices = np.flatnonzero(
        pc.binary_length(forms.dictionary).to_numpy()[form_ids]
    )
    text_ids = parent_indices(words.counts)[valid_indices]
    positions = valid_indices - start_offsets(words.counts)[text_ids]
    return _WordSequences(
        forms.dictionary,
        form_ids[valid_indices],
        positions,
        np.bincount(text_ids, minlength=len(texts)),
    )


@dataclass(frozen=True)
class _Features:
    """Hashed feature indices per word form (``of_forms``) and per letter (``of_letters``), with the form lengths."""

    of_forms: list[np.ndarray]
    of_letters: list[np.ndarray]
    lengths: np.ndarray

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        """Return the exponentiated score of each form in each language, normalized by the form's maximum."""
        scores = np.empty((len(weights), len(self.lengths)), np.float32)
        starts = start_offsets(self.lengths)
        for language, language_weights in enumerate(weights):
            letter_scores = sum(map(language_weights.take, self.of_letters))
            scores[language] = np.add.reduceat(letter_scores, starts) + sum(
                map(language_weights.take, self.of_forms)
            )
        return np.exp(np.maximum(scores - scores.max(axis=0), -30)).T.copy()

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Sum the per-form errors by feature index, once for each occurrence of the feature."""
        groups = (self.of_forms, errors), (self.of_letters, errors.repeat(self.lengths))
        return sum(
            np.bincount(
                np.concatenate(indices), np.tile(values, len(indices)), _N_FEATURES
            )
            for indices, values in groups
        )


def _extract_features(model: LanguageModel, forms: pa.Array) -> _Features:
    """Extract each form's lexicon entry, prefixes and suffixes, and the zero-padded n-grams starting at each letter."""
    code_points = np.frombuffer(
        "".join(forms.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(forms).to_numpy()
    starts = start_offsets(lengths)
    stops = np.cumsum(lengths)
    n_remaining = stops.repeat(lengths) - np.arange(len(code_points))

    def to_indices(hashes: np.ndarray, kind: int = 0) -> np.ndarray:
        return (hashes.view(np.int64) + kind) & (_N_FEATURES - 1)

    entries = model.entries[pc.index_in(forms, model.lexicon).fill_null(-1).to_numpy()]
    form_features = [to_indices(entries)]
    letter_features = []
    ngram_hashes = np.zeros(len(code_points), np.uint64)
    for n in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = splitmix64(
            ngram_hashes + np.roll(code_points, 1 - n) * (n_remaining >= n)
        )
        form_features += [
            to_indices(ngram_hashes[starts], kind=1),
            to_indices(ngram_hashes[np.maximum(stops - n, starts)], kind=2),
        ]
        letter_features += [to_indices(ngram_hashes)] if n <= _LONGEST_GRAM else []
    return _Features(form_features, letter_features, lengths)


def _train(model: LanguageModel, chains: DataFrame, n_epochs: int) -> None:
    """Maximize the chains' conditional likelihood using RMSProp with learning rate decay. Updates the model in place."""
    squared_gradients = 0
    n_updates = n_epochs * _UPDATES_PER_EPOCH
    for update in range(n_updates):
        gradient = _summed_gradient(
            model, chains.where(f"update = {update % _UPDATES_PER_EPOCH}")
        )
        squared_gradients = _MEMORY * squared_gradients + gradient**2
        step = (1 - update / n_updates) * gradient / np.sqrt(squared_gradients + 1)
        model.weights[:] += _FEATURE_RATE * step[:, :_N_FEATURES]
        model.transitions[:] += _TRANSITION_RATE * step[:, _N_FEATURES:]


def _summed_gradient(model: LanguageModel, chains: DataFrame) -> np.ndarray:
    """Sum ``_compute_gradient`` over all chains, first within each partition and then by language in a shuffle."""
    broadcast_model = chains.sparkSession.sparkContext.broadcast(vars(model))
    chunk_size = _CHANCES_AT_ONCE // (
        max(len(model.languages), 32) * _PASSAGE_WORDS * _PASSAGES_PER_CHAIN
    )
    schema = "language BIGINT, gradient BINARY"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        total = sum(
            _compute_gradient(
                LanguageModel(**broadcast_model.value),
                chunk["passages"],
                chunk["langs"],
            )
            for chunk in chunks
        )
        for language, language_gradient in enumerate(total if np.ndim(total) else []):
            yield pa.record_batch(
                {"language": [language], "gradient": [language_gradient.tobytes()]}
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial.as_buffer(), np.float32).astype(float)
            for partial in partials["gradient"]
        )
        return pa.table(
            {
                "language": partials["language"][:1],
                "gradient": [total.astype(np.float32).tobytes()],
            }
        )

    partial_gradients = chains.coalesce(_MAX_TRAINING_TASKS).mapInArrow(
        sum_partition, schema
    )
    gradient = np.zeros(
        (len(model.languages), _N_FEATURES + len(model.languages)), np.float32
    )
    for language, total in (
        partial_gradients.groupBy("language")
        .applyInArrow(merge_partials, schema)
        .collect()
    ):
        gradient[language] = np.frombuffer(total, np.float32)
    broadcast_model.destroy()
    return gradient


def _compute_gradient(
    model: LanguageModel, passages: pa.ListArray, langs: pa.ListArray
) -> np.ndarray:
    """Return the log-likelihood gradient for a batch of chains: a row per language, feature weights then transitions."""
    words = _build_word_sequences(passages.flatten())
    labels = pc.index_in(langs.flatten(), pa.array(model.languages)).to_numpy()
    one_hot = np.eye(len(model.languages), dtype=np.float32)[
        labels.repeat(words.lengths)
    ]
    chain_ids = parent_indices(pc.list_value_length(passages).to_numpy()).repeat(
        words.lengths
    )
    features = _extract_features(model, words.forms)
    expected = forward_backward(
        features.potentials(model.weights)[words.form],
        model.transitions,
        np.bincount(chain_ids),
    )

    weight_gradients = [
        features.gradient(np.bincount(words.form, error))
        for error in (one_hot - expected.marginals).T
    ]
    transition_starts = np.flatnonzero(np.diff(chain_ids) == 0)
    return np.hstack(
        [
            weight_gradients,
            one_hot[transition_starts].T @ one_hot[transition_starts + 1]
            - expected.steps,
        ],
        dtype=np.float32,
    )


def _predict_word_labels(
    model: LanguageModel, words: _WordSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most likely language of each word and the expected word counts by language and text."""

    def compute_potentials(segment: slice) -> np.ndarray:
        encoded_ids = pa.array(words.form[segment]).dictionary_encode()
        form_chunks = chunk_texts(
            words.forms.take(encoded_ids.dictionary), _LETTERS_AT_ONCE
        )
        form_potentials = np.concatenate(
            [
                _extract_features(model, chunk).potentials(model.weights)
                for chunk in form_chunks
            ]
        )
        return form_potentials.take(encoded_ids.indices.to_numpy(), axis=0)

    n_languages = max(len(model.languages), 1)
    text_ids = parent_indices(words.lengths)
    labels = np.zeros(len(text_ids), np.int64)
    expected_counts = np.zeros((len(words.lengths), n_languages))
    segment_size = _CHANCES_AT_ONCE // n_languages
    for segment, marginals in iter_segment_marginals(
        compute_potentials, model.transitions, words.lengths, segment_size
    ):
        labels[segment], starts = marginals.argmax(axis=1), np.flatnonzero(
            np.diff(text_ids[segment], prepend=-1)
        )
        expected_counts[text_ids[segment][starts]] += np.add.reduceat(
            marginals, starts, dtype=float
        )
    return labels, expected_counts.T


def _identify_languages(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words = _build_word_sequences(
        texts if model.languages else pa.repeat("", len(texts))
    )
    labels, expected_counts = _predict_word_labels(model, words)
    names = pa.array([*model.languages, UNDETERMINED])
    text_ids = parent_indices(words.lengths)
    predictions = np.where(
        words.lengths > 0, expected_counts.argmax(axis=0), len(model.languages)
    )
    scores = np.minimum(
        expected_counts.max(axis=0) / np.maximum(words.lengths, 1), 1
    ).round(6)

    run_keys = text_ids * len(names) + labels
    run_starts = np.flatnonzero(np.diff(run_keys, prepend=-1))
    run_ends = np.flatnonzero(np.diff(run_keys, append=-1))
    runs = pa.StructArray.from_arrays(
        [
            names.take(labels[run_starts]),
            words.place[run_starts],
            words.place[run_ends],
        ],
        ["lang", "first_word", "last_word"],
    )
    n_runs = np.bincount(text_ids[run_starts], minlength=len(texts))
    return pa.StructArray.from_arrays(
        [names.take(predictions), scores, to_list_array(n_runs, runs)],
        list(_RESULT_COLUMNS),
    )
