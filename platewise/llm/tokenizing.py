"""Turning the texts of a task into token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from platewise.llm.batches import to_list_array, chunk_texts, split_words

_REMEMBERED_WORDS = 1_500_000
_CACHE_BYTES = 64 << 20
_BYTES_PER_CALL = 1 << 12

# Words whose pieces can be told in advance: some Latin letters, then perhaps some punctuation.
_LETTERS, _PUNCTUATION = "[A-Za-zÀ-ÖØ-öø-ÿ]+", "[!#$%&*,.:;?]+"
_PROBE_TEXT = "It's  1,024 Äpfel!! (well?)\tsaid\nshe, re-read café."


class Encoder:
    """Encodes without special tokens, truncation or padding, given the JSON ``definition`` of a tokenizer.

    Some tokenizers drop white space and mark the end of every run of letters or punctuation. For those, ``by_word``
    gives the same ids several times faster, because each distinct word is encoded only once.
    """

    def __init__(self, definition: str, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1

        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_piece = np.zeros(self.n_ids, bool)
        self._ends_piece[
            [i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]
        ] = True
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        if by_word and not (
            suffix and self.encode(pa.array([_PROBE_TEXT])) == self._each([_PROBE_TEXT])
        ):
            raise ValueError("This tokenizer does not encode a text word by word.")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, none of which may be null."""
        if not self._by_word:
            return self._each(texts.to_pylist())
        words = split_words(texts)
        numbered = words.flat.cast(pa.string()).dictionary_encode()
        ids = self._ids_of(numbered.dictionary).take(numbered.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.append(0, np.cumsum(words.counts))), ids.values
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """The ids of distinct words. The many known ones are looked up among these, which builds the smaller table."""
        met = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        place = np.full(len(words), -1)
        place[met[met >= 0]] = np.flatnonzero(met >= 0)
        new = words.filter(place < 0)
        place[place < 0] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, new])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._new_words, chunk_texts(new, 1 << 20))]
        )
        ids = self._word_ids.take(place)
        # The words that were met first are mostly the common ones.
        while (
            len(self._words) > _REMEMBERED_WORDS
            or self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES
        ):
            n_kept = len(self._words) * 3 // 4
            self._words, self._word_ids = self._words[:n_kept], self._word_ids[:n_kept]
        return ids

    def _each(self, texts: list[str]) -> pa.ListArray:
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        )
        return pa.array(
            [np.array(ids, np.uint32) for ids in encoded], pa.list_(pa.uint32())
        )

    def _new_words(self, words: pa.Array) -> pa.ListArray:
        """A call costs more than a word does, so plain words are encoded as one text and cut at the end marks."""
        n_pieces = np.zeros(len(words), np.int64)
        for count, shape in enumerate([_LETTERS, _LETTERS + _PUNCTUATION], 1):
            n_pieces[np.asarray(pc.match_substring_regex(words, f"^{shape}$"))] = count
        is_plain = n_pieces > 0
        lines = [
            " ".join(part.to_numpy(False))
            for part in chunk_texts(words.filter(is_plain), _BYTES_PER_CALL)
        ]
        ids = self._each(lines).flatten()
        piece_ends = np.flatnonzero(self._ends_piece[ids.to_numpy()]) + 1
        if len(piece_ends) != n_pieces.sum():
            return self._each(words.to_pylist())
        plain = to_list_array(
            np.diff(piece_ends[np.cumsum(n_pieces[is_plain]) - 1], prepend=0), ids
        )
        both = pa.concat_arrays(
            [plain, self._each(words.filter(~is_plain).to_pylist())]
        )
        return both.take(np.argsort(np.argsort(~is_plain, kind="stable")))
