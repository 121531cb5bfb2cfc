"""Token ids for batches of text, inside a task."""

from collections.abc import Iterator
from itertools import chain, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm import ragged

# Latin-1 letters, which normalisation only lower-cases, and marks that never merge with a letter.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = ".,;:!?#$%&*"
_PROBE_TEXT = f" It's  {_LETTERS}{_PUNCTUATION} 12.5%\tΟΔΟΣ,\n\nre-do (naïve) é. 語 "
_WORDS_PER_CALL = 256
# More text repeats more words, but takes several times its size in memory.
_BYTES_PER_VOCABULARY = 20 << 20

TokenIds = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Gives the ids that a `tokenizers` definition gives, without added special tokens.

    A lower-casing vocabulary with word ends encodes a word the same wherever it stands. With such
    a one, each distinct word of a batch is encoded once, which is several times faster.
    """

    def __init__(self, definition: str):
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._bare = Tokenizer(self._whole.model)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        suffix = getattr(self._whole.model, "end_of_word_suffix", None)
        vocabulary = self._whole.get_vocab() if suffix else {}
        self._word_ends = [
            number for token, number in vocabulary.items() if token.endswith(suffix)
        ]
        self.by_word = bool(suffix) and np.array_equal(
            next(self._encode_by_word(pa.array([_PROBE_TEXT]))),
            _encode_text(self._whole, _PROBE_TEXT),
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; none for null."""
        if self.by_word:
            parts = ragged.slice_by_size(
                ragged.byte_lengths(texts), _BYTES_PER_VOCABULARY
            )
            return chain.from_iterable(
                self._encode_by_word(texts[part]) for part in parts
            )
        return (
            np.array(_encode_text(self._whole, text.as_py() or ""), np.uint32)
            for text in texts
        )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        vocabulary, codes, offsets = _dictionary_encode_words(texts)
        table = self._encode_words(vocabulary)
        pa.default_memory_pool().release_unused()
        for part in ragged.text_slices(texts):
            bounds = offsets[part.start : part.stop + 1]
            ids, word_at = _take(table, codes[bounds[0] : bounds[-1]])
            yield from (
                ids[start:stop] for start, stop in pairwise(word_at[bounds - bounds[0]])
            )

    def _encode_words(self, words: pa.Array) -> TokenIds:
        """Letters with marks after them are encoded apart, so "Rain," reuses the ids of "rain"."""
        stems = pc.utf8_rtrim(words, _PUNCTUATION)
        marks = pc.utf8_ltrim(words, _LETTERS)
        in_parts = ragged.byte_lengths(stems) + ragged.byte_lengths(marks)
        plain = in_parts == ragged.byte_lengths(words)
        stems = pc.utf8_lower(pc.if_else(plain, stems, "")).dictionary_encode()
        rests = pc.if_else(plain, marks, words).dictionary_encode()

        stem_ids, stem_lengths = self._encode_stems(stems.dictionary)
        rest_ids = [
            _encode_text(self._whole, rest) for rest in rests.dictionary.to_pylist()
        ]
        lengths = np.append(stem_lengths, np.fromiter(map(len, rest_ids), np.int64))
        flat = np.append(
            stem_ids, np.fromiter(chain.from_iterable(rest_ids), np.uint32)
        )
        halves = [
            stems.indices.to_numpy(),
            rests.indices.to_numpy() + len(stem_lengths),
        ]
        ids, offsets = _take(
            (flat, ragged.lengths_to_offsets(lengths)), np.column_stack(halves).ravel()
        )
        return ids, offsets[::2].copy()

    def _encode_stems(self, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of lower-case runs of letters, and how many each has."""
        calls = (
            ragged.joined_bytes(stems[start : start + _WORDS_PER_CALL], " ").decode()
            for start in range(0, len(stems), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(_encode_text(self._bare, call) for call in calls),
            np.uint32,
        )
        lengths = np.zeros(len(stems), np.int64)
        ends = np.flatnonzero(np.isin(ids, self._word_ends))
        lengths[ragged.byte_lengths(stems) > 0] = np.diff(ends, prepend=-1)
        return ids, lengths


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, each word's number among them, and each text's offset among the words."""
    chunks, counts = [], []
    for part in ragged.text_slices(texts):
        words, offsets = ragged.split_words(texts[part])
        chunks.append(words.dictionary_encode())
        counts.append(np.diff(offsets))
    coded = pa.chunked_array(chunks).unify_dictionaries().combine_chunks()
    return (
        coded.dictionary,
        coded.indices.to_numpy(),
        ragged.lengths_to_offsets(np.concatenate(counts)),
    )


def _take(table: TokenIds, rows: np.ndarray) -> TokenIds:
    ids, offsets = table
    starts = offsets[rows]
    lengths = offsets[1:][rows] - starts
    return ids[ragged.concat_ranges(starts, lengths)], ragged.lengths_to_offsets(
        lengths
    )
