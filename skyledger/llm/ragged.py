"""Lists of unequal length inside a task: one flat array, and offsets where each list starts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_MAX_SLICE_BYTES = 2 << 20
# The two multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the stretches in which all `keys` stay the same."""
    begins = np.ones(len(keys[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(begins)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive items whose sizes add up to at most `limit`; a larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The UTF-8 length of each text; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Parts of a batch that are small enough to hold several numbers for each of their bytes."""
    return slice_by_size(byte_lengths(texts), _MAX_SLICE_BYTES)


def joined_bytes(texts: pa.Array, separator: str = "") -> bytes:
    """All texts as one UTF-8 string; null counts as empty."""
    whole = pa.ListArray.from_arrays(
        [0, len(texts)], texts.fill_null("").cast(pa.string())
    )
    return pc.binary_join(whole, separator).cast(pa.binary())[0].as_py()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, as `text.words` defines them, and each text's offset among them."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    return drop_empty_strings(parts.flatten(), parts.offsets.to_numpy())


def drop_empty_strings(
    strings: pa.Array, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The same lists without their empty strings."""
    filled = byte_lengths(strings) > 0
    return strings.filter(pa.array(filled)), lengths_to_offsets(filled)[offsets]


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[coded.indices.to_numpy()]


def hash_windows(
    word_hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    multiplier: np.uint64 = HASH_MULTIPLIERS[0],
) -> np.ndarray:
    """A 64-bit hash of the `width` words from each start. Each multiplier gives another hash."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset:].take(starts)
        hashes *= multiplier
        hashes ^= hashes >> np.uint64(32)
    return hashes
