"""Near-duplicate detection with SimHash, using bit-sliced counters for Hamming distances.

Fingerprints in a bucket are transposed into bit planes: word b of a block holds bit b of 64
fingerprints. A single XOR compares one bit of all 64, and bit-sliced carry-save counters accumulate
their 64 distances. A block is pruned as soon as all of its distances exceed the radius.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnotnull,
    row_number,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from skyledger.llm import ragged
from skyledger.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    checkpoint_and_clean_shuffles,
    unique_column_name,
    join_document_results,
)
from skyledger.llm.hamming import BITS, build_candidate_buckets
from skyledger.operators.components import connected_components, label_components
from skyledger.operators.skew import lookup_join

_SEED = 42
_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_MEMBER_BATCH_SIZE = 8192


def near_duplicate_groups(
    docs: DataFrame, radius: int = 2, shingle_words: int = 3, max_bucket: int = 4096
) -> DataFrame:
    """Return the `doc_id`, `text_hash`, 64-bit `fingerprint` and `component_id` of each row.

    Each fingerprint bit is a majority vote over the XXH64 hashes of all shingles in the text, with
    A-Z lower-cased; a tie gives 0. A text shorter than `shingle_words` is a single shingle.
    Documents are linked if their fingerprints differ in at most `radius` bits, and `component_id`
    is the minimum `doc_id` in the connected component.

    Null texts and texts without words have fingerprint 0 and are linked like any other. Duplicate
    rows get the same result. A row with a null id is never linked and has a null `component_id`.
    Other columns are ignored. `max_bucket` bounds task memory and does not affect the result.
    Empty input gives an empty result.
    """
    fingerprinted = checkpoint_and_clean_shuffles(
        select_keyed_texts(docs).select(
            *DOC_KEY, _simhash("text", shingle_words).alias("fingerprint")
        )
    )
    unique_fingerprints = checkpoint_and_clean_shuffles(
        fingerprinted.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )
    edges = build_candidate_buckets(
        unique_fingerprints, radius, radius + 1, max_bucket
    ).mapInArrow(
        partial(_build_spanning_edges, radius=radius), "src BIGINT, dst BIGINT"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    duplicate_groups = checkpoint_and_clean_shuffles(
        unique_fingerprints.join(components, "fingerprint", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    min_ids = duplicate_groups.groupBy("component").agg(
        F.min("first_id").alias("least_id")
    )
    labels = lookup_join(duplicate_groups, min_ids, ["component"], "fingerprint")
    labelled = lookup_join(
        fingerprinted,
        labels.select("fingerprint", "least_id"),
        ["fingerprint"],
        "doc_id",
        "left",
    )
    component_id = when(isnotnull("doc_id"), coalesce("least_id", "doc_id"))
    return labelled.select(*DOC_KEY, "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, radius: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Deduplicate by `near_duplicate_groups`, keeping one row with the minimum id per group.

    Rows with a null id are kept, once per distinct text.
    """
    groups = near_duplicate_groups(docs, radius, shingle_words)
    duplicates = groups.filter("doc_id != component_id").select(*DOC_KEY).distinct()
    temp_col = unique_column_name(docs, "mark")
    flagged = join_document_results(
        docs, duplicates, lambda match: {temp_col: match.isNull()}
    )
    dedup_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(temp_col)
    ranked = flagged.filter(col(temp_col)).withColumn(
        temp_col, row_number().over(dedup_window)
    )
    return ranked.filter(col(temp_col) == 1).drop(temp_col)


def _simhash(text_col: str, shingle_words: int) -> Column:
    @arrow_udf("BIGINT")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in ragged.text_slices(texts):
            fingerprints[chunk] = _majority_bits(
                *_shingle_hashes(texts[chunk], shingle_words)
            )
        return pa.array(fingerprints)

    return simhash(text_col)


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingle hashes and the number of shingles per text."""
    words, offsets = ragged.split_words(pc.ascii_lower(texts))
    joined_words = ragged.joined_bytes(words, " ")
    byte_offsets = ragged.lengths_to_offsets(ragged.byte_lengths(words) + 1)
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = ragged.concat_ranges(offsets[:-1], counts)
    stops = starts + np.repeat(np.minimum(n_words, shingle_words), counts)
    spans = zip(byte_offsets[starts].tolist(), (byte_offsets[stops] - 1).tolist())
    hashes = [xxh64_intdigest(joined_words[start:end], _SEED) for start, end in spans]
    return np.array(hashes, np.uint64), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    non_empty = counts > 0
    starts = ragged.lengths_to_offsets(counts)[:-1][non_empty]
    fingerprints = np.zeros(len(counts), np.uint64)
    for bit in np.arange(BITS, dtype=np.uint64):
        votes = np.add.reduceat((hashes >> bit) & np.uint64(1), starts)
        fingerprints[non_empty] |= (2 * votes > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _build_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per bucket member, preserving the connectivity of all near pairs."""
    for batch in batches:
        sizes = pc.list_value_length(batch["members"]).to_numpy()
        for chunk in ragged.slice_by_size(sizes, _MEMBER_BATCH_SIZE):
            members = batch["members"][chunk].flatten().to_numpy()
            roots = label_components(
                *find_near_pairs(members, sizes[chunk], radius), len(members)
            )
            non_root = members != members[roots]
            yield pa.record_batch(
                {"src": members[non_root], "dst": members[roots[non_root]]}
            )


def find_near_pairs(
    members: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (later, earlier) indices of same-bucket fingerprints within Hamming distance `radius`.

    `members` holds the concatenated buckets, and `bucket_sizes` holds their lengths.
    """
    planes = _bit_planes(members)
    query, block, active = _plan_block_comparisons(bucket_sizes)
    counters = np.zeros((radius.bit_length(), len(query)), np.uint64)
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    bias = 2 ** len(counters) - 1 - radius
    for level, counter in enumerate(counters):
        counter[:] = _ALL_LANES_MASK if bias >> level & 1 else 0

    for bit, plane in enumerate(planes):
        carry = plane[block] ^ (-(members[query] >> bit & 1)).view(np.uint64)
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        active &= ~carry
        if (bit + 1) % _PLANES_BETWEEN_CHECKS == 0:
            idx = np.flatnonzero(active)
            query = query[idx]
            block = block[idx]
            active = active[idx]
            counters = counters[:, idx]

    match_idx, lane = np.nonzero(_unpack_bits(active))
    return query[match_idx], block[match_idx] * _LANES + lane


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _bit_planes(members: np.ndarray) -> np.ndarray:
    """Transpose into bit planes, where element [b, k] holds bit b of members 64k to 64k + 63."""
    padded = np.pad(members, (0, -len(members) % _LANES))
    packed = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)


def _plan_block_comparisons(
    bucket_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (member, block, lane mask) arrays covering each member's same-bucket predecessors."""
    bucket_start = np.repeat(ragged.lengths_to_offsets(bucket_sizes)[:-1], bucket_sizes)
    first_block = bucket_start // _LANES
    n_blocks = np.arange(len(bucket_start)) // _LANES - first_block + 1
    query = ragged.parent_indices(n_blocks)
    block = ragged.concat_ranges(first_block, n_blocks)
    low_bit_masks = np.array([2**lanes - 1 for lanes in range(_LANES + 1)], np.uint64)
    before_query = low_bit_masks[np.minimum(query - block * _LANES, _LANES)]
    before_bucket = low_bit_masks[np.maximum(bucket_start[query] - block * _LANES, 0)]
    return query, block, before_query & ~before_bucket
