"""Tests for SimHash fingerprints, block tables and near-duplicate groups against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from skyledger.llm import hamming
from skyledger.llm.fingerprints import fingerprint_texts, find_near_fingerprints
from skyledger.llm.simhash_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_pairs,
)
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, create_df, generate_text, split


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def shingles(text, width):
    words = split(text)
    return [
        words[i : i + width] for i in range(max(len(words) - width, 0) + 1) if words
    ]


def simhash_from_hashes(hashes, weights):
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    votes = np.array(weights, int) @ (2 * bits.astype(int) - 1)
    return signed(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def unweighted_simhash(text):
    terms = shingles(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""), 3)
    return simhash_from_hashes(
        [xxh64_intdigest(" ".join(term).encode(), 42) for term in terms],
        [1] * len(terms),
    )


def weighted_simhash(text):
    hashes, weights = [], []
    for term in shingles(text, 5):
        term_hash = 42
        for word in term:
            term_hash = xxh64_intdigest(word.encode(), term_hash)
        hashes.append(term_hash)
        weights.append(-(-len("".join(term).encode()) // 5))
    return simhash_from_hashes(hashes, weights)


def generate_clustered_fingerprints(size):
    """Generate distinct fingerprints within a few bits of one of two centres, plus random outliers."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64), 0]
    generate_flip_mask = lambda: sum(
        1 << bit for bit in rng.sample(range(64), rng.randrange(4))
    )
    clustered = {rng.choice(centres) ^ generate_flip_mask() for _ in range(size)}
    return sorted(map(signed, clustered | {rng.getrandbits(64) for _ in range(30)}))


def copies():
    rows = [
        (n * 37 % 101, apply_random_edits(generate_text(n % 4, 600), n, n % 5))
        for n in range(100)
    ]
    return rows + [
        (200, "Ab C"),
        (201, "aB\tc"),
        (202, "É"),
        (203, "é"),
        *corpora.make_edge_case_rows(),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_bit_sliced_comparison_matches_brute_force_per_bucket(radius):
    members = random.Random(0).choices(generate_clustered_fingerprints(400), k=331)
    bucket_sizes = np.array([2, 62, 64, 1, 202])
    bucket_ids = np.repeat(range(len(bucket_sizes)), bucket_sizes)
    pairs = sorted(zip(*find_near_pairs(np.array(members), bucket_sizes, radius)))
    assert pairs == [
        (i, j)
        for i in range(len(members))
        for j in range(i)
        if bucket_ids[i] == bucket_ids[j]
        and hamming_distance(members[i], members[j]) <= radius
    ]


@pytest.mark.parametrize("max_bucket", [4096, 6])
def test_near_duplicate_groups_match_connected_components(spark, max_bucket):
    rows = copies()
    fingerprints = {doc_id: unweighted_simhash(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in fingerprints if doc_id is not None}
    edges = [
        (a, b)
        for a in component_ids
        for b in component_ids
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = min(component_ids[a], component_ids[b])
    assert any(
        hamming_distance(fingerprints[a], fingerprints[b]) > 2
        for a, b in component_ids.items()
    )

    docs = corpora.add_conflicting_columns(create_df(spark, rows))
    actual = (
        near_duplicate_groups(docs, max_bucket=max_bucket).drop("text_hash").collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (n, fingerprints[n], component_ids.get(n)) for n, _ in rows
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    deduplicated = drop_near_duplicates(
        corpora.add_conflicting_columns(create_df(spark, corpora.make_edge_case_rows()))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [900, 903, 904, 905, None, -(2**63)]
    )
    corpora.assert_conflicting_columns_preserved(deduplicated)


def test_weighted_fingerprints_match_reference_on_edge_case_rows(spark):
    rows = copies()
    result_df = fingerprint_texts(
        corpora.add_conflicting_columns(create_df(spark, rows)), ["doc_id", "words"]
    )
    assert not corpora.runs_python(result_df)
    expected = [(doc_id, "mine", weighted_simhash(text)) for doc_id, text in set(rows)]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


@pytest.mark.parametrize("radius, blocks, max_bucket", [(3, 5, 256), (2, 3, 40)])
def test_block_tables_find_all_near_fingerprints(spark, radius, blocks, max_bucket):
    fingerprints = generate_clustered_fingerprints(500)
    df = create_df(
        spark,
        [(fingerprint,) for fingerprint in [*fingerprints, *fingerprints, None]],
        "fingerprint BIGINT",
    )
    result_df = find_near_fingerprints(df, radius, blocks, max_bucket)
    expected = {
        a: [b for b in fingerprints if 0 < hamming_distance(a, b) <= radius]
        for a in fingerprints
    }
    assert not corpora.runs_python(result_df)
    assert dict(result_df.collect()) == {
        a: neighbours for a, neighbours in expected.items() if neighbours
    }


def test_bucket_size_is_bounded_for_skewed_fingerprints(spark):
    df = create_df(
        spark,
        [(fingerprint,) for fingerprint in generate_clustered_fingerprints(1500)],
        "fingerprint BIGINT",
    )
    assert (
        max(
            len(row.members)
            for row in hamming.build_candidate_buckets(df, 2, 3, 100).collect()
        )
        <= 100
    )


def test_empty_table(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []
    assert (
        find_near_fingerprints(fingerprint_texts(create_df(spark, []))).collect() == []
    )
