"""Tests for entropy balancing: source targets, exponentially tilted sampling rates and rounding."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from skyledger.llm.mixing import (
    mix_sources,
    explode_copies,
    allocate_by_weight,
    source_sizes,
)
from skyledger.llm.text import word_count
from tests.llm import corpora
from tests.llm.corpora import create_df

WORD_COUNT_SCHEMA = "doc_id BIGINT, source STRING, words BIGINT"


def test_redistributes_excess_until_all_sources_are_within_limits():
    weights = {"a": 5, "b": 2, None: 1, "d": 0}
    limits = {"a": 10, "b": 40, None: 500, "d": 9}
    assert allocate_by_weight(100, weights, limits) == {
        "a": 10,
        "b": 40,
        None: 50,
        "d": 0,
    }


def test_rates_are_exponentially_tilted_and_copies_meet_targets(spark):
    rng = random.Random(5)
    factors = {"Z": 0.02, "a": 0.6, "b": 1, "é": 1.3, "😀": 1.98, None: 2}
    rows = [(n, [*factors][n % 6], int(rng.lognormvariate(5, 1.2))) for n in range(900)]
    rows += [(n, "a", int(rng.lognormvariate(5, 1.2))) for n in range(900, 4000)]
    docs = create_df(spark, rows, WORD_COUNT_SCHEMA)
    sizes = source_sizes(docs, col("words"))
    assert list(sizes) == list(factors)
    targets = {source: factors[source] * size for source, size in sizes.items()}

    mixed = mix_sources(docs, col("words"), lambda _: targets).collect()
    assert len(mixed) == len(rows)
    for source, target in targets.items():
        source_rows = [row for row in mixed if row.source == source]
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            target, abs=40
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-100 < row.rate < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2 for row in mixed
    )

    repartitioned_mix = mix_sources(
        docs.repartition(7), col("words"), lambda _: targets
    )
    exploded = explode_copies(repartitioned_mix).collect()
    assert Counter(row.doc_id for row in exploded) == Counter(
        {r.doc_id: r.copies for r in mixed}
    )


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, "s", "a b")] * 10 + [
        (None, "s", "a b"),
        (2, "s", None),
        (3, "empty", ""),
    ]
    rows += [(4, None, "word " * 100_000), (5, "unlisted", "a")]
    docs = corpora.add_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, source STRING, text STRING")
    )
    targets = {"s": 12, "empty": 5, None: 10**9}
    mixed = mix_sources(docs, word_count("text"), lambda _: targets).collect()
    sampled_sizes = Counter()
    for row in mixed:
        sampled_sizes[row.source] += row.size * row.copies
    assert len(mixed) == len(rows) and sampled_sizes == Counter(
        {"s": 12, None: 200_000}
    )
    corpora.assert_conflicting_columns_preserved(
        mixed, replaced=["size", "rate", "copies"]
    )


def test_empty_table(spark):
    assert (
        mix_sources(
            create_df(spark, [], WORD_COUNT_SCHEMA), col("words"), lambda _: {"a": 1}
        ).collect()
        == []
    )
