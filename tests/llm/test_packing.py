"""Tests for sequence packing: lossless round trips and placements checked against a linear scan."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm.packing import (
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from skyledger.llm.tokens import Encoder
from tests.llm import corpora
from tests.llm.corpora import create_df, generate_text

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'",
    " ",
    "\n",
    ".",
    ",",
    "!",
    "a",
    "Z",
    "É",
    "ß",
    "Σ",
    "İ",
    "́",
    " ",
    "7",
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_ids_match_tokenizer(name, by_word):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word == by_word
    fragments = st.sampled_from(
        [*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]
    ) | st.characters(codec="utf-8")

    @settings(max_examples=300)
    @given(
        st.lists(st.none() | st.lists(fragments, max_size=30).map("".join), min_size=1)
    )
    def assert_ids_match(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        encodings = [
            tokenizer.encode(text or "", add_special_tokens=False) for text in texts
        ]
        assert actual == [encoding.ids for encoding in encodings]

    assert_ids_match()


def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity():
    rng = random.Random(4)
    lengths = [min(256, 1 + int(rng.lognormvariate(4, 1))) for _ in range(600)]
    placements, costs = assign_to_sequences(lengths, 256, 1 / 256, 0.01)
    used_tokens = np.zeros(len(costs), int)
    running_costs = np.zeros(len(costs))
    requested_lengths = []
    for chunk_index, chunk_offset, length, sequence_id, offset in placements:
        requested_lengths.append(lengths[chunk_index] - chunk_offset)
        fits = used_tokens + requested_lengths[-1] <= 256
        if fits.any():
            assert (
                fits[sequence_id]
                and running_costs[sequence_id] == running_costs[fits].min()
            )
            assert length == requested_lengths[-1]
        assert offset == used_tokens[sequence_id]
        used_tokens[sequence_id] += length
        running_costs[sequence_id] += length + length * length / 256
    assert requested_lengths == sorted(requested_lengths, reverse=True)
    assert (
        used_tokens.max() <= 256
        and used_tokens.sum() == sum(lengths)
        and used_tokens.mean() > 0.98 * 256
    )


def test_edge_case_rows_round_trip(spark):
    rows = [
        (n, generate_text(n, n * 7 % 150)) for n in range(200)
    ] + corpora.make_edge_case_rows()
    docs = corpora.add_conflicting_columns(create_df(spark, rows))
    pack = lambda df: pack_documents(
        df, get_tokenizer_path(), 1, capacity=512, pool_bytes=200_000
    )
    chunks = pack(docs).collect()

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected_ids = {
        n: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for n, text in rows
    }
    packed_tokens = Counter()
    sequences = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        tokens = np.frombuffer(chunk.ids, "<u4").tolist()
        assert (len(tokens), len(expected_ids[chunk.doc_id])) == (
            chunk.length,
            chunk.doc_tokens,
        )
        assert len(sequences[chunk.sequence_id]) == 4 * chunk.offset
        packed_tokens.update(
            (chunk.doc_id, *token) for token in enumerate(tokens, chunk.start)
        )
        sequences[chunk.sequence_id] += chunk.ids
    assert packed_tokens == Counter(
        (n, *token) for n, _ in rows for token in enumerate(expected_ids[n])
    )
    assert packed_tokens.total() > 0.99 * 512 * len(sequences)

    assembled = assemble_sequences(pack(docs.repartition(5)), capacity=512).collect()
    assert {len(row.ids) for row in assembled} == {4 * 512}
    assert {row.sequence_id: row.ids for row in assembled} == {
        sequence_id: tokens.ljust(4 * 512, b"\0")
        for sequence_id, tokens in sequences.items()
    }


def test_empty_table(spark):
    assert pack_documents(create_df(spark, []), get_tokenizer_path(), 1).collect() == []
