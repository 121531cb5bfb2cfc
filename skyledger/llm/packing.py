"""Cost-balanced packing of tokenised documents into fixed-length sequences.

With attention masked at document boundaries, a piece of n tokens costs n for the dense layers plus
a multiple of n squared for attention. Sequences with the same token count can therefore differ in
compute time, and the slowest one determines the training step time. To balance the load, pieces
are assigned longest first, each to the lowest-cost sequence with enough free capacity.
"""

import heapq
import json
import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.tokens import Encoder

_PIECE_SCHEMA = (
    "doc_id BIGINT, copy BIGINT, start BIGINT, doc_tokens BIGINT, ids BINARY"
)
_PLACEMENT_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT,"
    " sequence_id BIGINT, offset BIGINT, sequence_cost DOUBLE"
)
_BYTES_PER_ROW = 16
_PIECES_PER_BATCH = 1024
_COPIES_PER_POOL = 8
# A sequence id is the pool number shifted left by this many bits, plus the index within the pool.
_POOL_BIT = 32


class Placement(NamedTuple):
    """Assignment of `length` tokens of a piece, starting at `skipped`, to a sequence `offset`."""

    piece: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    attention_cost: float = 1 / 2048,
    padding: float = 0.005,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise each `text`, append `end_id` and pack the tokens, returning one row per piece.

    Each row has `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`, its
    `ids` as little-endian uint32, its `sequence_id`, its `offset` in that sequence and the
    `sequence_cost`. A piece of n tokens costs n + `attention_cost` * n * n. Pieces are
    hash-partitioned into pools of about `pool_bytes` of text. Each pool is packed independently,
    with `padding` as the target fraction of unused capacity. The tokenizer is broadcast, so
    executors do not need the file.

    Null or empty text yields only `end_id`. Long text is split at multiples of `capacity`. Every
    row is packed, so duplicate rows and null ids are preserved. Other columns are ignored.
    Ties are broken by content, so reruns are deterministic. Empty input produces an empty result.
    """
    if capacity < 1 or not 0 <= padding < 1:
        raise ValueError(
            "capacity must be at least 1, and padding at least 0 and below 1"
        )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = np.min_scalar_type(max(_max_token_id(definition), end_id))
    texts_df = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    total_bytes = (
        texts_df.agg(F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)).first()[
            0
        ]
        or 0
    )
    tokenise_partition = partial(
        _tokenise_and_chunk,
        definition=docs.sparkSession.sparkContext.broadcast(definition),
        end_id=end_id,
        capacity=capacity,
        id_type=id_type,
    )

    def pack_pool(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "ids")]
        )
        token_ids = [
            np.frombuffer(piece.as_buffer(), id_type) for piece in pieces["ids"]
        ]
        placements, costs = assign_to_sequences(
            list(map(len, token_ids)), capacity, attention_cost, padding
        )
        piece_idx, piece_offset, length, seq_idx, seq_offset = np.array(placements).T
        placed_ids = [
            token_ids[p.piece][p.skipped :][: p.length].astype("<u4")
            for p in placements
        ]
        return pa.table(
            {
                "doc_id": pieces["doc_id"].take(piece_idx),
                "start": pieces["start"].to_numpy()[piece_idx] + piece_offset,
                "length": length,
                "ids": [values.tobytes() for values in placed_ids],
                "doc_tokens": pieces["doc_tokens"].take(piece_idx),
                "sequence_id": (key[0].as_py() << _POOL_BIT) + seq_idx,
                "offset": seq_offset,
                "sequence_cost": np.array(costs)[seq_idx],
            }
        )

    pool_id = pmod(
        xxhash64("doc_id", "copy", "start", "ids"), lit(total_bytes // pool_bytes + 1)
    )
    pieces_df = texts_df.mapInArrow(tokenise_partition, _PIECE_SCHEMA).withColumn(
        "pool", pool_id
    )
    return pieces_df.groupBy("pool").applyInArrow(pack_pool, _PLACEMENT_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one training row per `sequence_id`, with padded `ids` and the piece `lengths`."""
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    lengths = col("pieces.length")
    return grouped_df.select(
        "sequence_id", padded_ids.alias("ids"), lengths.alias("lengths")
    )


def assign_to_sequences(
    lengths: Sequence[int], capacity: int, attention_cost: float, padding: float
) -> tuple[list[Placement], list[float]]:
    """Assign pieces, longest first, to the lowest-cost sequence with enough free capacity.

    A piece that fits in no sequence is split: it fills the sequence with the most free capacity,
    and the remainder is requeued. Returns the placements and the cost of each sequence.
    """
    total_tokens = sum(lengths)
    num_sequences = max(
        math.ceil(total_tokens / capacity),
        round(total_tokens / (capacity * (1 - padding))),
    )
    used_tokens = [0] * num_sequences
    costs = [0.0] * num_sequences
    placements = []
    queue = sorted((-length, piece_idx, 0) for piece_idx, length in enumerate(lengths))
    # Piece lengths never increase, so a sequence stays eligible until it is assigned a piece.
    cost_heap = []
    usage_heap = [(0, seq_idx) for seq_idx in range(num_sequences)]
    while queue:
        neg_length, piece_idx, piece_offset = heapq.heappop(queue)
        length = -neg_length
        while usage_heap and usage_heap[0][0] + length <= capacity:
            seq_idx = heapq.heappop(usage_heap)[1]
            heapq.heappush(cost_heap, (costs[seq_idx], seq_idx))
        seq_idx = heapq.heappop(cost_heap or usage_heap)[1]
        num_placed = min(length, capacity - used_tokens[seq_idx])
        if num_placed < length:
            heapq.heappush(
                queue, (num_placed - length, piece_idx, piece_offset + num_placed)
            )
        placements.append(
            Placement(
                piece_idx, piece_offset, num_placed, seq_idx, used_tokens[seq_idx]
            )
        )
        used_tokens[seq_idx] += num_placed
        costs[seq_idx] += num_placed + attention_cost * num_placed * num_placed
        heapq.heappush(usage_heap, (used_tokens[seq_idx], seq_idx))
    return placements, costs


def _max_token_id(definition: str) -> int:
    config = json.loads(definition)
    vocabulary = config["model"]["vocab"]
    max_vocab_id = (
        max(vocabulary.values()) if isinstance(vocabulary, dict) else len(vocabulary)
    )
    return max([max_vocab_id, *(token["id"] for token in config["added_tokens"])])


def _tokenise_and_chunk(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast,
    end_id: int,
    capacity: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Yield pieces of up to `capacity` tokens. `copy` salts frequent duplicates across pools."""
    encoder = None
    occurrences = Counter()
    pending_rows = []
    for batch in batches:
        encoder = encoder or Encoder(definition.value)
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            token_ids = np.append(token_ids, end_id).astype(id_type)
            occurrences[doc_key := (doc_id, zlib.crc32(token_ids))] += 1
            salt = occurrences[doc_key] // _COPIES_PER_POOL
            for start in range(0, len(token_ids), capacity):
                piece = token_ids[start : start + capacity].tobytes()
                pending_rows.append((doc_id, salt, start, len(token_ids), piece))
                if len(pending_rows) == _PIECES_PER_BATCH:
                    yield _build_piece_batch(pending_rows)
                    pending_rows = []
    if pending_rows:
        yield _build_piece_batch(pending_rows)


def _build_piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    *int_columns, token_ids = zip(*rows)
    columns = [pa.array(values, pa.int64()) for values in int_columns] + [
        pa.array(token_ids, pa.binary())
    ]
    return pa.record_batch(columns, ["doc_id", "copy", "start", "doc_tokens", "ids"])
