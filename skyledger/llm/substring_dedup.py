"""Substring deduplication: remove passages found in an earlier document, using window doubling.

A window can only be a duplicate if both of its halves are. The first level checks all short
windows. Each later level doubles the length and checks only windows whose halves both matched,
until no candidates remain or the minimum duplicate length is reached. Longer passages are covered
by overlapping windows, so they are detected in full.

Windows are shuffled as 128-bit hashes, packed into one message per batch and destination bucket.
The text itself is never included in these messages.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from skyledger.llm import ragged
from skyledger.llm.frames import checkpoint_and_clean_shuffles, unique_column_name
from skyledger.llm.text import bind_once, word_count
from skyledger.session import get_shuffle_partitions

_TEXT_BYTES_PER_BUCKET = 8 << 20
_MESSAGE_SCHEMA = "bucket BIGINT, records BINARY"
_SPANS_SCHEMA = "doc_id BIGINT, spans ARRAY<STRUCT<start: INT, stop: INT>>"
_WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), ("doc", "i8"), ("start", "i4"), ("found", "?")]
)
_POSITION_DTYPE = np.dtype([("doc", "i8"), ("start", "i4")])


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, initial_length: int = 4
) -> DataFrame:
    """Remove from `text` every run of `window` words that also occurs under a smaller `doc_id`.

    Runs are matched against the original input. Each word is removed with its trailing whitespace.
    Adds `n_words`, `n_removed` and `removed_spans`, which holds word ranges [`start`, `stop`).
    `initial_length`, the window length of the first level, affects the cost but not the result.

    A null text stays null and has no words. Repeats within a document are kept. Duplicate rows
    count as one document and get the same result. Rows whose id is null or maps to several texts
    cannot be ordered, so they are excluded from matching and returned unchanged. Texts may have
    any length, and empty input gives an empty result.
    """
    if min(window, initial_length) < 1:
        raise ValueError("window and first_length must be at least 1")
    temp_col = unique_column_name(docs, "spans")
    doc_spans = _find_repeated_spans(
        _select_unambiguous_texts(docs), window, initial_length
    )
    spans = coalesce(temp_col, array())
    n_removed = aggregate(
        spans, lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    output_cols = {
        "text": when(isnull(temp_col), col("text")).otherwise(
            _remove_spans(col("text"), spans)
        ),
        "n_words": word_count("text"),
        "n_removed": n_removed.cast("long"),
        "removed_spans": spans,
    }
    return (
        docs.join(doc_spans.toDF("doc_id", temp_col), "doc_id", "left")
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _select_unambiguous_texts(docs: DataFrame) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    ambiguous_ids = checkpoint_and_clean_shuffles(
        texts.groupBy("doc_id")
        .agg(expr("min(xxhash64(text)) != max(xxhash64(text))").alias("differ"))
        .filter("differ")
    )
    return (
        texts.join(ambiguous_ids, "doc_id", "left_anti")
        if ambiguous_ids.count()
        else texts
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, initial_length: int
) -> DataFrame:
    """Return the word `spans` to remove, for each document that has any."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET, get_shuffle_partitions(texts.sparkSession)
    )
    length = min(initial_length, window)
    candidates = _level(texts, length, window, buckets)
    while length < window and not candidates.isEmpty():
        length = min(2 * length, window)
        candidates = _level(texts.join(candidates, "doc_id"), length, window, buckets)
    return candidates


def _level(texts: DataFrame, length: int, window: int, buckets: int) -> DataFrame:
    """Match the `length`-word windows starting in `spans`, or all of them if that column is absent.

    Returns the spans in which the next level's windows start or, at the last level, the spans to
    remove.
    """
    last = length == window

    def match_windows(messages: pa.Table) -> pa.Table:
        windows = _deserialise_records(messages, _WINDOW_DTYPE)
        is_shared, is_duplicate = _flag_duplicate_windows(
            windows["doc"], windows["hash"]
        )
        positions = windows[windows["found"] | (is_duplicate if last else is_shared)][
            list(_POSITION_DTYPE.names)
        ]
        doc_hashes = positions["doc"].astype(np.uint64) * ragged.HASH_MULTIPLIERS[
            0
        ] >> np.uint64(32)
        return pa.Table.from_batches(
            [
                _serialise_records(
                    positions.astype(_POSITION_DTYPE), doc_hashes % np.uint64(buckets)
                )
            ]
        )

    def build_spans(messages: pa.Table) -> pa.Table:
        positions = _deserialise_records(messages, _POSITION_DTYPE)
        if last:
            return _merge_into_spans(positions, max_step=length, extent=length)
        return _merge_into_spans(
            positions, max_step=1, extent=1 - min(length, window - length)
        )

    emit_windows = partial(
        _partition_windows, length=length, last=last, buckets=buckets
    )
    return checkpoint_and_clean_shuffles(
        texts.mapInArrow(emit_windows, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(match_windows, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(build_spans, _SPANS_SCHEMA)
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], length: int, last: bool, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition candidate windows by one half of their hash, storing the other half in the record.

    When documents in a batch share a window, only the earliest is sent to that window's bucket. The
    rest are flagged locally and salted by position, so very common passages do not cause skew.
    """
    for batch in batches:
        for chunk in ragged.text_slices(batch["text"]):
            rows = batch[chunk]
            words, offsets = ragged.split_words(rows["text"])
            row_idx, starts = _candidate_starts(rows, np.diff(offsets), length)
            word_hashes = ragged.hash_words(words)
            hashes, partition_keys = (
                ragged.hash_windows(
                    word_hashes, offsets[row_idx] + starts, length, multiplier
                )
                for multiplier in ragged.HASH_MULTIPLIERS
            )
            doc_ids = rows["doc_id"].to_numpy()[row_idx]
            is_shared, is_duplicate = _flag_duplicate_windows(doc_ids, hashes)
            salt = ((doc_ids[is_duplicate] << 20) + starts[is_duplicate]).view(
                np.uint64
            ) * ragged.HASH_MULTIPLIERS[0]
            partition_keys[is_duplicate] ^= salt >> np.uint64(16)

            windows = np.empty(len(doc_ids), _WINDOW_DTYPE)
            windows["hash"], windows["doc"], windows["start"] = hashes, doc_ids, starts
            windows["found"] = is_duplicate if last else is_shared
            yield _serialise_records(windows, partition_keys % np.uint64(buckets))


def _candidate_starts(
    rows: pa.RecordBatch, n_words: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and starting word index of each candidate window."""
    if "spans" not in rows.column_names:
        counts = np.maximum(n_words - length + 1, 0)
        return ragged.parent_indices(counts), ragged.concat_ranges(0, counts)
    starts, stops = (field.to_numpy() for field in rows["spans"].flatten().flatten())
    row_idx = ragged.parent_indices(pc.list_value_length(rows["spans"]).to_numpy())
    return np.repeat(row_idx, stops - starts), ragged.concat_ranges(
        starts, stops - starts
    )


def _flag_duplicate_windows(
    doc_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows whose hash occurs in another document, and in an earlier one."""
    order = np.argsort(hashes)
    sizes = np.diff(ragged.run_offsets(hashes[order]))
    repeated_idx = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    group_doc_ids = doc_ids[repeated_idx]
    starts = ragged.lengths_to_offsets(sizes)[:-1]
    min_ids = np.minimum.reduceat(group_doc_ids, starts)
    is_shared, is_duplicate = np.zeros((2, len(doc_ids)), bool)
    is_shared[repeated_idx] = np.repeat(
        min_ids < np.maximum.reduceat(group_doc_ids, starts), sizes
    )
    is_duplicate[repeated_idx] = np.repeat(min_ids, sizes) < group_doc_ids
    return is_shared, is_duplicate


def _merge_into_spans(positions: np.ndarray, max_step: int, extent: int) -> pa.Table:
    """Merge starts at most `max_step` apart into spans that end `extent` after their last start."""
    order = np.lexsort((positions["start"], positions["doc"]))
    doc_ids, starts = positions["doc"][order], positions["start"][order]
    bounds = ragged.run_offsets(
        doc_ids, np.cumsum(np.diff(starts, prepend=0) > max_step)
    )
    doc_ids, starts, stops = (
        doc_ids[bounds[:-1]],
        starts[bounds[:-1]],
        starts[bounds[1:] - 1] + extent,
    )
    doc_ids, starts, stops = (
        values[starts < stops] for values in (doc_ids, starts, stops)
    )
    doc_offsets = ragged.run_offsets(doc_ids)
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    return pa.table(
        {
            "doc_id": doc_ids[doc_offsets[:-1]],
            "spans": pa.ListArray.from_arrays(doc_offsets, spans),
        }
    )


def _serialise_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialise records into one message per bucket, transposing bytes to improve compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int64)
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    offsets = ragged.run_offsets(buckets)
    messages = [
        record_bytes[start:stop].T.tobytes() for start, stop in pairwise(offsets)
    ]
    return pa.record_batch(
        {"bucket": buckets[offsets[:-1]], "records": pa.array(messages, pa.binary())}
    )


def _deserialise_records(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(message.as_buffer(), np.uint8).reshape(dtype.itemsize, -1)
        for message in messages["records"]
    ]
    return np.ascontiguousarray(np.hstack(byte_planes).T).view(dtype).ravel()


def _remove_spans(text: Column, spans: Column) -> Column:
    def join_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        remaining = zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return array_join(flatten(remaining), "")

    leading_whitespace = regexp_extract(text, r"^\s*", 0)
    words_with_whitespace = regexp_extract_all(text, lit(r"\S+\s*"), 0)
    return concat(
        leading_whitespace, bind_once(words_with_whitespace, join_remaining_words)
    )
