"""Detect toxic passages as maximal-scoring segments of token log-odds.

Tokens are scored by their log-odds of toxic versus clean text under a Dirichlet prior (Monroe et
al., "Fightin' Words", 2008). All maximal segments of a text are found in linear time (Ruzzo and
Tompa, 1999). The top segment score in clean text follows an extreme-value distribution whose
parameters derive from the clean token frequencies (Karlin and Altschul, 1990 and 1993). This gives
the number of such passages expected by chance in a text of the same length (the E-value), so long
texts are not flagged just for their length.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, log, struct, when, xxhash64

from skyledger.llm import ragged
from skyledger.llm.frames import checkpoint_and_clean_shuffles, unique_column_name
from skyledger.operators.skew import broadcast_if_small

# A token's prefix is also a feature, to cover spellings not seen in training.
_STEM_LETTERS = 4
_STEM_MARKER = " "
# The threshold for the best of m features is asymptotic, and too lenient below about this many.
_MIN_CANDIDATES = 100
_DEDUP_SHINGLE_WORDS = 3
_NUM_MINHASHES = 3
_PREDICTION_SCHEMA = (
    "STRUCT<score: DOUBLE,"
    " passages: ARRAY<STRUCT<start: BIGINT, stop: BIGINT, log_odds: DOUBLE, p_value: DOUBLE>>>"
)


class Segment(NamedTuple):
    """An index range [`start`, `stop`) and the sum of its scores."""

    start: int
    stop: int
    score: float


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds for toxic features and for all other tokens, plus the extreme-value parameters.

    In n clean tokens, about `rate` * n * exp(-`decay` * s) segments reach a score of s.
    """

    features: pa.Array
    log_odds: np.ndarray
    other_log_odds: float = -1.0
    decay: float = 1.0
    rate: float = 1.0

    def token_scores(self, tokens: pa.Array) -> np.ndarray:
        """Look up each token's log-odds, falling back to its stem and then to `other_log_odds`."""
        encoded = tokens.dictionary_encode()
        token_idx, stem_idx = (
            pc.index_in(features, self.features)
            for features in (encoded.dictionary, _stem_tokens(encoded.dictionary))
        )
        indices = pc.coalesce(token_idx, stem_idx, len(self.features)).to_numpy()
        return np.append(self.log_odds, self.other_log_odds)[indices][
            encoded.indices.to_numpy()
        ]

    def judge(self, scores: np.ndarray, significance: float) -> dict:
        """Compute a text's toxicity score and significant passages from its token scores."""
        segments = self._segments(scores)
        # A segment's surprisal is the negative log of its E-value.
        search_space = self.rate * len(scores)
        surprisals = [
            self.decay * segment.score - math.log(search_space) for segment in segments
        ]
        passages = [
            {"start": start, "stop": stop, "log_odds": score, "p_value": p_value}
            for (start, stop, score), surprisal in zip(segments, surprisals)
            if (p_value := -math.expm1(-math.exp(-surprisal))) <= significance
        ]
        e_value = math.exp(-_joint_surprisal(surprisals)) if segments else math.inf
        return {"score": significance / (significance + e_value), "passages": passages}

    def _segments(self, scores: np.ndarray) -> list[Segment]:
        """Find maximal segments, collapsing each run of non-toxic tokens into a single score."""
        toxic_idx = np.flatnonzero(scores > 0)
        if not len(toxic_idx):
            return []
        collapsed = np.empty(2 * len(toxic_idx) - 1)
        collapsed[::2], collapsed[1::2] = (
            scores[toxic_idx],
            (np.diff(toxic_idx) - 1) * self.other_log_odds,
        )
        return [
            Segment(int(toxic_idx[start // 2]), int(toxic_idx[stop // 2]) + 1, score)
            for start, stop, score in find_maximal_segments(collapsed.tolist())
        ]


def find_maximal_segments(scores: Sequence[float]) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo-Tompa).

    A segment is maximal if it outscores all its subsegments and no longer such segment contains it.
    """
    # Stack entry: (start, stop, prefix sum before, prefix sum after, index of the last entry with
    # a lower starting sum).
    stack, total = [], 0.0
    for position, score in enumerate(scores):
        start, start_sum, total = position, total, total + score
        if score <= 0:
            continue
        idx = len(stack) - 1
        while True:
            while idx >= 0 and stack[idx][2] >= start_sum:
                idx = stack[idx][4]
            if idx < 0 or stack[idx][3] >= total:
                break
            start, _, start_sum, _, prev_idx = stack[idx]
            del stack[idx:]
            idx = prev_idx
        stack.append((start, position + 1, start_sum, total, idx))
    return [
        Segment(start, stop, stop_sum - start_sum)
        for start, stop, start_sum, stop_sum, _ in stack
    ]


def fit_toxicity_model(
    labelled: DataFrame,
    prior: float = 1.0,
    min_odds: float = 10.0,
    min_evidence: float | None = None,
    max_features: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the `text` and the 0/1 `toxic` label of all labelled rows.

    Words count once per document, and exact or near duplicates count as one document, so a heavily
    reposted text does not make its harmless words toxic. Each feature gets `prior` pseudo-counts,
    split in proportion to class size. A feature is selected if its odds reach `min_odds` and its
    likelihood-ratio statistic reaches `min_evidence`; the model keeps the top `max_features`. All
    other tokens share one slightly negative score.

    `min_evidence` defaults to 2 ln m, the maximum expected by chance among the m features that
    recur in toxic texts (Foster and George, 1994). Small training sets then still yield features,
    and a large vocabulary admits no more false positives than a small one.

    Rows with a null label or text are dropped. If either class is missing, the model flags nothing.
    """
    texts = labelled.selectExpr("doc_id", "text", "int(toxic) != 0 AS toxic").dropna(
        subset=["text", "toxic"]
    )
    counts = checkpoint_and_clean_shuffles(
        _drop_near_duplicates(texts)
        .mapInArrow(_count_features, "feature STRING, toxic BIGINT, clean BIGINT")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    word_counts = counts.filter(~col("feature").endswith(_STEM_MARKER))
    n_toxic, n_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    empty_model = ToxicityModel(pa.array([], pa.string()), np.empty(0))
    if not n_toxic or not n_clean:
        return empty_model

    toxic_fraction = n_toxic / (n_toxic + n_clean)
    toxic, clean = col("toxic"), col("clean")
    evidence = _deviance(toxic, (toxic + clean) * toxic_fraction) + _deviance(
        clean, (toxic + clean) * (1 - toxic_fraction)
    )
    odds = (toxic / toxic_fraction + prior) / (clean / (1 - toxic_fraction) + prior)
    if min_evidence is None:
        min_evidence = 2 * math.log(
            max(counts.filter(toxic > 1).count(), _MIN_CANDIDATES)
        )
    selected = (
        counts.withColumns({"odds": odds, "evidence": evidence})
        .filter((col("odds") >= min_odds) & (col("evidence") >= min_evidence))
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    if not selected.num_rows:
        return empty_model
    features = selected["feature"].combine_chunks()
    clean_freqs = (
        selected["clean"].to_numpy() + prior * (1 - toxic_fraction)
    ) / n_clean
    return _calibrate_model(features, np.log(selected["odds"].to_numpy()), clean_freqs)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.002
) -> DataFrame:
    """Add a `score` from 0 to 1, `predicted` (1 if `score` >= 0.5) and the toxic `passages`.

    The score is 0.5 when clean text of the same length would contain such segments with probability
    `significance`. Each passage has a word range [`start`, `stop`), `log_odds` and a `p_value` of
    at most `significance`. Only `text` is read, without truncation, so duplicate rows get the same
    result and other columns may be null. A null or empty text scores 0, and empty input gives an
    empty result.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        predictions = []
        for chunk in ragged.text_slices(texts):
            tokens, offsets = _tokenise(texts[chunk])
            scores_by_text = np.split(model.token_scores(tokens), offsets[1:-1])
            predictions += [
                model.judge(scores, significance) for scores in scores_by_text
            ]
        int64, float64 = pa.int64(), pa.float64()
        passage_type = pa.struct(
            {"start": int64, "stop": int64, "log_odds": float64, "p_value": float64}
        )
        return pa.array(
            predictions,
            pa.struct({"score": float64, "passages": pa.list_(passage_type)}),
        )

    temp_col = unique_column_name(docs, "verdict")
    prediction = col(temp_col)
    output_cols = {
        "score": prediction["score"],
        "predicted": (prediction["score"] >= 0.5).cast("int"),
        "passages": prediction["passages"],
    }
    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    return (
        docs.withColumn(temp_col, predict.asNondeterministic()("text"))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split into one lower-case token per word, stripping surrounding punctuation and digits."""
    words, offsets = ragged.split_words(pc.utf8_lower(texts).cast(pa.string()))
    return pc.ascii_trim(words, punctuation + digits), offsets


def _stem_tokens(tokens: pa.Array) -> pa.Array:
    stems = pc.utf8_slice_codeunits(tokens, 0, _STEM_LETTERS)
    return pc.binary_join_element_wise(stems, _STEM_MARKER, "")


def _drop_near_duplicates(texts: DataFrame) -> DataFrame:
    """Deduplicate by label and MinHash value, with one pass per hash function."""

    @arrow_udf("ARRAY<BIGINT>")
    def minhash(batch: pa.Array) -> pa.Array:
        signatures = np.vstack(
            [_minhash_signatures(batch[chunk]) for chunk in ragged.text_slices(batch)]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * _NUM_MINHASHES, signatures.ravel()
        )

    keyed = texts.withColumn("row", xxhash64("doc_id", "text", "toxic"))
    deduped = keyed.select("row", "toxic", minhash("text").alias("least"))
    for hash_idx in range(_NUM_MINHASHES):
        groups = deduped.groupBy("toxic", col("least")[hash_idx])
        deduped = groups.agg(F.min(struct("row", "least")).alias("first")).select(
            "toxic", "first.*"
        )
    deduped = checkpoint_and_clean_shuffles(deduped.select("row"))
    return keyed.join(broadcast_if_small(deduped, deduped.count()), "row", "left_semi")


def _minhash_signatures(texts: pa.Array) -> np.ndarray:
    """Return MinHash values with one row per text and one column per hash function.

    Shingles wrap around, so even a single-word text has one.
    """
    words, offsets = ragged.split_words(texts)
    counts = np.diff(offsets)
    word_hashes = ragged.hash_words(words)
    starts = offsets[:-1][counts > 0]
    next_idx = np.arange(1, len(words) + 1)
    next_idx[offsets[1:][counts > 0] - 1] = starts
    hashes = word_hashes
    for _ in range(_DEDUP_SHINGLE_WORDS - 1):
        hashes = word_hashes + hashes[next_idx] * ragged.HASH_MULTIPLIERS[0]
    signatures = np.zeros((len(texts), _NUM_MINHASHES), np.int64)
    for column in signatures.T:
        hashes = (hashes ^ hashes >> np.uint64(32)) * ragged.HASH_MULTIPLIERS[1]
        column[counts > 0] = np.minimum.reduceat(hashes.view(np.int64), starts)
    return signatures


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ragged.text_slices(batch["text"]):
            tokens, offsets = ragged.drop_empty_strings(
                *_tokenise(batch["text"][chunk])
            )
            encoded = tokens.dictionary_encode()
            vocab_size = len(encoded.dictionary)
            pairs = np.sort(
                ragged.parent_indices(np.diff(offsets)) * vocab_size
                + encoded.indices.to_numpy()
            )
            row_idx, word_idx = np.divmod(
                pairs[ragged.run_offsets(pairs)[:-1]], vocab_size
            )
            is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[row_idx]
            n_toxic = np.bincount(word_idx[is_toxic], minlength=vocab_size)
            n_clean = np.bincount(word_idx[~is_toxic], minlength=vocab_size)
            for features in (encoded.dictionary, _stem_tokens(encoded.dictionary)):
                yield pa.record_batch(
                    {"feature": features, "toxic": n_toxic, "clean": n_clean}
                )


def _deviance(observed: Column, expected: Column) -> Column:
    return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0.0)


def _calibrate_model(
    features: pa.Array, log_odds: np.ndarray, clean_freqs: np.ndarray
) -> ToxicityModel:
    """Build a calibrated model from feature log-odds and relative frequencies in clean text."""
    # Avoid double counting: a word whose stem is a feature is included in that stem's frequency.
    is_stem = pc.ends_with(features, _STEM_MARKER)
    is_counted = pc.or_(is_stem, pc.invert(pc.is_in(_stem_tokens(features), features)))
    clean_freqs = clean_freqs * is_counted.to_numpy(zero_copy_only=False)
    # Reserve probability mass for non-toxic tokens in toxic text, even if training saw none.
    clean_freqs *= min(1, 0.9 / (clean_freqs @ np.exp(log_odds)))
    toxic_freqs = clean_freqs * np.exp(log_odds)
    other_log_odds = math.log((1 - toxic_freqs.sum()) / (1 - clean_freqs.sum()))
    clean_drift = clean_freqs @ log_odds + (1 - clean_freqs.sum()) * other_log_odds
    toxic_drift = toxic_freqs @ log_odds + (1 - toxic_freqs.sum()) * other_log_odds
    # Exact log-odds have decay 1, and with a single negative score the rate has a closed form.
    rate = math.expm1(other_log_odds) / other_log_odds * clean_drift**2 / toxic_drift
    return ToxicityModel(features, log_odds, other_log_odds, 1.0, float(rate))


def _joint_surprisal(surprisals: Sequence[float]) -> float:
    """Return the surprisal of the sum statistic of the top r segments, maximised over r."""
    best, *others = sorted(surprisals, reverse=True)
    total = best
    for count, surprisal in enumerate(others, start=2):
        total += surprisal
        # The tail approximation only holds when the sum exceeds the number of segments.
        if total > count:
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            best = max(best, total - (count - 1) * math.log(total) + log_factorials)
    return best
