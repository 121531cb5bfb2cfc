"""Language identification with a bidirectional GRU over UTF-8 bytes.

The network processes the full text in consecutive windows and predicts language probabilities for
every byte. These are mean-pooled to get the document's probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    row_number,
    substr,
    xxhash64,
)

from skyledger.llm import gru, ragged
from skyledger.llm.frames import unique_column_name
from skyledger.operators.skew import lookup_join

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_WINDOW_BYTES = 96
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_EXCERPT_CHARACTERS = 400
_PREDICTION_SCHEMA = "STRUCT<lang: STRING, score: DOUBLE, share: DOUBLE>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained GRU and the language label of each output class."""

    languages: tuple[str, ...]
    network: gru.GRUWeights

    def pool(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, per text, each language's mean probability and share of byte-level predictions."""
        windows, text_indices, lengths = _build_byte_windows(texts)
        sums = np.zeros((2, len(texts), len(self.languages)))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            probs = gru.predict_proba(self.network, windows[batch])
            valid_mask = np.ascontiguousarray(windows[batch].T) != gru.PAD
            for total, values in zip(sums, (probs, probs == probs.max(axis=0))):
                np.add.at(
                    total, text_indices[batch], (values * valid_mask).sum(axis=1).T
                )
        means, shares = np.minimum(sums / np.maximum(lengths, 1)[:, None], 1)
        return means, shares


def fit_language_model(
    labelled_df: DataFrame,
    per_language: int = 1000,
    hidden_size: int = 16,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, using at most `per_language` rows per language.

    Rows and excerpt offsets are chosen by hashing the text, so the sample is bounded and
    deterministic. Rows with a null language or no letters are excluded. If no rows remain, the
    model has no languages.
    """
    sample = _sample_excerpts(labelled_df, per_language, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = gru.init_weights(len(languages), hidden_size, rng)
    if len(languages):
        windows, text_indices, _ = _build_byte_windows(sample["text"].combine_chunks())
        gru.train(network, _balanced_batches(windows, labels[text_indices], rng), steps)
    return LanguageModel(tuple(languages), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its probability `score`, and `lang_share`.

    `lang_share` is the fraction of bytes assigned to that language, and is low for mixed-language
    texts. Predictions use the full `text` and no other column, so duplicate rows get the same
    result and other columns may be null. Ties are broken by code point order of the language label.
    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. Empty input produces an empty result.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array, contains_letters: pa.Array) -> pa.Array:
        # Column 0 represents `und`, and is the argmax only when no bytes were pooled.
        means, shares = np.zeros((2, len(texts), len(model.languages) + 1))
        for batch in ragged.text_slices(texts) if model.languages else ():
            means[batch, 1:], shares[batch, 1:] = model.pool(texts[batch])
        class_ids = means.argmax(axis=1) * contains_letters.fill_null(False).to_numpy(
            zero_copy_only=False
        )
        rows = np.arange(len(texts))
        class_names = pa.array([UNDETERMINED, *model.languages])
        fields = [
            class_names.take(class_ids),
            means[rows, class_ids],
            shares[rows, class_ids],
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "share"])

    temp_name = unique_column_name(docs, "verdict")
    prediction = col(temp_name)
    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    scored = docs.withColumn(
        temp_name, predict.asNondeterministic()("text", has_letters(col("text")))
    )
    result_cols = {
        "lang_pred": prediction["lang"],
        "score": prediction["score"],
        "lang_share": prediction["share"],
    }
    return scored.withColumns(result_cols).drop(temp_name)


def has_letters(text: Column) -> Column:
    """Return whether `text` contains a Unicode letter, or null if `text` is null."""
    return text.rlike(_LETTER)


def _sample_excerpts(labelled_df: DataFrame, per_language: int, seed: int) -> pa.Table:
    """Sample excerpts from each language's lowest-hash distinct texts, sorted by language."""
    valid_df = labelled_df.filter(isnotnull("lang") & has_letters(col("text")))
    sample_hash = xxhash64("text", lit(seed))
    # Pre-filter each language to about twice the sample size, however many rows it has.
    sample_rate = 2 * per_language / approx_count_distinct(sample_hash)
    sample_rates = valid_df.groupBy("lang").agg(sample_rate.alias("chance"))
    texts = valid_df.select("lang", "text", sample_hash.alias("draw"))
    with_rates = lookup_join(texts, sample_rates, ["lang"], "draw")

    max_start = greatest(length("text") - _EXCERPT_CHARACTERS, lit(0)) + 1
    excerpt = substr(
        "text", (pmod("draw", max_start) + 1).cast("int"), lit(_EXCERPT_CHARACTERS)
    )
    return (
        with_rates.filter(col("draw") / 2.0**64 + 0.5 < col("chance"))
        .select("lang", "draw", excerpt.alias("text"))
        .distinct()
        .withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("turn") <= per_language)
        .toArrow()
        .sort_by([("lang", "ascending"), ("turn", "ascending")])
    )


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase the texts and split them into padded byte windows.

    Returns the windows, each window's text index, and each text's length in bytes.
    """
    texts = pc.utf8_lower(texts)
    lengths = ragged.byte_lengths(texts)
    window_counts = -(-lengths // _WINDOW_BYTES)
    text_indices = ragged.parent_indices(window_counts)
    remaining_bytes = (
        lengths[text_indices] - ragged.concat_ranges(0, window_counts) * _WINDOW_BYTES
    )
    windows = np.full((len(text_indices), _WINDOW_BYTES), gru.PAD, np.uint8)
    valid_mask = np.arange(_WINDOW_BYTES) < remaining_bytes[:, None]
    windows[valid_mask] = np.frombuffer(ragged.joined_bytes(texts), np.uint8)
    return windows, text_indices, lengths


def _balanced_batches(
    windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, sampling languages uniformly. `labels` must be sorted."""
    offsets = ragged.run_offsets(labels)
    while True:
        batch_labels = rng.integers(len(offsets) - 1, size=_TRAINING_BATCH_SIZE)
        yield windows[
            rng.integers(offsets[batch_labels], offsets[batch_labels + 1])
        ], batch_labels
