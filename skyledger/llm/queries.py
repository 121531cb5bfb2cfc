"""Queries that run the corpus operators on exported tables with production settings.

Each query takes `(spark, data_dir)`, where `data_dir` contains `documents`, `labels`,
`embeddings` and `pages` as `<name>.parquet`.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, expr, sha2

from skyledger.llm import mixing, neighbours
from skyledger.llm.frames import checkpoint_and_clean_shuffles
from skyledger.llm.hamming import as_hex
from skyledger.llm.language_id import fit_language_model, identify_language
from skyledger.llm.line_dedup import remove_similar_lines
from skyledger.llm.packing import pack_documents
from skyledger.llm.simhash_dedup import near_duplicate_groups
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.text import word_count, words
from skyledger.llm.toxicity import fit_toxicity_model, score_toxicity
from skyledger.operators.skew import broadcast_if_small
from skyledger.session import get_core_count
from skyledger.sources.folders import get_total_bytes

# Weights are assigned to sources round-robin. MIX_SIZE is the total size relative to the corpus.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE = 1.5
MAX_COPIES = 2
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table, repartitioning across all cores if too small for Spark to split."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    is_small = get_total_bytes(spark, path) < _MIN_SPLIT_BYTES * get_core_count(spark)
    return df.repartition(get_core_count(spark)) if is_small else df


def held_out() -> Column:
    """Return a predicate selecting the 20% of documents held out from model training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def standard_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Mix the sources using `SOURCE_WEIGHTS`, assigned in code point order of the source name."""

    def compute_targets(sizes: mixing.Amounts) -> mixing.Amounts:
        return mixing.allocate_by_weight(
            budget=MIX_SIZE * sum(sizes.values()),
            weights=dict(zip(sizes, cycle(SOURCE_WEIGHTS))),
            limits={source: MAX_COPIES * total for source, total in sizes.items()},
        )

    return mixing.mix_sources(docs, size, compute_targets, MAX_COPIES)


def standard_packing(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences, adding an `ids_crc32` checksum per piece.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(docs, path, END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("ids")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return each document's text and line counts."""
    deduped_df = remove_similar_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "n_lines", "n_removed", "text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each tokenised document piece in the training sequences."""
    return standard_packing(read_table(spark, data_dir, "documents")).select(
        *"doc_id start length ids_crc32 doc_tokens sequence_id offset sequence_cost".split()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    sized_df = checkpoint_and_clean_shuffles(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed_df = standard_mix(sized_df, col("size")).withColumn(
        "taken", expr("size * copies")
    )
    return mixed_df.select(
        *"doc_id size source_size target taken source rate copies".split()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id", as_hex("fingerprint").alias("fingerprint"), "component_id"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return per-document word counts and a hash of the remaining words."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(array_join(words("text"), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out())
    predictions_df = identify_language(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "lang_share"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", "toxic")
    )
    model = fit_toxicity_model(
        docs.join(broadcast_if_small(labels, labels.count()), "doc_id")
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("passages").alias("n_passages"),
    )
