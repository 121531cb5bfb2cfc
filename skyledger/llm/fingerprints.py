"""SimHash fingerprinting and near-duplicate search, using only DataFrame operations.

Each of the 64 fingerprint bits is a weighted majority vote over the same bit of the term hashes
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    octet_length,
    sort_array,
    xxhash64,
    zeroifnull,
)

from skyledger.llm import hamming
from skyledger.llm.frames import checkpoint_and_clean_shuffles
from skyledger.llm.text import explode_shingles


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), shingle_size: int = 5
) -> DataFrame:
    """Return the keys and a 64-bit SimHash `fingerprint` for each distinct `keys` and `text`.

    Terms are shingles of `shingle_size` words over the full text; a shorter text is a single term.
    Each occurrence is weighted by its mean word length, since short words tend to be common. Tied
    bits are set to 0, so a text that is null or has no words gets fingerprint 0. Keys may be null
    and have any name except `fingerprint`. Duplicate rows produce one row, and other columns are
    ignored. Empty input produces an empty result.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, xxhash64("text"), "text").toDF(
        *key_aliases, "text_hash", "text"
    )
    shingles, term = explode_shingles(texts, shingle_size)
    term_bytes = sum(zeroifnull(octet_length(word)) for word in term)
    terms = shingles.withColumns(
        {"hash": xxhash64(*term), "weight": ceil(term_bytes / shingle_size)}
    )
    bit_weights = [
        expr(f"sum((hash >> {bit} & 1) * weight)") for bit in range(hamming.BITS)
    ]
    weight_sums = terms.groupBy(*key_aliases, "text_hash").agg(
        array(*bit_weights).alias("in_favour"), F.sum("weight").alias("total")
    )
    majority_bits = "transform(in_favour, (votes, bit) -> shiftleft(bigint(2 * votes > total), bit))"
    fingerprint = expr(f"aggregate({majority_bits}, 0L, (bits, bit) -> bits | bit)")
    return weight_sums.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming.distance(left, right) / hamming.BITS


def find_near_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    num_blocks: int = 5,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return each `fingerprint` that has neighbours within Hamming `radius`, listed in `near`.

    Duplicates and nulls are dropped, so the radius bounds the size of `near` for any input.
    Increasing `num_blocks` creates more tables with smaller buckets. Neither `num_blocks` nor
    `max_bucket_size` affects the result.
    """
    distinct_df = checkpoint_and_clean_shuffles(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    fingerprint = col("fingerprint")
    neighbours = F.filter(
        "members", lambda other: hamming.distance(fingerprint, other).between(1, radius)
    )
    return (
        hamming.build_candidate_buckets(
            distinct_df, radius, num_blocks, max_bucket_size
        )
        .withColumn("fingerprint", explode("members"))
        .groupBy("fingerprint")
        .agg(
            sort_array(array_distinct(flatten(collect_list(neighbours)))).alias("near")
        )
        .filter("size(near) > 0")
    )
