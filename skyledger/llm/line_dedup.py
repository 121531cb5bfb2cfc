"""Line deduplication with an exact set-similarity join, using only DataFrame operations.

Each line is represented as a set of word shingles (tokens). The join follows Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection" (2008): with tokens ordered rarest first,
two similar sets must share a leading token (prefix filter), have it early enough in both
(positional filter), and be of similar size (length filter). Only pairs that pass these filters are
verified, and no filter produces false negatives. Lines and tokens are compared by hash.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    min_by,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    checkpoint_and_clean_shuffles,
    unique_column_name,
    join_document_results,
)
from skyledger.llm.text import explode_shingles, has_words, bind_once
from skyledger.operators.skew import broadcast_if_small, lookup_join, salted_join

# Floating-point tolerance, so a similarity exactly at the threshold still matches.
_EPSILON = 1e-9
_SINGLE_PRECISION_ERROR = 1e-6
# A token packs its hash below this bit and its frequency class above, so rare tokens sort first.
_CLASS_BIT = 57
# Tokens with fewer occurrences are all in frequency class 0 and need no lookup.
_COMMON_TOKEN_THRESHOLD = 8
_EARLIEST_LINES_PER_TOKEN = 8
_LINES_PER_SALT = 10_000
_BITMAP_COLUMNS = [f"bitmap_{i}" for i in range(4)]


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, shingle_size: int = 5
) -> DataFrame:
    """Remove each line whose Jaccard similarity to an earlier line is at least `threshold`.

    Lines are split on line feeds and ordered by `doc_id`, then by position in the text. An earlier
    line counts as a match even if it is itself removed. A line with fewer than `shingle_size` words
    is a single token. Adds `n_lines` and `n_removed`.

    Lines without words are always kept. A null text stays null and has no lines. Rows with a null
    id cannot be ordered and are returned unchanged. Duplicate rows are treated as one document:
    they get the same result and are not deduplicated against each other. Texts and lines may have
    any length. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    threshold -= _EPSILON
    lines = _explode_lines(docs)
    distinct_lines = checkpoint_and_clean_shuffles(
        lines.groupBy("line").agg(F.min("place").alias("place"))
    )
    candidates = _find_candidate_lines(lines, distinct_lines, threshold, shingle_size)
    near_duplicates = _find_near_duplicate_lines(
        checkpoint_and_clean_shuffles(_build_token_sets(candidates, shingle_size)),
        threshold,
    )
    retained_lines = (
        distinct_lines.join(near_duplicates, "line", "left_anti")
        .select("place.*")
        .groupBy(*DOC_KEY)
        .agg(collect_list("number").alias("numbers"))
    )
    temp_name = unique_column_name(docs, "rewritten")
    rewritten = join_document_results(
        docs, retained_lines, lambda retained: {temp_name: _rebuild_text(retained)}
    )
    result_cols = {
        field: col(temp_name)[field] for field in ("text", "n_lines", "n_removed")
    }
    return rewritten.withColumns(result_cols).drop(temp_name)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: its hash `line`, corpus position `place` and `text`."""
    return (
        select_keyed_texts(docs)
        .filter("doc_id IS NOT NULL")
        .select(*DOC_KEY, posexplode(split("text", "\n")).alias("number", "text"))
        .filter(has_words(col("text")))
        .select(
            xxhash64("text").alias("line"),
            struct(*DOC_KEY, "number").alias("place"),
            "text",
        )
    )


def _find_candidate_lines(
    lines: DataFrame, distinct_lines: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return the first occurrence of each line that may be a near duplicate of a different line."""
    if shingle_size >= 4:
        unique_prefix_lines = _find_unique_prefix_lines(lines, threshold, shingle_size)
        distinct_lines = checkpoint_and_clean_shuffles(
            distinct_lines.join(unique_prefix_lines, "line", "left_anti")
        )
    return checkpoint_and_clean_shuffles(_semi_join(lines, distinct_lines))


def _semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` with `keys_df`, which must be narrow and cheap to compute twice."""
    return df.join(
        broadcast_if_small(keys_df, keys_df.count()), keys_df.columns, "left_semi"
    )


def _find_unique_prefix_lines(
    lines: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Find lines whose prefix tokens occur in no other line, without building their token sets.

    An anchor is an n-gram of `shingle_size - 1` words in which no word is longer than the second
    and the third is strictly shorter; about one in four n-grams qualifies. Anchors cannot start at
    adjacent words, so each accounts for two shingles of its own, or one at either end of the line.
    If an anchor is unique to a line, so are those shingles.
    """
    ngrams, ngram_words = explode_shingles(
        lines.select("line", "text"), shingle_size - 1
    )
    first_len, second_len, third_len, *other_lens = [
        octet_length(word) for word in ngram_words
    ]
    start = col("start")
    num_shingles = F.size("words") - shingle_size + 1
    num_covered = (start > 0).cast("int") + (start < num_shingles).cast("int")
    coverage = try_divide(num_covered, num_shingles).cast("float")
    return (
        ngrams.filter(second_len >= greatest(first_len, third_len + 1, *other_lens))
        .groupBy(xxhash64(*ngram_words))
        .agg(
            F.min("line").alias("line"),
            F.max("line").alias("other"),
            F.max(coverage).alias("share"),
        )
        .filter("line = other")
        .groupBy("line")
        .agg(F.sum("share").alias("unshared"))
        .filter(col("unshared") > 1 - threshold + _SINGLE_PRECISION_ERROR)
        .select("line")
    )


def _build_token_sets(lines: DataFrame, shingle_size: int) -> DataFrame:
    """Build each line's distinct `tokens`, rarest first, and a bitmap that XORs one bit per token."""

    def hash_shingles(df: DataFrame) -> DataFrame:
        df, shingle = explode_shingles(df.select("line", "text"), shingle_size)
        return df.select("line", xxhash64(*shingle).alias("hash"))

    common_tokens = checkpoint_and_clean_shuffles(
        hash_shingles(lines)
        .groupBy("hash")
        .count()
        .filter(col("count") >= _COMMON_TOKEN_THRESHOLD)
    )
    # Repartition by line before exploding to avoid shuffling tokens when the lookup is broadcast.
    with_counts = lookup_join(
        hash_shingles(lines.repartition("line")),
        common_tokens,
        ["hash"],
        "line",
        "left",
        common_tokens.count(),
    )
    frequency_class = coalesce(floor(log2("count")), lit(0))
    token = shiftleft(frequency_class, _CLASS_BIT) + shiftrightunsigned(
        "hash", 64 - _CLASS_BIT
    )
    bit_exprs = {
        name: f"IF((token >> 6 & 3) = {i}, shiftleft(1L, int(token & 63)), 0L)"
        for i, name in enumerate(_BITMAP_COLUMNS)
    }
    grouped = with_counts.select("line", token.alias("token")).groupBy("line")
    aggregated = grouped.agg(
        sort_array(array_distinct(collect_list("token"))).alias("tokens"),
        count("*").alias("shingles"),
        *(expr(f"bit_xor({bit}) AS {name}") for name, bit in bit_exprs.items()),
    )
    # Duplicate tokens toggle their bit more than once. Only lines that contain them fall back to
    # the slower higher-order function.
    fallback_template = "aggregate(tokens, 0L, (bits, token) -> bits ^ {})"
    bitmap_exprs = (
        f"IF(shingles = size(tokens), {name}, {fallback_template.format(bit)}) AS {name}"
        for name, bit in bit_exprs.items()
    )
    token_sets = aggregated.selectExpr("line", "tokens", *bitmap_exprs)
    return token_sets.join(lines.select("line", "place").distinct(), "line")


def _find_near_duplicate_lines(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the lines that are near duplicates of an earlier line.

    One match is enough, so a first pass checks each line against the earliest lines that contain
    its common tokens. This resolves large near-duplicate clusters without generating all their
    pairs. A second pass checks the unmatched lines against all earlier lines.
    """
    prefixes = _build_prefix_index(token_sets, threshold)
    common_prefixes = prefixes.filter(col("token") >= 1 << _CLASS_BIT)
    row_number = F.row_number().over(Window.partitionBy("token").orderBy("place"))
    earliest_lines = checkpoint_and_clean_shuffles(
        common_prefixes.withColumn("turn", row_number).filter(
            col("turn") <= _EARLIEST_LINES_PER_TOKEN
        )
    )
    best_pairs = (
        _generate_candidate_pairs(common_prefixes, earliest_lines, threshold)
        .groupBy("line")
        .agg(min_by("earlier", "least_difference").alias("earlier"))
    )
    matched = checkpoint_and_clean_shuffles(
        _verify_candidate_pairs(best_pairs, token_sets, threshold)
    )

    unmatched = prefixes.join(
        broadcast_if_small(matched, matched.count()), "line", "left_anti"
    )
    pairs = (
        _generate_candidate_pairs(unmatched, prefixes, threshold)
        .select("line", "earlier")
        .distinct()
    )
    return matched.union(
        checkpoint_and_clean_shuffles(
            _verify_candidate_pairs(pairs, token_sets, threshold)
        )
    )


def _build_prefix_index(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per line and prefix `token`, with the columns the candidate filters need.

    A prefix holds enough of a line's rarest tokens to overlap the prefix of any similar line.
    """
    size = F.size("tokens")
    prefix = F.slice("tokens", 1, (size - ceil(threshold * size) + 1).cast("int"))
    prefix_tokens = posexplode(prefix).alias("skipped", "token")
    return token_sets.select(
        "line", "place", size.alias("size"), *_BITMAP_COLUMNS, prefix_tokens
    )


def _generate_candidate_pairs(
    later_df: DataFrame, earlier_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the (`line`, `earlier`) pairs that share a prefix token and pass all filters."""
    size_x, size_y = col("x.size"), col("y.size")
    min_overlap = threshold / (1 + threshold) * (size_x + size_y)
    length_filter = least(size_x, size_y) >= threshold * greatest(size_x, size_y)
    positional_filter = (
        least(size_x - col("x.skipped"), size_y - col("y.skipped")) >= min_overlap
    )
    # The bitmaps' Hamming distance is a lower bound on the number of tokens only one line has.
    bitmap_distance = reduce(
        add, (expr(f"bit_count(x.{name} ^ y.{name})") for name in _BITMAP_COLUMNS)
    )
    bitmap_filter = bitmap_distance <= size_x + size_y - 2 * min_overlap
    x = later_df.select("token", struct(*later_df.drop("token").columns).alias("x"))
    y = earlier_df.select("token", struct(*earlier_df.drop("token").columns).alias("y"))
    return (
        salted_join(x, y, ["token"], "x.line", rows_per_salt=_LINES_PER_SALT)
        .filter(
            length_filter
            & positional_filter
            & bitmap_filter
            & expr("y.place < x.place")
        )
        .select(
            "x.line",
            col("y.line").alias("earlier"),
            bitmap_distance.alias("least_difference"),
        )
    )


def _verify_candidate_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the `line` of each pair whose Jaccard similarity is at least `threshold`."""
    pairs = checkpoint_and_clean_shuffles(pairs)
    token_sets = _semi_join(
        token_sets, pairs.select(explode(array("line", "earlier")).alias("line"))
    )
    overlap = F.size(array_intersect("tokens", "earlier_tokens"))
    total_size = F.size("tokens") + F.size("earlier_tokens")
    earlier_sets = token_sets.selectExpr("line AS earlier", "tokens AS earlier_tokens")
    return (
        salted_join(
            pairs, earlier_sets, ["earlier"], "line", rows_per_salt=_LINES_PER_SALT
        )
        .join(token_sets.select("line", "tokens"), "line")
        .filter((1 + threshold) * overlap >= threshold * total_size)
        .select("line")
    )


def _rebuild_text(retained: Column) -> Column:
    """Return a struct of the new `text`, `n_lines` and `n_removed`, splitting the text only once."""

    def filter_lines(lines: Column) -> Column:
        exempt_indices = F.filter(
            sequence(lit(0), array_size(lines) - 1),
            lambda i: isnull("doc_id") | ~has_words(lines[i]),
        )
        indices = sort_array(
            coalesce(concat(retained["numbers"], exempt_indices), exempt_indices)
        )
        return transform(indices, lambda i: lines[i])

    def build_result(lines: Column, remaining: Column) -> Column:
        return struct(
            array_join(remaining, "\n").alias("text"),
            zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
            zeroifnull(array_size(lines) - array_size(remaining))
            .cast("long")
            .alias("n_removed"),
        )

    return bind_once(
        split("text", "\n"),
        lambda lines: bind_once(
            filter_lines(lines), lambda remaining: build_result(lines, remaining)
        ),
    )
