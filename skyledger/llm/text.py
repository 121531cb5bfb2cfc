"""Spark expressions for splitting text into words and shingles.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return, matching the JVM's definition of `\\S`.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
    when,
)


def words(text: Column | str) -> Column:
    """Split text into an array of words; null gives an empty array."""
    text = coalesce(text, lit(""))
    needs_regex = reduce(or_, (text.contains(char) for char in "\n\t\r\v\f"))
    # Splitting on a single literal character avoids the much slower regex path.
    tokens = when(needs_regex, split(text, r"\s+")).otherwise(split(text, " "))
    return array_remove(tokens, "")


def word_count(text: Column | str) -> Column:
    """Count the words in a text; null gives 0."""
    return size(words(text)).cast("long")


def has_words(text: Column) -> Column:
    """Check whether a text contains at least one word; null gives null."""
    # The first character is usually enough, which avoids decoding the whole text for the regex.
    return (F.ascii(text) > ord(" ")) | text.rlike(r"\S")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return transform(array(value), func)[0]


def explode_shingles(
    df: DataFrame, shingle_words: int
) -> tuple[DataFrame, list[Column]]:
    """Explode `text` into one row per shingle, returning the rows and a column per shingle word.

    Other columns are preserved and a `words` array is added. A text shorter than `shingle_words`,
    even an empty one, gives one row with nulls for the missing words. The shingles are never
    materialised as an array.
    """
    tokenised = df.withColumn("words", words("text")).drop("text")
    starts = sequence(lit(0), greatest(size("words") - shingle_words, lit(0)))
    shingle_cols = [
        get("words", col("start") + offset) for offset in range(shingle_words)
    ]
    return tokenised.withColumn("start", explode(starts)), shingle_cols
