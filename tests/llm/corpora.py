"""Small synthetic text corpora and shared test helpers."""

import random
import re

from pyspark.sql.functions import lit

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    found spans verdict plan part mark row words start line place text_hash fingerprint hash
    weight size count score rate copies node trust key_0 pool shard
""".split()


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, length, vocabulary=3000):
    """Generate text of variable-length words sampled uniformly from a vocabulary."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(vocabulary) for _ in range(length)]
    return " ".join(f"{'wé'[n % 2] * (1 + n % 7)}{n}" for n in word_ids)


def apply_random_edits(text, seed, num_edits):
    """Return the text with randomly chosen words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), split(text)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[f"edit{seed}"], [], [words[index]] * 2])
    return " ".join(words)


def make_edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, null and boundary IDs, and a duplicate row."""
    duplicate_row = (905, generate_text("twice", 40))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, generate_text("long", 60_000)),
        (904, "no break here \x00 \x1c 😀 İ"),
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1]),
        (-(2**63), "one"),
        (2**63 - 1, "ONE"),
    ]


def create_df(spark, rows, schema="doc_id BIGINT, text STRING"):
    return spark.createDataFrame(rows, schema).coalesce(3)


def add_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in [*CONFLICTING_COLUMNS, "a.b"]})


def assert_conflicting_columns_preserved(rows, replaced=()):
    assert rows
    assert all(
        row[name] == "mine"
        for row in rows
        for name in {*CONFLICTING_COLUMNS, "a.b"} - {*replaced}
    )


def runs_python(rows):
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
