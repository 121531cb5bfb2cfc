"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from skyledger.llm import text as texts
from skyledger.llm.line_dedup import (
    _explode_lines,
    _build_token_sets,
    remove_similar_lines,
)
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, create_df, generate_text, split


def reference_line_dedup(rows, threshold, width):
    seen, results = [], {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        retained_lines = []
        for line in text.split("\n"):
            words = split(line)
            shingles = {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width, 0) + 1)
            }
            matches = (
                Fraction(len(shingles & previous), len(shingles | previous))
                >= threshold
                for previous in seen
            )
            if not words or not any(matches):
                retained_lines.append(line)
            seen.append(shingles)
        results[doc_id] = (
            "\n".join(retained_lines),
            text.count("\n") + 1 - len(retained_lines),
        )
    return Counter((doc_id, *results.get(doc_id, (text, 0))) for doc_id, text in rows)


def count_result_rows(rows):
    return Counter((row.doc_id, row.text, row.n_removed) for row in rows)


@pytest.mark.parametrize("threshold, width", [("0.8", 5), ("0.5", 4), ("0.8", 1)])
def test_line_dedup_matches_reference(spark, monkeypatch, threshold, width):
    monkeypatch.setattr("skyledger.llm.line_dedup._LINES_PER_SALT", 4)
    rng = random.Random(1)
    base_lines = [
        generate_text(n, rng.choice([4, 9, 14, 60, 150]), rng.choice([12, 3000]))
        for n in range(30)
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), n, rng.randrange(4))
        for n in range(400)
    ]
    lines += [generate_text(f"alone {n}", 80) for n in range(50)] + ["", "  "] * 5
    rng.shuffle(lines)
    rows = [(n * 37 % 101, "\n".join(lines[n::92])) for n in range(92)]
    cleaned = remove_similar_lines(
        create_df(spark, rows), float(threshold), width
    ).collect()
    assert count_result_rows(cleaned) == reference_line_dedup(
        rows, Fraction(threshold), width
    )


def test_threshold_is_inclusive_and_removed_lines_still_match(spark):
    words = split(generate_text(0, 29))
    rows = [
        (n, " ".join(words[: num_shingles + 4]))
        for n, num_shingles in enumerate([16, 20, 25, 12])
    ]
    cleaned = remove_similar_lines(create_df(spark, rows)).orderBy("doc_id").collect()
    assert [row.n_removed for row in cleaned] == [0, 1, 1, 0]


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_rows() + [(950, "again\n" * 5000)]
    rows += [(951, apply_random_edits(generate_text("long", 60_000), 1, 9))]
    cleaned = remove_similar_lines(
        corpora.add_conflicting_columns(create_df(spark, rows))
    ).collect()
    expected_changes = {950: (950, "again\n", 4999), 951: (951, "", 1)}
    assert count_result_rows(cleaned) == Counter(
        expected_changes.get(row[0], (*row, 0)) for row in rows
    )
    corpora.assert_conflicting_columns_preserved(cleaned)


def test_query_plans_contain_no_python_udfs(spark, monkeypatch):
    docs = create_df(spark, [(1, generate_text(1, 30))])
    checkpointed_dfs = []
    original_checkpoint = type(docs).checkpoint
    spy = lambda df: checkpointed_dfs.append(df) or original_checkpoint(df)
    monkeypatch.setattr(type(docs), "checkpoint", spy)
    result_df = remove_similar_lines(docs)
    assert checkpointed_dfs and not any(
        map(corpora.runs_python, [*checkpointed_dfs, result_df])
    )


def test_empty_table(spark):
    assert remove_similar_lines(create_df(spark, [])).collect() == []


def test_words_split_on_ascii_whitespace_using_literal_space_delimiter(spark):
    inputs = [
        "a\tb\nc\vd\fe\rf  g",
        " \t\r\n",
        "",
        " x",
        "\x01",
        "\xa0",
        "é\u2003ü \x1c",
    ]
    docs = create_df(spark, list(enumerate([*inputs, None])))
    result_df = docs.select("doc_id", texts.words("text"), texts.has_words(docs.text))
    expected = [(split(text), bool(split(text))) for text in inputs] + [([], None)]
    assert [row[1:] for row in sorted(result_df.collect())] == expected
    assert ",  , -1)" in result_df.columns[1]


def test_each_distinct_token_flips_one_bitmap_bit(spark):
    docs = create_df(
        spark,
        [(1, generate_text(1, 200)), (2, "a b c d e f " * 8 + generate_text(2, 30))],
    )
    token_sets = _build_token_sets(_explode_lines(docs), 5).collect()
    assert len(token_sets) == 2
    for row in token_sets:
        flip_counts = Counter(token % 256 for token in row.tokens)
        bitmap = sum((row[f"bitmap_{word}"] % 2**64) << 64 * word for word in range(4))
        assert bitmap == sum(count % 2 << bit for bit, count in flip_counts.items())
