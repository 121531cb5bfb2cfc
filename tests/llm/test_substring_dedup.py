"""Tests for passage deduplication against a reference that indexes every sliding window."""

import random
from collections import Counter

import pytest

from skyledger.llm import substring_dedup
from skyledger.llm.substring_dedup import remove_repeated_passages
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, create_df, generate_text, split


def reference_substring_dedup(rows, window):
    first_doc_by_ngram, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        words, removed_positions = split(text), set()
        for i in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_ngram.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window))
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), cleaned_text] += 1
    return results


def count_result_rows(rows):
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split(r.text))) for r in rows
    )


@pytest.mark.parametrize("window, first_length", [(13, 4), (50, 1), (3, 4)])
def test_substring_dedup_matches_reference(spark, window, first_length):
    rng = random.Random(2)
    passages = [
        generate_text(length, length) for length in (5, 12, 13, 14, 26, 51, 120)
    ]
    generate_fragments = lambda n: [
        generate_text(-n, 9),
        *rng.sample(passages, 2),
        apply_random_edits(passages[-1], n, 3),
    ]
    rows = [
        (n * 37 % 101 - 50, "\n".join(rng.sample(generate_fragments(n), 2)))
        for n in range(80)
    ]
    rows += [(100 + n, generate_text(n, 400, vocabulary=2)) for n in range(10)]
    cleaned = remove_repeated_passages(
        create_df(spark, rows), window, first_length
    ).collect()
    assert count_result_rows(cleaned) == reference_substring_dedup(rows, window)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    rows = [(1, "a b c"), (2, "  x\ty\na b\tc z\n"), (3, "p q r p q r")]
    rows += [(4, "a b c 1"), (4, "a b c 2")]
    cleaned = (
        remove_repeated_passages(create_df(spark, rows), 3)
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.text for row in cleaned] == [
        "a b c",
        "  x\ty\nz\n",
        *(row[1] for row in rows[2:]),
    ]
    assert [row.removed_spans for row in cleaned] == [[], [(2, 5)], [], [], []]


def test_length_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    lengths = []
    original_level = substring_dedup._level
    spy = lambda texts, length, *args: lengths.append(length) or original_level(
        texts, length, *args
    )
    monkeypatch.setattr(substring_dedup, "_level", spy)
    rows = [
        (n, f"{generate_text(n, 200)} {generate_text('shared', 10)}") for n in range(3)
    ]
    cleaned = remove_repeated_passages(create_df(spark, rows), window=100).collect()
    assert lengths == [4, 8] and not any(row.n_removed for row in cleaned)


def test_edge_case_rows_and_conflicting_columns(spark):
    rows = corpora.make_edge_case_rows() + [
        (950, apply_random_edits(generate_text("long", 60_000), 1, 50))
    ]
    cleaned = remove_repeated_passages(
        corpora.add_conflicting_columns(create_df(spark, rows))
    ).collect()
    assert count_result_rows(cleaned) == reference_substring_dedup(rows, 13)
    assert [row.text for row in cleaned if row.doc_id == 900] == [None]
    corpora.assert_conflicting_columns_preserved(cleaned)


def test_empty_table(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []
