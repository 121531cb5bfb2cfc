"""Tests for the corpus queries and pipeline on the sample export and synthetic edge-case rows."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg, concat, expr, lit, raise_error

import corpus_pipeline
from skyledger.llm import duckdb_sql, queries
from tests.llm import corpora
from tests.llm.corpora import apply_random_edits, create_df, generate_text

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def compute_holdout_accuracy(predictions, labels, match_expr):
    holdout_df = predictions.where("held_out").join(labels, "doc_id")
    return holdout_df.agg(avg(expr(match_expr).cast("int"))).first()[0]


def test_deduplicated_passages_match_duckdb(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.execute(
        duckdb_sql.WORDS_LEFT_AFTER_REPEATED_PASSAGES
    ).fetchall()
    assert sorted(queries.deduplicated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_language_id_holdout_accuracy(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions = queries.document_languages(spark, sample_dir)
    assert compute_holdout_accuracy(predictions, docs, "lang = lang_pred") >= 0.98


def test_toxicity_holdout_accuracy(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    predictions = queries.document_toxicity(spark, sample_dir)
    assert compute_holdout_accuracy(predictions, labels, "toxic = predicted") >= 0.97


def test_nearest_embeddings_meet_recall_target(spark, sample_dir):
    vectors = queries.read_table(spark, sample_dir, "embeddings").toPandas()
    ids = vectors.vec_id.to_numpy()
    matrix = np.stack(vectors.embedding).astype(float)
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    nearest_ids = ids[np.argsort(-scores)[:, :20]]
    expected = {
        (query_id, n)
        for query_id, row in zip(ids, nearest_ids)
        if query_id % 20 == 0
        for n in row
    }
    actual = (
        queries.nearest_embeddings(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(
        expected & {*map(tuple, actual)}
    ) >= 0.9 * len(expected)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    story = generate_text("story", 5000)
    footer = generate_text("footer", 12)
    sources = ["a", "b", None]
    rows = [
        (n, f"{generate_text(n, 1500)}\n{footer}", "xx", sources[n % 3], 0)
        for n in range(60)
    ]
    rows += [(100, story, None, "a", None), (101, "12345", "xx", "a", 5)]
    rows += [(102, story.replace("w", "W"), "xx", "a", 0)]
    rows += [(103, apply_random_edits(story, 1, 3), "xx", "a", 0)]
    rows += [(*row, None, "a", None) for row in corpora.make_edge_case_rows()]
    docs = create_df(spark, rows, DOCUMENT_SCHEMA)
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == create_df(spark, [], DOCUMENT_SCHEMA).dtypes
        stage(spark, corpora.add_conflicting_columns(docs), "").write.parquet(
            str(tmp_path / name)
        )
        docs = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs.collect())

    known_lang_ids, line_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        {row.doc_id for row in output} for output in outputs
    )
    assert {row[0] for row in rows} - known_lang_ids == {101, 900, 901, 902}
    assert known_lang_ids - line_dedup_ids == {103} and [
        r.doc_id for r in outputs[1] if footer in r.text
    ] == [0]
    assert all(row.n_chars == len(row.text) and row.lang == "xx" for row in outputs[1])
    assert line_dedup_ids - near_dedup_ids == {102, 2**63 - 1} and len(
        outputs[2]
    ) == len(near_dedup_ids)
    copy_counts = Counter(row.doc_id for row in outputs[3])
    assert packed_ids == mixed_ids < near_dedup_ids and max(copy_counts.values()) == 2
    assert (
        Counter(chunk.doc_id for chunk in outputs[4] if chunk.start == 0) == copy_counts
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", {900, 901, 902}),
        ("line_dedup", {900, 901, 902}),
        ("simhash_near_dedup", {901, 902, 2**63 - 1}),
        ("mix_sources", {900, 901, 902}),
        ("packing", set()),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, dropped):
    rows = [
        (n, text, "xx" if text else None, None, None)
        for n, text in corpora.make_edge_case_rows()
    ]
    docs = corpora.add_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    output = dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()
    assert {row.doc_id for row in output} == {row[0] for row in rows} - dropped


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    create_df(spark, [(1, "abc")]).write.parquet(f"{tmp_path}/documents.parquet")

    def make_append_stage(suffix):
        return lambda spark, docs, data_dir: docs.withColumn(
            "text", concat("text", suffix)
        )

    def run_pipeline(*suffixes):
        stages = [
            (f"stage_{n}", make_append_stage(suffix))
            for n, suffix in enumerate(suffixes)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")

    with pytest.raises(Exception, match="stopped halfway"):
        run_pipeline(lit(" first"), raise_error("stopped halfway"))
    assert (
        run_pipeline(lit(" again"), lit(" second")).first().text == "abc first second"
    )


@pytest.mark.parametrize("rows", [[], [(1, "abc def", "xx", "a", 7)]])
def test_pipeline_handles_empty_and_single_row_input(spark, tmp_path, rows):
    create_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == {row[0] for row in rows}
