"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, data_dir)` applied to the previous stage's full output.
All but the last return the `documents` schema. `run` materializes each result as Parquet in shared
cluster storage, so losing an executor never recomputes an earlier stage. Given a work directory,
an interrupted run resumes after its last completed stage.

Every stage accepts nulls in any column and texts of any length, breaks ties by `doc_id`, drops
extra columns and returns empty output for empty input. Duplicate rows remain until the third stage.

    spark-submit corpus_pipeline.py /data/export /data/sequences --work-dir /shared/corpus-2024-05
"""

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from skyledger.llm.language_id import fit_language_model, identify_language
from skyledger.llm.line_dedup import remove_similar_lines
from skyledger.llm.mixing import explode_copies
from skyledger.llm.packing import assemble_sequences
from skyledger.llm.queries import held_out, read_table, standard_mix, standard_packing
from skyledger.llm.simhash_dedup import drop_near_duplicates
from skyledger.llm.text import has_words, word_count
from skyledger.session import get_session
from skyledger.sources.folders import list_subfolders_containing
from skyledger.workspace import scratch_path, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Low enough to accept a text split evenly between two known languages.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents in one of the labelled languages and fill null `lang` with the prediction.

    Drops texts that are null, empty or have no letters. Returns no rows if no document is labelled.
    """
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    accepted_docs = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    return accepted_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier lines, then drop documents with no words left."""
    cleaned = remove_similar_lines(docs).filter(has_words(col("text")))
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest `doc_id` per group."""
    return drop_near_duplicates(docs, radius=2, shingle_words=3).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share of the word count.

    Documents with no words are dropped.
    """
    return explode_copies(standard_mix(docs, word_count("text"))).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows, including copies, returning one row per chunk with its token ids and position.

    A null or empty text yields only the end-of-document token.
    """
    return standard_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("mix_sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir`. Empty input yields no chunks.

    Stages with completed output in `work_dir` are skipped, so do not reuse it for a different
    input. Each attempt writes to its own directory, and incomplete attempts are ignored.
    """
    base_dir = work_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{base_dir}/{name}"
        if completed_attempts := list_subfolders_containing(
            spark, stage_dir, "_SUCCESS"
        ):
            docs = spark.read.parquet(f"{stage_dir}/{completed_attempts[0]}")
        else:
            docs = materialize(
                stage(spark, docs, data_dir), f"{stage_dir}/{uuid.uuid4().hex}"
            )
    return docs


def main() -> None:
    """Run the pipeline and write one row per padded training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="a folder that holds documents.parquet")
    parser.add_argument("out", help="the new Parquet table to write")
    parser.add_argument(
        "--work-dir", help="a shared folder for the stages; reuse it to resume"
    )
    options = parser.parse_args()
    chunks = run(get_session(), options.data_dir, options.work_dir)
    assemble_sequences(chunks).write.parquet(options.out)


if __name__ == "__main__":
    main()
