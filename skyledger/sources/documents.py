"""Read and write saved responses: one UTF-8 JSON document per file, named `<file_id>.json`."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from skyledger.operators.skew import ensure_min_parallelism
from skyledger.session import pickle_module_by_value
from skyledger.sources.folders import any_path_matches, folder_uri, make_folder

pickle_module_by_value(__name__)


def save_documents(documents: DataFrame, folder: str) -> int:
    """Write each row's `content` unchanged to its own file, and return the number of files.

    Spark's writers generate their own file names, so the tasks write the files directly. Retries
    are idempotent: a retried task writes the same bytes to the same paths.
    """
    make_folder(documents.sparkSession, folder)
    uri = folder_uri(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _open_filesystem(uri)
        for batch in batches:
            for document in batch.to_pylist():
                with filesystem.open_output_stream(
                    f"{path}/{document['file_id']}.json"
                ) as file:
                    file.write(document["content"].encode("utf-8"))
            yield batch.select(["file_id"])

    contents = ensure_min_parallelism(documents.select("file_id", "content"))
    return contents.mapInArrow(write_partition, "file_id BIGINT").count()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per JSON file: `file_name`, `content`, and `file_id` if the name is numeric.

    Files are read with `wholetext`, because Spark's multi-line JSON reader accepts fragments of a
    malformed document.
    """
    if not any_path_matches(spark, folder):
        raise FileNotFoundError(f"No folder of saved documents at {folder}")
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    documents = files.selectExpr("_metadata.file_name", "value AS content")
    documents = documents.union(
        _list_empty_files(spark, folder).withColumn("content", lit(""))
    )
    return documents.withColumn(
        "file_id", substring_index("file_name", ".", 1).try_cast("long")
    )


def _list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names of zero-byte files for reporting. Spark lists them but does not scan them.

    The file listing is converted to a DataFrame inside the JVM, and no file is opened.
    """
    scanned = spark.read.load(folder, "binaryFile", pathGlobFilter="*.json")
    jvm = spark._jvm
    paths = jvm.scala.Predef.genericWrapArray(scanned._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listed = DataFrame(dataset.toDF(), spark).select(substring_index("value", "/", -1))
    return listed.subtract(scanned.select("_metadata.file_name"))


def _open_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
