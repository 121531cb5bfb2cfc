"""File and folder operations on the Hadoop file system configured for the Spark session."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import timedelta

from pyspark.sql import SparkSession


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create `folder` and its parents if they do not exist."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def any_path_matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob `pattern`."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(path))


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the immediate subfolders of `folder`."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return [
        entry.getPath().getName()
        for entry in filesystem.listStatus(path)
        if entry.isDirectory()
    ]


def list_subfolders_containing(
    spark: SparkSession, folder: str, file: str
) -> list[str]:
    """Return the sorted names of the immediate subfolders of `folder` that contain `file`."""
    filesystem, pattern = _resolve_hadoop_path(spark, f"{folder}/*/{file}")
    hadoop = spark._jvm.org.apache.hadoop
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    paths = hadoop.fs.FileUtil.stat2Paths(filesystem.globStatus(pattern))
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString()
    return sorted(
        path.rpartition("/")[2] for path in joined_paths.split(f"/{file}")[:-1]
    )


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, timedelta]:
    """Return the modification time of each entry in `folder`, as an offset from the epoch."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return {
        entry.getPath().getName(): timedelta(milliseconds=entry.getModificationTime())
        for entry in filesystem.listStatus(path)
    }


def read_text(spark: SparkSession, file: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    filesystem, path = _resolve_hadoop_path(spark, file)
    if not filesystem.exists(path):
        return None
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing contents."""
    filesystem, path = _resolve_hadoop_path(spark, file)
    with closing(filesystem.create(path, True)) as stream:
        stream.write(text.encode())


@contextmanager
def temporary_file(spark: SparkSession, folder: str, name: str) -> Iterator[None]:
    """Create an empty file and delete it on exit. Fail if the file already exists."""
    filesystem, path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    filesystem.create(path, False).close()
    try:
        yield
    finally:
        filesystem.delete(path, False)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder, recursively."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def get_file_count_and_size(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the recursive file count and total bytes of `folder`, or (0, 0) if it is missing."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(path):
        return 0, 0
    summary = filesystem.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of `folder`, with its scheme, as the catalog stores it."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toString()


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the percent-encoded form of `absolute_path`, for libraries that expect a URI."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
