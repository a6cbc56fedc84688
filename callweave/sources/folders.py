"""Folder operations on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so a job fails before doing any work."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Create the completion marker indicating that ``folder`` is fully written."""
    fs, marker_path = locate(spark, f"{folder}/{_FINISHED}")
    fs.createNewFile(marker_path)


def list_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted subfolder names of ``parent``, or an empty list if it does not exist."""
    fs, pattern = locate(spark, f"{parent}/*")
    return sorted(
        entry.getPath().getName()
        for entry in fs.globStatus(pattern) or ()
        if entry.isDirectory()
    )


def list_completed_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subfolders of ``parent`` that have a completion marker."""
    fs, pattern = locate(spark, f"{parent}/*/{_FINISHED}")
    return sorted(
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    )
