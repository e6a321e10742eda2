"""Metadata lookups and marker file I/O for any Hadoop-compatible file system."""

import secrets

from pyspark.sql import SparkSession

# By default a file stream ignores files over a week older than the latest, such as restored files.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` as a local OS path, or None if it is not on the local file system."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_folder_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_times(spark: SparkSession, directory: str) -> dict[str, float]:
    """Return the modification time of each directory entry in epoch seconds, keyed by name."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    statuses = fs.listStatus(hadoop_path)
    return {
        status.getPath().getName(): status.getModificationTime() / 1000
        for status in statuses
    }


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def unique_attempt_options() -> dict[str, int]:
    """Return writer options that give a write its own staging directory.

    By default all writes to a path share one staging directory, so an append would also commit
    files left behind by a killed job and duplicate their rows.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
