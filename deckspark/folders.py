"""Directory utilities that work on any file system Spark is configured for."""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_directory(spark: SparkSession, path: str) -> Iterator[str]:
    """List the names of a directory's direct children; empty if the directory does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return (entry.getPath().getName() for entry in entries)


def list_files_recursive(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, int, int]]:
    """Yield the path, size and modification time in milliseconds of each file under ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    files = file_system.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        yield status.getPath().toUri().getPath(), status.getLen(), status.getModificationTime()


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that executors resolve it consistently."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def task_storage(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Return a serializable PyArrow file system for use in tasks, and ``path`` resolved within it.

    S3 credentials and endpoints are copied from Spark's configuration. Storage that PyArrow can't
    access raises ``OSError`` on the driver, before any task starts.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    scheme = uri.getScheme()
    authority = uri.getAuthority() or ""
    uri_path = uri.getPath()
    if scheme == "file":
        return fs.LocalFileSystem(), uri_path
    if scheme in ("s3", "s3a"):
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        options = {
            option: conf.get(f"fs.s3a.bucket.{authority}.{key}")
            or conf.get(f"fs.s3a.{key}")
            for key, option in S3_OPTIONS.items()
        }
        configured_options = {
            option: value for option, value in options.items() if value
        }
        return fs.S3FileSystem(**configured_options), authority + uri_path
    try:
        return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(uri_path)}")
    except (OSError, ValueError) as error:
        raise OSError(
            f"tasks can't open files in {path} through PyArrow: {error}"
        ) from error


def is_open_to_tasks(spark: SparkSession, path: str) -> bool:
    """Return whether ``task_storage`` can create a PyArrow file system for ``path``."""
    try:
        task_storage(spark, path)
    except OSError:
        return False
    return True


def commit_directory(spark: SparkSession, finished: str, target: str) -> None:
    """Rename a fully written directory to ``target``, which must not already exist."""
    file_system, source = _get_fs_and_path(spark, finished)
    _, destination = _get_fs_and_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(source, destination):
        raise OSError(f"could not rename {finished} to {target}")


class ManagedDirectory:
    """A library-owned directory, named by replacing ``{}`` in ``name`` with a random UUID.

    The library never deletes anything other than managed directories.
    """

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = f"{parent.rstrip('/')}/{name.format(uuid.uuid4().hex)}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class TemporaryDirectory(ManagedDirectory):
    """A ``ManagedDirectory`` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "deckspark-{}")
        self._file_system.deleteOnExit(self._location)
