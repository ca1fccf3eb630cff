"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that ingests new files regardless of age.

    By default, Spark skips files more than a week older than the newest file.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class Storage:
    """Lists and publishes files using the session's credentials. Only deletes directories that it created."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._api = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._api.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._temporary = []

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern."""
        fs, path = self._open(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or ()
        )

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob pattern."""
        fs, path = self._open(pattern)
        return len(fs.globStatus(path) or ())

    def write_note(self, file_path: str, text: str) -> None:
        """Write a single line to a small metadata file, overwriting its contents."""
        fs, path = self._open(file_path)
        with closing(fs.create(path, True)) as stream:
            stream.write(f"{text}\n".encode())

    def read_note(self, file_path: str) -> str | None:
        """Return the line written by `write_note`, or None if the file is missing, unreadable or truncated."""
        fs, path = self._open(file_path)
        if not fs.exists(path):
            return None
        try:
            with closing(fs.open(path)) as stream:
                text = bytes(stream.readAllBytes()).decode()
        except Py4JJavaError:
            return None
        return text[:-1] if text.endswith("\n") else None

    def make_temporary(self, dir_path: str) -> str:
        """Create a temporary directory that is deleted on application exit. The path must not already exist."""
        fs, path = self._make_new(dir_path)
        fs.deleteOnExit(path)
        self._temporary.append((fs, path))
        return dir_path

    def remove_temporary(self) -> None:
        """Delete the directories created by this instance's `make_temporary` without waiting for application exit."""
        while self._temporary:
            fs, path = self._temporary.pop()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    @contextmanager
    def staging(self, parent_dir: str) -> Iterator[str]:
        """Yield a new hidden staging directory under `parent_dir` and delete it when the context exits."""
        staging_dir = f"{parent_dir}/.staging-{uuid.uuid4().hex}"
        fs, path = self._make_new(staging_dir)
        try:
            yield staging_dir
        finally:
            fs.delete(path, True)

    def parent(self, file_path: str) -> str:
        """Return the parent directory of `file_path`."""
        fs, path = self._open(file_path)
        return fs.makeQualified(path).getParent().toString()

    def publish(self, staged_path: str, target_path: str) -> None:
        """Rename a staged file to its final path, overwriting an existing file but never a directory."""
        fs, path = self._open(target_path)
        source = self._path(staged_path)
        if not fs.exists(path):
            if not fs.rename(source, path):
                raise OSError(f"could not write {target_path}")
        elif fs.getFileStatus(path).isDirectory():
            raise IsADirectoryError(f"{target_path} is a folder; name a file instead")
        else:
            options = self._gateway.new_array(self._api.Options.Rename, 1)
            options[0] = self._api.Options.Rename.OVERWRITE
            file_context = self._api.FileContext.getFileContext(fs.getUri(), self._conf)
            file_context.rename(source, fs.makeQualified(path), options)

    def _open(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._conf), path

    def _make_new(self, dir_path: str):
        fs, path = self._open(dir_path)
        if fs.exists(path) or not fs.mkdirs(path):
            raise OSError(f"could not make a new folder {dir_path}")
        return fs, path
