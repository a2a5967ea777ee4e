"""File listing and small-file I/O on any file system that Spark can access (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

LINE_READERS = 16


class Location:
    """A path on one of the session's Hadoop file systems. ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(self._settings)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and host, so that it resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def plain_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def data_files(self) -> list[str]:
        """Recursively list the files at this path or glob, sorted by path.

        Names starting with ``_`` or ``.`` are skipped, as in Spark's readers. Spark does the listing, on the
        executors if there are many directories.
        """
        self._matches()
        files_df = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self._text)
        )
        return sorted(
            unquote(uri).replace(":///", ":/", 1) for uri in input_files(files_df)
        )

    def any_data_file(self) -> str | None:
        """Return one of :meth:`data_files` without listing every directory, or ``None`` if there are none."""
        return next(self._walk(self._matches()), None)

    def _matches(self) -> Iterable:
        matches = self._files.globStatus(self._path)
        if not matches:
            raise FileNotFoundError(f"{self} does not exist")
        return matches

    def _walk(self, entries: Iterable) -> Iterator[str]:
        for entry in entries:
            if entry.isDirectory():
                children = self._files.listStatus(entry.getPath())
                yield from self._walk(
                    child
                    for child in children
                    if child.getPath().getName()[0] not in "_."
                )
            else:
                yield entry.getPath().toString()

    def first_line(self, encoding: str = "UTF-8") -> str | None:
        """Return the first line of a plain or compressed file, or ``None`` if the file is empty."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(self._path)
        raw_stream = self._files.open(self._path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            reader = self._java("java.io.InputStreamReader")(stream, encoding)
            return self._java("java.io.BufferedReader")(reader).readLine()

    def publish_line(self, line: str) -> None:
        """Atomically create this file with one line of text."""
        self.publish(f"{line}\n".encode())

    def publish(self, content: bytes) -> None:
        """Atomically create this file by writing a temporary file and renaming it."""
        temp_path = self._java("org.apache.hadoop.fs.Path")(
            self._path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self} already exists")

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        self._files.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[Location]:
        """Yield a unique subdirectory path and delete it recursively when the context exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._files.delete(temp_dir._path, True)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def input_files(df: DataFrame) -> list[str]:
    """Return the same paths as ``DataFrame.inputFiles``, fetched from the JVM in one call instead of one per file."""
    mapper = getattr(
        df.sparkSession._jvm, "com.fasterxml.jackson.databind.ObjectMapper"
    )()
    return json.loads(mapper.writeValueAsString(df._jdf.inputFiles()))


def first_lines(
    spark: SparkSession, files: Iterable[str], encoding: str = "UTF-8"
) -> list[str | None]:
    """Read the first line of each file. Uses a thread pool because opening remote files is I/O-bound."""
    with ThreadPoolExecutor(LINE_READERS) as pool:
        return list(
            pool.map(lambda file: Location(spark, file).first_line(encoding), files)
        )
