"""Utilities for small files and directories on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system, such as a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing regular file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def has_files(self) -> bool:
        """Return whether the path is a file or a directory containing a file at any depth."""
        return self._fs.listFiles(self._path, True).hasNext()

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str | None:
        """Return the first non-empty line of a plain or compressed text file, if any."""
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._fs.getConf()).getCodec(self._path)
        stream = self._fs.open(self._path)
        decompressed = codec.createInputStream(stream) if codec else stream
        stream_reader = self._java("java.io.InputStreamReader")(decompressed, "UTF-8")
        buffered_reader = self._java("java.io.BufferedReader")(stream_reader)
        try:
            return next(filter(None, iter(buffered_reader.readLine, None)), None)
        finally:
            buffered_reader.close()

    def write_text(self, text: str) -> None:
        """Write a new text file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_file = HadoopPath(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def publish_as(self, target: HadoopPath) -> None:
        """Rename this fully written file to `target`, overwriting any existing file."""
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._fs.mkdirs(target._path.getParent())
        context_class = self._java("org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(self._fs.getUri(), self._fs.getConf())
        context.rename(
            *(self._fs.makeQualified(file._path) for file in (self, target)), options
        )

    def new_subfolder(self, prefix: str) -> UniqueFolder:
        """Return a uniquely named subdirectory path without creating it."""
        return UniqueFolder(self, prefix)

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)


class UniqueFolder(HadoopPath):
    """A randomly named directory. Runs may only delete directories of this type that they created."""

    def __init__(self, parent: HadoopPath, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
