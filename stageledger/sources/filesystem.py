"""File operations that Spark's readers and writers do not provide, for any storage system that Spark supports."""

import csv
import uuid
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self, location: str) -> str:
        """Return the percent-encoded URI of a location, qualified with the scheme that Spark would use."""
        return self._files.makeQualified(self._path(location)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def partitions(self, directory: str, column: str) -> dict[str, str]:
        """Map each partition value to the path of its ``column=value`` subdirectory."""
        prefix = f"{column}="
        return {
            unquote(name.removeprefix(prefix)): f"{directory}/{name}"
            for name in self.names(directory)
            if name.startswith(prefix)
        }

    def data_files(self, directory: str) -> list[str]:
        """List the files in a directory recursively, excluding the hidden ones that Spark skips."""
        paths = []
        for status in self._files.listStatus(self._path(directory)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                paths += (
                    self.data_files(f"{directory}/{name}")
                    if status.isDirectory()
                    else [f"{directory}/{name}"]
                )
        return sorted(paths)

    def size(self, uri: str) -> int:
        """Return a file's size in bytes, given its percent-encoded URI as returned by `DataFrame.inputFiles`."""
        return self._files.getFileStatus(
            self._path(self._jvm.java.net.URI(uri))
        ).getLen()

    def csv_header(self, file: str) -> list[str]:
        """Return the header fields of a plain or compressed UTF-8 CSV file, or an empty list for an empty file."""
        path, io = self._path(file), self._jvm.java.io
        codec = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._files.getConf()
        ).getCodec(path)
        with closing(self._files.open(path)) as raw:
            stream = codec.createInputStream(raw) if codec else raw
            with closing(
                io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
            ) as reader:
                lines = (
                    line.removeprefix("\ufeff") + "\n"
                    for line in iter(reader.readLine, None)
                )
                return next(csv.reader(lines), [])

    def write(self, file: str, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        with closing(self._files.create(self._path(file), False)) as stream:
            stream.write(content)

    def touch(self, file: str) -> None:
        """Atomically create an empty file. Fails if it already exists."""
        self._files.create(self._path(file), False).close()


class ScratchFolder(FileSystem):
    """A randomly named scratch directory under `parent`. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        """Delete the directory and everything this run wrote to it."""
        self._files.delete(self._path(self.location), True)
