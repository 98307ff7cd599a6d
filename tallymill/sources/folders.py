"""Folder operations using the Hadoop FileSystem API, for any storage that Spark can read."""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Shared by all batch and streaming text and CSV readers so that they include subfolders.
RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True}


class Folder:
    """A path on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def add_marker(self, name: str, content: str) -> None:
        """Atomically create a marker file in the folder. Fail if it already exists."""
        temp_file = self / f"_{uuid.uuid4().hex}"
        target = self / name
        stream = self._files.create(temp_file._location, False)
        stream.write(content.encode())
        stream.close()
        # Unlike FileSystem.rename, FileContext.rename refuses to overwrite on every file system.
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        no_options = self._spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 0
        )
        try:
            context.rename(temp_file._location, target._location, no_options)
        except Py4JJavaError as error:
            temp_file.remove()
            if target.exists():
                raise FileExistsError(f"{target.path} exists already") from error
            raise

    def read_marker(self, name: str) -> str:
        """Return the contents of a marker file created by ``add_marker``."""
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._files.delete(self._location, True)


def require_new_folder(spark: SparkSession, path: str) -> None:
    """Fail fast if ``path`` already exists."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"the output folder exists already: {path}")


def require_safe_to_overwrite(spark: SparkSession, path: str, extension: str) -> None:
    """Fail if ``path`` contains anything other than Spark output for the given file extension.

    Spark's overwrite mode empties the target folder, so a mistyped path could cause data loss.
    """
    spark_output_pattern = re.compile(
        rf"\.?(part-.*\.{extension}|_SUCCESS|_temporary)(\.crc)?"
    )
    for name in Folder(spark, path).names():
        if not spark_output_pattern.fullmatch(name):
            raise FileExistsError(
                f"{path} is not replaced: {name} is no earlier output"
            )
