"""File operations built on the Hadoop FileSystem API, so they support any path Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, order=True)
class FileInfo:
    """Metadata identifying a file version. Instances sort by modification time, then by name."""

    modified_ms: int
    name: str
    size: int


class Location:
    """A file or directory on a local or distributed file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.hadoop_path.getParent().toString() or ".")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def info(self) -> FileInfo:
        """Return the file's current metadata."""
        return _to_file_info(self.file_system.getFileStatus(self.hadoop_path))

    def files(self) -> list[FileInfo]:
        """List files non-recursively, oldest first, excluding hidden files that Spark ignores."""
        statuses = self.file_system.listStatus(self.hadoop_path)
        file_infos = [_to_file_info(status) for status in statuses if status.isFile()]
        return sorted(file for file in file_infos if _is_visible(file.name))

    def folders(self) -> list[str]:
        """List the names of the immediate subdirectories."""
        statuses = self.file_system.listStatus(self.hadoop_path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self) -> bool:
        """Create an empty file if none exists. Return whether this call created it."""
        return self.file_system.createNewFile(self.hadoop_path)

    def create(self, content: bytes, modified_ms: int | None = None) -> None:
        """Create the file atomically by renaming a temporary file. It must not already exist."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if modified_ms is not None:
            self.file_system.setTimes(temp_file.hadoop_path, modified_ms, -1)
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename within the same file system. Raise ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> None:
    """Write Parquet files to a new directory.

    No ``_SUCCESS`` marker is needed, since the path is only passed on after a successful write.
    """
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.options(**options or {}).parquet(path, partitionBy=partition_by or None)


def read_text_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read files like ``spark.read.text``, but pass all paths to the JVM in one Py4J call."""
    separator = getattr(spark._jvm, "java.util.regex.Pattern").compile("\0")
    java_paths = separator.split("\0".join(map(escape_glob, paths)))
    return DataFrame(spark._jsparkSession.read().text(java_paths), spark)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file, including empty files. Paths stay in the JVM."""
    spark = df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    paths = array_seq.unsafeWrapArray(df._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(spark._jsparkSession.createDataset(paths, encoder), spark).toDF(
        "path"
    )


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _to_file_info(status) -> FileInfo:
    return FileInfo(
        status.getModificationTime(), status.getPath().getName(), status.getLen()
    )


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", ".")) and not name.endswith("._COPYING_")
