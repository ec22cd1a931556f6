"""Helpers for directories and small control files on any Spark-supported file system (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.frames import Schema, to_ddl, create_empty_df


class HadoopPath:
    """A path or glob pattern bound to its Hadoop file system. PySpark has no public API for this."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return bool(self._system.globStatus(self._path))

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the base name of each glob match, in order."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path) or ()
        ]

    def data_file_sizes(self) -> list[int]:
        """Return the size in bytes of each Parquet file at or below the path."""
        sizes = []
        files = (
            self._system.listFiles(self._path, True)
            if self._system.exists(self._path)
            else None
        )
        while files is not None and files.hasNext():
            if (status := files.next()).getPath().getName().endswith(".parquet"):
                sizes.append(status.getLen())
        return sizes

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self._path.toString())

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Raises ``FileExistsError`` if it already exists."""
        if self._system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the file or directory recursively. Use only on paths created by the running job."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    if not HadoopPath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(to_ddl(schema)).parquet(path)


def find_missing_columns(
    spark: SparkSession, path: str, columns: Iterable[str]
) -> set[str]:
    """Return the ``columns`` (given in lowercase) that are missing from every Parquet file.

    Schemas are merged across all files only if the first file checked is missing a column.
    """
    missing_columns = set(columns) if HadoopPath(spark, path).exists() else set()
    try:
        for merge_schema in (False, True):
            if missing_columns:
                missing_columns -= {
                    *map(
                        str.lower,
                        spark.read.parquet(path, mergeSchema=merge_schema).columns,
                    )
                }
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return set()  # the directory has no files
    return missing_columns
