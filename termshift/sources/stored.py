"""Immutable, write-once Parquet tables."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termshift.sources import files

# A DataFrame, or a factory function for cases where just building the DataFrame triggers Spark jobs.
Rows = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """The data paths and schema of a stored table."""

    paths: tuple[str, ...]
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        return spark.read.schema(self.schema).parquet(*self.paths)

    def extended(self, other: "StoredTable") -> "StoredTable":
        """Return this table with another table's paths appended. No files are modified."""
        return StoredTable(self.paths + other.paths, self.schema)

    def to_json(self) -> dict:
        """Serialize the table metadata for control files."""
        return {"paths": list(self.paths), "schema": self.schema.json()}

    @classmethod
    def from_json(cls, metadata: dict) -> "StoredTable":
        """Deserialize the metadata produced by :meth:`to_json`."""
        schema = StructType.fromJson(json.loads(metadata["schema"]))
        return cls(tuple(metadata["paths"]), schema)


def write(frame: DataFrame, path: str, **options: object) -> StoredTable:
    """Write a DataFrame as Parquet to a new folder."""
    frame.write.options(**options).mode("errorifexists").parquet(path)
    return StoredTable((path,), frame.schema)


def find(spark: SparkSession, folder: str) -> StoredTable | None:
    """Return the table that :func:`write_once` committed to a folder, or None if there is none."""
    metadata = files.read_json(spark, f"{folder}/table.json")
    return StoredTable.from_json(metadata) if metadata else None


def write_once(
    spark: SparkSession, folder: str, rows: Rows, **options: object
) -> StoredTable:
    """Compute and write a table, unless an earlier attempt has already committed it.

    Each attempt writes to its own folder and then creates a commit marker that points to it. Output
    from a crashed attempt has no marker, so it is never read and needs no cleanup.
    """
    if existing := find(spark, folder):
        return existing
    df = rows() if callable(rows) else rows
    table = write(df, f"{folder}/data-{uuid.uuid4().hex[:12]}", **options)
    return StoredTable.from_json(
        files.create_json_if_absent(spark, f"{folder}/table.json", table.to_json())
    )
