"""A consistent snapshot of the billing tables, read with their declared schemas."""

from collections.abc import Iterable, Mapping
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termshift.errors import SchemaError
from termshift.session import apply_default_settings, run_in_parallel
from termshift.sources import files
from termshift.sources.schemas import SCHEMAS, resolve_schema
from termshift.sources.stored import StoredTable

# Billing tables have skewed keys. Without this setting, Spark skips skew join optimization
# when the join is followed by an aggregation on the same key.
_SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


@lru_cache(maxsize=256)
def _read_footer_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    """Read a table's schema from its Parquet footers. This triggers a Spark job, so the result is
    cached until the table's modification time changes."""
    return spark.read.parquet(path).schema


class Tables:
    """The ``<name>.parquet`` tables of a source folder, overlaid with tables published by jobs.

    ``tables["services"]`` returns a DataFrame. A missing table, missing column or type mismatch
    raises :class:`SchemaError` on access, rather than producing nulls halfway through a job.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        published: Mapping[str, StoredTable] | None = None,
    ):
        apply_default_settings(spark, _SKEW_JOIN_SETTINGS)
        self.spark = spark
        self.source = source
        self.published = dict(published or {})
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table as a DataFrame. Its files are listed once, so every read sees the same ones."""
        if name not in self._frames:
            self._frames[name] = self.locate(name).read(self.spark)
        return self._frames[name]

    def has(self, name: str) -> bool:
        """Return whether the table has been published or is an input table present in the source."""
        path = f"{self.source}/{name}.parquet"
        return (
            name in self.published or name in SCHEMAS and files.exists(self.spark, path)
        )

    def get(self, name: str) -> DataFrame | None:
        """Return a published table, or None if no job has published it yet."""
        return self[name] if name in self.published else None

    def not_yet_in(self, name: str, df: DataFrame, *join_keys: str) -> DataFrame:
        """Return the rows whose key is not in the published table, making appends idempotent."""
        return (
            df.join(self[name], list(join_keys), "left_anti")
            if name in self.published
            else df
        )

    def locate(self, name: str) -> StoredTable:
        """Resolve a table's data paths and read schema."""
        if name in self.published:
            return self.published[name]
        path = f"{self.source}/{name}.parquet"
        modified_at = files.get_modification_time(self.spark, path)
        if name not in SCHEMAS or modified_at is None:
            raise SchemaError(f"table '{name}' is missing from {self.source}")
        schema = resolve_schema(
            name, _read_footer_schema(self.spark, path, modified_at)
        )
        return StoredTable((path,), schema)

    def check(self, names: Iterable[str]) -> None:
        """Validate that all the given tables exist and match their declared schemas."""
        run_in_parallel(
            self.spark, {name: partial(self.locate, name) for name in names}
        )
