"""Scratch space on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termshift.errors import TermshiftError
from termshift.sources import files, stored

# Spark local property holding the innermost scope's folder. A job's threads inherit it.
_SCOPE_KEY = "termshift.scratch.scope"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise TermshiftError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termshift-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession) -> str:
    """Return a unique output path for a job whose caller did not specify one."""
    return f"{get_shared_folder(spark)}/termshift/output/{uuid.uuid4().hex}"


def _get_scratch_parent(spark: SparkSession) -> str:
    scope_folder = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    return scope_folder or f"{get_shared_folder(spark)}/termshift/scratch"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when its :func:`scope`, or else the application, exits."""
    return files.make_temporary_folder(spark, _get_scratch_parent(spark))


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch data on exit. The block must write its results elsewhere."""
    outer_folder = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    with files.short_lived_folder(spark, _get_scratch_parent(spark)) as folder:
        spark.sparkContext.setLocalProperty(_SCOPE_KEY, folder)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCOPE_KEY, outer_folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. It also truncates the lineage, enables column
    pruning on later reads, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    return stored.write(df, f"{create_scratch_folder(spark)}/data").read(spark)
