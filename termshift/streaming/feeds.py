"""Read tables as streaming sources."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termshift.errors import InvalidCampaign
from termshift.sources import files
from termshift.sources.schemas import SCHEMAS
from termshift.sources.stored import StoredTable, write_once
from termshift.sources.warehouse import Warehouse

DEFAULT_BATCHES = 3

_REPLAY_FILE_ROWS = 50_000

# By default Spark skips files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def open_feed(
    warehouse: Warehouse, table_name: str, feed_dir: str | None, batches: int
) -> DataFrame:
    """Stream a table's stored rows and new feed files in roughly ``batches`` micro-batches."""
    if batches < 1:
        raise InvalidCampaign(f"a stream needs at least one batch, not {batches}")
    spark = warehouse.spark

    def read_stream(folder: str) -> DataFrame:
        file_count = len(
            spark.read.schema(SCHEMAS[table_name]).parquet(folder).inputFiles()
        )
        options = {
            "maxFileAge": _MAX_FILE_AGE,
            "maxFilesPerTrigger": max(math.ceil(file_count / batches), 1),
        }
        return (
            spark.readStream.schema(SCHEMAS[table_name])
            .options(**options)
            .parquet(folder)
        )

    source = warehouse.tables(0).locate(table_name)
    if len(source.paths) > 1 or len(source.read(spark).inputFiles()) < DEFAULT_BATCHES:
        replay_path = f"{warehouse.folder}/replays/{table_name}"
        source = _write_replay_files(source.read(spark), replay_path, batches)
    (history_path,) = source.paths

    feed_dir = feed_dir or f"{warehouse.folder}/feed"
    feed_path = f"{feed_dir}/{table_name}"
    files.make_folder(spark, feed_path)
    return read_stream(history_path).unionByName(read_stream(feed_path))


def _write_replay_files(rows: DataFrame, folder: str, batches: int) -> StoredTable:
    """Copy rows into enough files to replay in batches, since a micro-batch reads whole files."""
    rows_per_batch = max(math.ceil(rows.count() / batches), 1)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    rows_per_file = math.ceil(
        rows_per_batch / min(math.ceil(rows_per_batch / _REPLAY_FILE_ROWS), parallelism)
    )
    return write_once(rows.sparkSession, folder, rows, maxRecordsPerFile=rows_per_file)


def first_deliveries(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, keeping the first row seen for each id.

    On a stream, ``dropDuplicates`` shuffles every copy of a row to the same task. Deduplicating
    locally before the shuffle keeps a row delivered millions of times from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column], return_index=True)
            yield batch.take(first_indices)

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([id_column])
