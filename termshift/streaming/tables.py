"""Merge-on-read warehouse tables maintained by streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank, shiftright

from termshift.operators.joins import (
    MAX_RANGES,
    coarse_range_filter,
    prepare_for_skew_join,
)
from termshift.sources.tables import Tables
from termshift.sources.warehouse import Run, Warehouse
from termshift.streaming.runner import BATCH_COLUMN, run_foreach_batch


@dataclass(frozen=True)
class StreamTable:
    """A merge-on-read table to which each micro-batch appends a delta of changed rows.

    On read, rows from the latest batch replace earlier rows with the same ``key``; without a key,
    identical rows are deduplicated. Upsert cost thus scales with batch size, not table size.
    If ``summed`` names a column, it is summed per key instead, and keys that total 0 are dropped.
    After ``max_pieces`` batches, the deltas are compacted and sorted by the first column.
    """

    name: str
    key: tuple[str, ...] = ()
    max_pieces: int = 32
    summed: str | None = None

    def fold(self, deltas_df: DataFrame) -> DataFrame:
        """Merge the deltas into the table's current rows."""
        if self.summed:
            totals_df = deltas_df.groupBy(*self.key).agg(
                F.sum(self.summed), F.max(BATCH_COLUMN)
            )
            return totals_df.toDF(*self.key, self.summed, BATCH_COLUMN).filter(
                col(self.summed) != 0
            )
        if not self.key:
            return deltas_df.dropDuplicates(
                [name for name in deltas_df.columns if name != BATCH_COLUMN]
            )
        newest_first = Window.partitionBy(*self.key).orderBy(desc(BATCH_COLUMN))
        ranked_df = deltas_df.withColumn("_age", rank().over(newest_first))
        return ranked_df.filter(col("_age") == 1).drop("_age")

    def read(self, tables: Tables) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.fold(tables[self.name]).drop(BATCH_COLUMN)

    def with_step(self, run: Run, step: str) -> DataFrame:
        """Union the stored deltas with the unpublished output of ``step``."""
        stored_df = run.tables.get(self.name)
        new_df = run.output(step)
        return new_df if stored_df is None else stored_df.unionByName(new_df)


def upsert(
    run: Run, steps: dict[StreamTable, str], replace: tuple[str, ...] = ()
) -> None:
    """Upsert each step's output into its table, and publish along with the ``replace`` steps."""
    append = {}
    for table, step in steps.items():
        stored = run.tables.published.get(table.name)
        if stored and len(stored.paths) >= table.max_pieces:
            compacted_df = table.fold(table.with_step(run, step))
            run.step(
                table.name, compacted_df.sortWithinPartitions(compacted_df.columns[0])
            )
            replace += (table.name,)
        else:
            append[table.name] = step
    run.publish(replace, append)


def upsert_aggregate(
    warehouse: Warehouse, table: StreamTable, aggregate_df: DataFrame
) -> DataFrame:
    """Maintain a streaming aggregate in a table by upserting the groups each batch updates."""
    run_foreach_batch(
        warehouse,
        table.name,
        aggregate_df,
        "update",
        lambda run: upsert(run, {table: "batch"}),
    )
    return table.read(warehouse.tables())


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers the ``key`` values in ``df``.

    Deltas are stored sorted by ID, so the predicate lets scans skip data outside a batch's ranges.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    bucket = shiftright(key, ((max_key - min_key) // (32 * MAX_RANGES)).bit_length())
    ranges = df.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return coarse_range_filter(col(key), (bounds for _, *bounds in ranges))


def recompute_affected_keys(
    run: Run,
    table: StreamTable,
    fact_table: StreamTable,
    new_facts_step: str,
    compute: Callable[[DataFrame], DataFrame],
) -> dict[StreamTable, str]:
    """Prepare an :func:`upsert` for a result that cannot be expressed as a streaming aggregate.

    ``compute`` receives all distinct facts for only the keys present in ``new_facts_step``.
    Adding facts must never remove all of a key's result rows.
    """
    affected_keys_df = run.output(new_facts_step).select(*table.key)
    facts_df = fact_table.with_step(run, new_facts_step).drop(BATCH_COLUMN)
    pruned_df = facts_df.filter(key_range_filter(affected_keys_df, table.key[0]))
    affected_facts_df = pruned_df.join(
        prepare_for_skew_join(affected_keys_df.distinct()), list(table.key), "left_semi"
    ).distinct()
    run.step("rows", with_batch_column(run, compute(affected_facts_df)))
    return {fact_table: new_facts_step, table: "rows"}


def with_batch_column(run: Run, df: DataFrame) -> DataFrame:
    """Tag rows with the run's base version so they are ordered after all earlier batches."""
    return df.withColumn(BATCH_COLUMN, lit(run.base_version).cast("bigint"))
