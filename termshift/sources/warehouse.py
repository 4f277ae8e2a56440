"""Restartable runs that publish multiple tables atomically.

Parquet cannot be updated in place, and the input is never modified. A job writes new tables into
its run's folder and then commits them by creating one small manifest::

    <folder>/versions/<n>.json         the files that make up each table in version n
    <folder>/runs/<run id>/run.json    the job, its parameters and its base version
    <folder>/runs/<run id>/<step>/     step output: findings, new tables, the audit log

Readers use the latest manifest, so they see either all of a run's changes or none of them.
"""

import itertools
import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from contextlib import nullcontext, suppress
from datetime import datetime, timezone
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from termshift.errors import InvalidCampaign, NotFound, RunConflict, RunStopped
from termshift.session import run_in_parallel
from termshift.sources import files, scratch, stored
from termshift.sources.stored import Rows, StoredTable
from termshift.sources.tables import Tables

log = logging.getLogger(__name__)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open a folder of Parquet tables, or the current version if the folder is a warehouse."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.tables()
        if warehouse.has_version(0)
        else Tables(spark, warehouse.folder)
    )


def open_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> "Warehouse":
    """Open the warehouse in ``out_dir``, initializing it from ``data_dir`` if it is new.

    If ``out_dir`` is omitted, a new warehouse is created in the cluster's shared folder.
    """
    warehouse = Warehouse(spark, out_dir or scratch.new_output_path(spark))
    input_tables = open_tables(spark, data_dir)
    source = warehouse.claim_version(0, input_tables, run_id=None)["source"]
    if source != input_tables.source:
        raise RunConflict(
            f"{warehouse.folder} holds versions of {source}, not of {input_tables.source}"
        )
    return warehouse


class Warehouse:
    """A versioned store of the billing tables in one folder. Version 0 is the input."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = files.qualify_path(spark, str(folder))

    def _manifest(self, version: int) -> str:
        return f"{self.folder}/versions/{version:08d}.json"

    def has_version(self, version: int) -> bool:
        """Return whether the version has been published."""
        return files.exists(self.spark, self._manifest(version))

    def current_version(self) -> int:
        """Return the latest version, using binary search because streams publish many versions."""
        upper_bound = 1
        while self.has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self.has_version(n)
        )

    def tables(self, version: int | None = None) -> Tables:
        """Return the tables at a version, defaulting to the current one."""
        version = self.current_version() if version is None else version
        manifest = files.read_json(self.spark, self._manifest(version))
        if manifest is None:
            raise NotFound(f"{self.folder} has no version {version}")
        published = {
            name: StoredTable.from_json(metadata)
            for name, metadata in manifest["tables"].items()
        }
        return Tables(self.spark, manifest["source"], published)

    def claim_version(self, version: int, tables: Tables, run_id: str | None) -> dict:
        """Commit ``tables`` as a version unless it already exists; return that version's manifest."""
        published = {name: table.to_json() for name, table in tables.published.items()}
        manifest = {"run_id": run_id, "source": tables.source, "tables": published}
        return files.create_json_if_absent(
            self.spark, self._manifest(version), manifest
        )

    def run_folder(self, run_id: str) -> str:
        """Validate a run id and return the folder that holds the run's output."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_id):
            raise InvalidCampaign(
                f"run id {run_id!r} may hold only letters, digits, '_', '.', '-'"
            )
        return f"{self.folder}/runs/{run_id}"

    def base_version(self, run_id: str) -> int:
        """Return the version that a run started from."""
        return files.read_json(self.spark, f"{self.run_folder(run_id)}/run.json")[
            "base_version"
        ]

    def published_job(self, run_id: str) -> str | None:
        """Return a run's job name, or None if the run is unknown or has not published a version."""
        metadata = files.read_json(self.spark, f"{self.run_folder(run_id)}/run.json")
        if metadata is None:
            return None
        manifest = files.read_json(
            self.spark, self._manifest(metadata["base_version"] + 1)
        )
        return metadata["job"] if manifest and manifest["run_id"] == run_id else None

    def has_step(self, run_id: str, step: str) -> bool:
        """Return whether a run has completed the named step."""
        return stored.find(self.spark, f"{self.run_folder(run_id)}/{step}") is not None

    def step_output(self, run_id: str, step: str) -> DataFrame:
        """Read the output of a run's completed step, such as ``summary`` or ``audit_log``."""
        table = stored.find(self.spark, f"{self.run_folder(run_id)}/{step}")
        if table is None:
            raise NotFound(f"run '{run_id}' has no step '{step}' in {self.folder}")
        return table.read(self.spark)

    def audit_log(self) -> DataFrame | None:
        """Return the union of all runs' audit logs, or None if no run has written one."""
        run_ids = files.children(self.spark, f"{self.folder}/runs")
        candidates = (
            stored.find(self.spark, f"{self.run_folder(run_id)}/audit_log")
            for run_id in run_ids
        )
        audit_logs = [table for table in candidates if table]
        return (
            reduce(StoredTable.extended, audit_logs).read(self.spark)
            if audit_logs
            else None
        )

    def start(
        self,
        job: str,
        run_id: str | None = None,
        parameters: Mapping[str, Any] | None = None,
        stop_after: str | None = None,
    ) -> "Run":
        """Start a run on the current version, or resume the existing run with this id.

        A resumed run keeps its original base version and must have the same job and parameters.
        ``stop_after`` names a step after which the run raises :class:`RunStopped`.
        """
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        run_id = run_id or f"{now:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"
        run_config = {
            "job": job,
            "parameters": json.loads(json.dumps(parameters or {}, default=str)),
        }
        metadata = files.create_json_if_absent(
            self.spark,
            f"{self.run_folder(run_id)}/run.json",
            {**run_config, "base_version": self.current_version(), "started_at": now},
        )
        if any(metadata[key] != value for key, value in run_config.items()):
            raise RunConflict(
                f"run '{run_id}' was {metadata['job']} with {metadata['parameters']}"
            )
        log.info("run %s (%s) works in %s", run_id, job, self.folder)
        return Run(self, run_id, metadata, stop_after)

    def run_once(
        self,
        job: str,
        idempotency_key: str,
        job_fn: Callable[["Run"], object],
        parameters: Mapping[str, Any] | None = None,
    ) -> "Run":
        """Run ``job_fn`` so that its output is published exactly once per idempotency key.

        If another run publishes first, the job is retried on that run's version.
        """
        for attempt in itertools.count():
            run = self.start(job, f"{idempotency_key}.{attempt}", parameters)
            with suppress(RunConflict):
                job_fn(run)
                return run


class Run:
    """One execution of a job. Each step's output is written once, so reruns are idempotent.

    ``tables`` is the version the run started from, and ``result`` is the resulting version.
    """

    def __init__(
        self, warehouse: Warehouse, run_id: str, metadata: dict, stop_after: str | None
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.id = run_id
        self.folder = warehouse.run_folder(run_id)
        self.job: str = metadata["job"]
        self.parameters: dict[str, Any] = metadata["parameters"]
        self.started_at = datetime.fromisoformat(metadata["started_at"])
        self.base_version: int = metadata["base_version"]
        self.tables = self.result = warehouse.tables(self.base_version)
        self.steps: dict[str, StoredTable] = {}
        self._stop_after = stop_after

    def step(self, name: str, rows: Rows) -> DataFrame:
        """Compute and store a step unless an earlier attempt already did, then read its output."""
        with scratch.scope(self.spark) if callable(rows) else nullcontext():
            self.steps[name] = stored.write_once(
                self.spark, f"{self.folder}/{name}", rows
            )
        if name == self._stop_after:
            raise RunStopped(f"run '{self.id}' stopped after step '{name}'")
        return self.output(name)

    def output(self, name: str) -> DataFrame:
        """Read the output of a completed step."""
        return self.steps[name].read(self.spark)

    def parallel_steps(self, **steps: Rows) -> dict[str, DataFrame]:
        """Run independent steps concurrently."""
        actions = {name: partial(self.step, name, rows) for name, rows in steps.items()}
        return run_in_parallel(self.spark, actions)

    def publish(
        self, replace: Iterable[str] = (), append: Mapping[str, str] | None = None
    ) -> Tables:
        """Atomically publish stored step outputs and return the new version.

        Each step in ``replace`` replaces the table of the same name. ``append`` maps a table to the
        step whose rows are appended to it; the table's existing files are not rewritten.
        """
        published = self.tables.published | {name: self.steps[name] for name in replace}
        for name, step in (append or {}).items():
            step_table = self.steps[step]
            is_new = not self.tables.has(name)
            published[name] = (
                step_table if is_new else self.tables.locate(name).extended(step_table)
            )
        return self.publish_tables(Tables(self.spark, self.tables.source, published))

    def publish_tables(self, tables: Tables) -> Tables:
        """Publish ``tables`` as the version following this run's base version."""
        version = self.base_version + 1
        owner_run_id = self.warehouse.claim_version(version, tables, self.id)["run_id"]
        if owner_run_id != self.id:
            raise RunConflict(
                f"run '{owner_run_id}' published version {version} while run '{self.id}' was working on "
                f"version {self.base_version}; start again under a new run id"
            )
        log.info("run %s published version %d", self.id, version)
        self.result = self.warehouse.tables(version)
        return self.result
