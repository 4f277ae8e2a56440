"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from termshift.defaults import AS_OF
from termshift.functions.rules import CREDIT_CODES
from termshift.sources.schemas import SCHEMAS

# In package_pricing, ID 10 is a monthly SLC package, 20 is a yearly package at another site, and
# 30 is a monthly SLC package with no English name.
CATALOG = {
    "package_names": [
        {"package_id": 1, "lang": "en_us", "name": "SLC Basic"},
        {"package_id": 2, "lang": "en_us", "name": "OXU Basic"},
        {"package_id": 4, "lang": "de_de", "name": "Größe slc"},
    ],
    "package_pricing": [
        {"id": 10, "package_id": 1, "pricing_id": 20},
        {"id": 20, "package_id": 2, "pricing_id": 10},
        {"id": 30, "package_id": 4, "pricing_id": 20},
    ],
    "pricings": [
        {
            "id": 10,
            "term": 1,
            "period": "year",
            "price": Decimal(365),
            "currency": "USD",
        },
        {
            "id": 20,
            "term": 1,
            "period": "month",
            "price": Decimal(30),
            "currency": "USD",
        },
    ],
}


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days from 10:20:30 on the snapshot date (``AS_OF``)."""
    return AS_OF + timedelta(days=offset, hours=10, minutes=20, seconds=30)


def make_service(service_id: int, **overrides) -> dict:
    """Build an active SLC service row in the middle of its monthly billing cycle."""
    defaults = {
        "id": service_id,
        "client_id": 100 + service_id,
        "pricing_id": 10,
        "status": "active",
    }
    return (
        defaults | {"date_renews": day(10), "date_last_renewed": day(-20)} | overrides
    )


def invoice(invoice_id: int, paid: int | str = 0, **overrides) -> dict:
    """Build an active invoice row with a total of 30 USD."""
    defaults = {"id": invoice_id, "client_id": 9, "status": "active", "currency": "USD"}
    return defaults | {"total": Decimal(30), "paid": Decimal(paid)} | overrides


def links(*pairs: tuple[int, int]) -> list[dict]:
    """Build ``service_invoices`` renewal rows from (service_id, invoice_id) pairs."""
    return [{"service_id": s, "invoice_id": i, "type": "renewal"} for s, i in pairs]


def make_server_field(service_id: int, server_id: str | None) -> dict:
    return {"service_id": service_id, "key": "server_id", "value": server_id}


def make_change(
    change_id: int, service_id: int, op: str = "update", **overrides
) -> dict:
    state = {} if op == "delete" else make_service(service_id)
    metadata = {
        "change_id": change_id,
        "service_id": service_id,
        "op": op,
        "changed_at": day(1),
    }
    return state | metadata | overrides


def request(request_id: int, run_mode: str, shift_days: str, **overrides) -> dict:
    defaults = {
        "request_id": request_id,
        "requested_at": day(0),
        "sid_min": "0",
        "sid_max": "12",
    }
    return defaults | {"run_mode": run_mode, "shift_days": shift_days} | overrides


def make_credit(
    credit_id: int, added_at: datetime, amount: int = 12, **overrides
) -> dict:
    """Build an account credit row for the default invoice's client."""
    defaults = {
        "id": credit_id,
        "client_id": 9,
        "currency": "USD",
        "amount": Decimal(amount),
    }
    return defaults | CREDIT_CODES | {"date_added": added_at} | overrides


def image(run_id: int, service_id: int, kind: str = "extend", **overrides) -> dict:
    """Build the before-image of a seven-day shift that ends at the default renewal date."""
    defaults = {
        "run_id": run_id,
        "service_id": service_id,
        "kind": kind,
        "taken_at": day(-9),
    }
    return defaults | {"shift_days": 7, "before_date": day(3)} | overrides


def make_run_log(run_id: int, *lines: str) -> list[dict]:
    """Build the log rows for a run, timestamped one day apart."""
    return [
        {"run_id": run_id, "line_no": line_no, "logged_at": day(line_no), "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table, empty unless rows are given."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(sql).to_arrow_table()


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, rounding floats to ignore floating-point noise."""
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row.values())
        for row in to_dicts(result)
    )


def index_by_key(result: DataFrame | pa.Table, key: str, *columns: str) -> dict:
    """Map each row's key, which must be unique, to a tuple of ``columns`` (a scalar if only one)."""
    rows = to_dicts(result)
    values = {row[key]: tuple(row[column] for column in columns) for row in rows}
    assert len(values) == len(rows), f"{key} is repeated"
    return values if len(columns) > 1 else {k: value for k, (value,) in values.items()}


def get_file_stats(folder: str) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every file under ``folder``, recursively."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}
