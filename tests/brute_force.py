"""Brute-force Python reference implementations for results that are hard to express in SQL."""

import calendar
import math
from collections import defaultdict
from datetime import datetime, timedelta

from termshift.specs import with_shared_ctes
from tests.support import read_rows, run_sql


def query(data_dir: str, sql: str) -> list[dict]:
    """Run a SQL query that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, with_shared_ctes(sql)).to_pylist()


def _replayed_services(data_dir: str) -> dict[int, dict]:
    """Replay the queue one request at a time, updating service rows in place."""
    services = {row["service_id"]: row for row in query(data_dir, "FROM subscriptions")}
    for row in services.values():
        row.update(
            date=row["date_renews"], shifts=0, resets=0, credits=0, given=[], lost=0
        )
    invoices = {row["id"]: row for row in read_rows(data_dir, "invoices")}
    links = query(data_dir, "FROM open_links")
    fields = query(data_dir, "FROM server_fields WHERE server_number IS NOT NULL")
    queue_sql = """
        SELECT a.*, keyword,
               fix_unpaid IN ('', 'y', 'Y') AS unpaid, fix_abnormal IN ('', 'y', 'Y') AS gaps,
               (SELECT list(package_id) FROM request_packages p
                WHERE p.request_id = a.request_id AND NOT is_excluded) AS packages
        FROM accepted a JOIN answers USING (request_id)
    """

    def reset_renewal_date(row):
        row.update(
            date=row["date_last_renewed"],
            resets=row["resets"] + 1,
            lost=len(row["given"]),
        )

    for request in sorted(
        query(data_dir, queue_sql), key=lambda r: (r["requested_at"], r["request_id"])
    ):
        in_scope = {
            service_id: row
            for service_id, row in services.items()
            if row["status"] == "active" and row["package_id"] in request["packages"]
        }
        if request["run_mode"] == 2:
            low, high = request["sid_min"], request["sid_max"]
            matched_ids = {
                field["service_id"]
                for field in fields
                if low <= field["server_number"] <= high
            }
            rows_to_shift = [
                in_scope[service_id] for service_id in matched_ids & in_scope.keys()
            ]
        else:
            unpaid_links = [
                link
                for link in links
                if request["unpaid"]
                and link["service_id"] in in_scope
                and invoices[link["invoice_id"]]["status"] == "active"
            ]
            for link in unpaid_links:
                invoices[link["invoice_id"]]["status"] = "void"
                in_scope[link["service_id"]]["credits"] += link["paid"] > 0
            for service_id in {link["service_id"] for link in unpaid_links}:
                if in_scope[service_id]["date_last_renewed"]:
                    reset_renewal_date(in_scope[service_id])
            for row in in_scope.values():
                date = row["date"]
                last_renewed = row["date_last_renewed"]
                limit_days = row["limit_days"]
                if request["gaps"] and None not in (date, last_renewed, limit_days):
                    if (date.date() - last_renewed.date()).days > limit_days:
                        reset_renewal_date(row)
            now = request["requested_at"]
            rows_to_shift = [
                row
                for row in in_scope.values()
                if (row["date_canceled"] or datetime.max) > now
            ]
        for row in rows_to_shift:
            if row["date"] or request["run_mode"] == 2:
                row["given"].append((request, row["date"]))
            if row["date"]:
                row["date"] += timedelta(days=request["shift_days"])
                row["shifts"] += 1
    return services


def replay_sequentially(data_dir: str) -> dict[int, tuple]:
    """Return each service's original and final renewal date and shift, reset and credit counts."""
    output_columns = ("date_renews", "date", "shifts", "resets", "credits")
    services = _replayed_services(data_dir)
    return {
        service_id: tuple(row[name] for name in output_columns)
        for service_id, row in services.items()
    }


def revoke_sequentially(data_dir: str) -> list[tuple]:
    """Return the shifts from requests with the default keyword, revoking those still in effect."""
    result = []
    for service_id, row in _replayed_services(data_dir).items():
        shifts, date = [], row["date"]
        for grant_index, (request, previous_date) in enumerate(row["given"]):
            if request["keyword"].lower() in ("", "slc"):
                status = "superseded" if grant_index < row["lost"] else "revoked"
                outcome = status if previous_date else "no_date"
                if outcome == "revoked":
                    date -= timedelta(days=request["shift_days"])
                shifts.append(
                    (
                        request["request_id"],
                        service_id,
                        request["shift_days"],
                        previous_date,
                        outcome,
                    )
                )
        result += [(*shift, date) for shift in shifts]
    return result


def breadth_first_search(
    edges: list[tuple[int, int]], seeds: set[int]
) -> dict[int, tuple[int, int]]:
    """Return each reachable service's depth and smallest nearest seed, searching level by level."""
    visited = {seed: (0, seed) for seed in seeds}
    depth = 0
    while True:
        invoice_origins, frontier = {}, {}
        for service, invoice in edges:
            if service in visited and visited[service][0] == depth:
                invoice_origins[invoice] = min(
                    invoice_origins.get(invoice, math.inf), visited[service][1]
                )
        for service, invoice in edges:
            if service not in visited and invoice in invoice_origins:
                frontier[service] = min(
                    frontier.get(service, math.inf), invoice_origins[invoice]
                )
        if not frontier:
            return visited
        depth += 1
        visited |= {service: (depth, origin) for service, origin in frontier.items()}


def groups(
    services: set[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    """Return each service's connected component, where shared invoices connect services."""
    services_by_invoice = defaultdict(set)
    for service, invoice in edges:
        if service in services:
            services_by_invoice[invoice].add(service)
    components = {service: frozenset([service]) for service in services}
    for invoice_services in services_by_invoice.values():
        merged = frozenset().union(
            *{components[service] for service in invoice_services}
        )
        components |= dict.fromkeys(merged, merged)
    return components


def catch_up(
    due: datetime, term: int, period: str, now: datetime
) -> tuple[int, datetime]:
    """Add billing cycles until ``due`` is after ``now``; return the cycle count and new date."""
    cycles = 0
    while due <= now:
        cycles += 1
        if period in ("day", "week"):
            due += timedelta(days=term * (7 if period == "week" else 1))
        else:
            months = (
                due.year * 12 + due.month - 1 + term * (12 if period == "year" else 1)
            )
            year, month = months // 12, months % 12 + 1
            due = due.replace(
                year, month, min(due.day, calendar.monthrange(year, month)[1])
            )
    return cycles, due
