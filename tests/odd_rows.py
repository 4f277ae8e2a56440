"""Generate small random tables from the edge-case values most likely to break a business rule.

All data is synthetic, including the deliberately malformed IDs and log lines.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from termshift.defaults import AS_OF

ONE_MICROSECOND = timedelta(microseconds=1)
# This wall-clock time does not exist in the tests' session time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)

NAMES = [
    "SLC 16G",
    "slc",
    " Slc ",
    "Dslcove",
    "s.l.c 16g",
    "ＳＬＣ",
    "Kslc",
    "S🚀C\n16G",
    "édition d'été",
    "a\\b",
    "50% off",
    "OXU",
    "",
    None,
]
SERVER_IDS = [
    *"7|7|12|13|0|007| 7|\t3|7.5|.5|12.|12.5|1e1|7e|1e999|-0|-3x|+4|7,9|0x1F|７|7\n".split(
        "|"
    ),
    *"n/a|node-7||NULL|a\tb\\t\\\\n\r\0\\|\"q'".split("|"),
    "9" * 25,
    None,
]
TIMESTAMPS = [
    *["2026-07-01 10:00:00", "2026-07-08 09:00:00", "2026-03-08 02:30:00", "NULL"] * 3,
    "0001-01-01 00:00:00",
    "0000-01-01 00:00:00",
    "0000-00-00 00:00:00",
    "2026-02-30 00:00:00",
    "2026-07-01 24:00:00",
    "2026-7-1 10:00:00",
    "2026-07-01 10:00:00\n",
    "null",
]
LABELS = [
    "",
    " server_id=7",
    " server_id=",
    " package=SLC 1G",
    " package=NULL",
    " server_id=a b package=",
    " server_id=7 package=x package=y date_renews=z",
    " package=two\nlines server_id=1",
    " colour=red",
    " ",
]
HEADER_FOOTER_LINES = [
    "=== END ===",
    "=== END === ",
    "days: 7",
    "days: -0012",
    "days: 12345",
    "days: +1",
]
MONEY_VALUES = [
    Decimal(text) for text in ("0", "0", "0.01", "9.99", "10", "10", "-1")
] + [None]
CURRENCIES = ["USD", "USD", "usd", None]
STATUSES = ["active"] * 6 + ["Active", "void", None]


class _RowGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def time(self) -> datetime | None:
        if self.random() < 0.2:
            month_ends = (
                datetime(2026, 1, 31, 5),
                datetime(2020, 2, 29),
                datetime(2025, 8, 31),
            )
            return self.pick(
                None, None, None, DST_GAP_TIMESTAMP, datetime(2099, 12, 31), *month_ends
            )
        days = self.pick(-91, -90, -61, -60, -31, -30, -7, -1, 0, 0, 1, 7, 30, 31)
        return (
            AS_OF
            + timedelta(days=days)
            + self.pick(0, 0, 1, -1, 36 * 10**9) * ONE_MICROSECOND
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def service_id(self) -> int:
        return self.pick(1, self.randint(1, 160), self.randint(1, 160))

    def service_state(self) -> dict:
        return {
            "client_id": self.pick(1, self.randint(1, 30)),
            "pricing_id": self.randint(1, 42),
            "status": self.choice(STATUSES),
            "date_added": self.pick(
                None, datetime(2025, 1, 1), datetime(2026, 1, 1), self.time()
            ),
            "date_renews": self.time(),
            "date_last_renewed": self.time(),
            "date_canceled": self.pick(None, None, self.time()),
        }

    def request(self, request_id: int) -> dict:
        answers = ["", "y", " Y\t", None, "n", "yes"]
        keywords = [
            "",
            None,
            " slc ",
            "%",
            "_",
            "S_C",
            "oxu",
            "ÉTÉ",
            "\\",
            "d'",
            ".*",
            "sl%16",
        ]
        return {
            "request_id": request_id,
            "requested_at": AS_OF + timedelta(days=self.pick(0, 1, 7)),
            "keyword": self.choice(keywords),
            "run_mode": self.choice(["1", "2", " 1", "2\t"] * 3 + ["01", "２", None]),
            "sid_min": self.choice(["0", "007", " 3"] * 3 + ["13", "-1", None]),
            "sid_max": self.choice(["7", "12", "9" * 18] * 3 + ["9" * 19, ""]),
            "exclude_ids": self.pick(
                "", None, "1, 02,,x,-3", ",".join(map(str, range(30)))
            ),
            "fix_unpaid": self.choice(answers),
            "fix_abnormal": self.choice(answers),
            "shift_days": self.choice(
                ["7", "-7", " 30 ", "1"] * 4 + ["0", "07", "+7", "10000"]
            ),
            "confirm": self.choice(answers + ["y"] * 6),
        }

    def images(self, services: list[dict]) -> list[dict]:
        """Generate before-image chains ending at a service's renewal date, with random breaks."""
        rows = []
        for service in self.sample(services, 90) + [{"id": 999, "date_renews": AS_OF}]:
            date = service["date_renews"]
            for run_id in sorted(
                self.sample(range(1, 13), self.randint(1, 5)), reverse=True
            ):
                kinds = ["extend", "compensate", "unpaid", "abnormal", "Extend"]
                for kind in dict.fromkeys([self.choice(kinds[:2]), self.choice(kinds)]):
                    days = self.pick(7, 7, 7, 7, -3, 0, None)
                    prev_date = date and date - timedelta(days=days or 0)
                    date = self.pick(prev_date, prev_date, prev_date, date, self.time())
                    taken_at = (
                        DST_GAP_TIMESTAMP
                        + timedelta(days=run_id // 2)
                        + self.pick(0, 1) * ONE_MICROSECOND
                    )
                    image = {
                        "run_id": run_id,
                        "kind": kind,
                        "service_id": service["id"],
                    }
                    dates = {
                        "before_date": date,
                        "date_last_renewed": self.pick(date, self.time()),
                    }
                    rows.append(
                        image | dates | {"taken_at": taken_at, "shift_days": days}
                    )
        orphan_image = {"run_id": 99, "taken_at": AS_OF, "service_id": 999}
        return [
            *rows,
            orphan_image | {"kind": "extend"},
            orphan_image | {"kind": "unpaid"},
        ]

    def log_line(self) -> str:
        sid = self.pick(*[self.service_id()] * 8, "007", "9" * 19)
        first_ts, second_ts = self.choices(TIMESTAMPS, k=2)
        listing_prefix = (
            f"  {self.pick('BEFORE', 'AFTER')} sid={sid}{self.choice(LABELS)}"
        )
        fix_prefix = f"  {self.pick('UNPAID_FIX', 'ABNORMAL_FIX')} sid={sid}"
        line = self.pick(
            *[f"{listing_prefix} date_renews={first_ts}"] * 8,
            *[f"{fix_prefix} before={first_ts} after={second_ts}"] * 3,
            f"{fix_prefix} date_renews={first_ts}",
            f"{listing_prefix} before={first_ts} after={second_ts}",
            self.choice(HEADER_FOOTER_LINES),
        )
        return self.pick(*[line] * 8, line[: self.randint(0, len(line))], line.lower())


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for each input table with nulls, duplicates, orphan IDs and boundary values."""
    rng = _RowGenerator(seed)
    services = [{"id": n, **rng.service_state()} for n in range(1, 151)]
    names = [
        {
            "package_id": n,
            "lang": rng.pick("en_us", "en_us", "zh_cn"),
            "name": rng.choice(NAMES),
        }
        for n in [*range(1, 21)] * 2
    ]
    fields = [
        {
            "service_id": rng.service_id(),
            "key": rng.pick("server_id", "server_id", "server_id", "Server_id"),
            "value": rng.choice(SERVER_IDS),
        }
        for _ in range(320)
    ]
    service_invoices = [
        {
            "service_id": rng.service_id(),
            "invoice_id": rng.randint(1, 210),
            "type": rng.pick("renewal", "renewal", "renewal", "manual", None),
        }
        for _ in range(600)
    ]
    logs = [
        {
            "run_id": n % 10,
            "line_no": n // 10,
            "logged_at": rng.time() or AS_OF,
            "line": rng.log_line(),
        }
        for n in range(900)
    ]
    changes = [
        {
            "change_id": n,
            "service_id": rng.service_id(),
            "op": rng.pick("update", "update", "update", "insert", "delete", "DELETE"),
            "changed_at": DST_GAP_TIMESTAMP
            + timedelta(minutes=30 * rng.randint(-2, rng.pick(2, 90)))
            + rng.pick(0, 0, 1) * ONE_MICROSECOND,
            **rng.service_state(),
            **rng.pick({}, {"date_renews": rng.pick(None, AS_OF)}),
        }
        for n in range(-5, 300)
    ]
    return {
        "package_names": rng.with_copies(names),
        "package_pricing": [
            {
                "id": n,
                "package_id": rng.randint(1, 22),
                "pricing_id": rng.randint(1, 26),
            }
            for n in range(1, 41)
        ],
        "pricings": [
            {
                "id": n,
                "term": rng.pick(1, 1, 1, 2, 6, 0, -2, None),
                "period": rng.pick(
                    "day", "week", "month", "month", "year", "onetime", None
                ),
                "price": rng.choice(MONEY_VALUES),
                "currency": rng.choice(CURRENCIES),
            }
            for n in range(1, 25)
        ],
        "campaign_requests": [rng.request(n) for n in range(1, 41)],
        "services": services,
        "service_fields": rng.with_copies(fields),
        "service_invoices": rng.with_copies(service_invoices),
        "invoices": [
            {
                "id": n,
                "client_id": rng.randint(1, 4),
                "status": rng.choice(STATUSES),
                "currency": rng.choice(CURRENCIES),
                "total": rng.pick(Decimal(10), Decimal(10), rng.choice(MONEY_VALUES)),
                "paid": rng.choice(MONEY_VALUES),
                "date_billed": rng.time(),
                "date_due": rng.time(),
            }
            for n in range(1, 201)
        ],
        "client_transactions": [
            {
                "id": n,
                "client_id": rng.randint(1, 2),
                "amount": rng.choice(MONEY_VALUES),
                "currency": rng.choice(CURRENCIES),
                "type": rng.pick(*["other"] * 6, "cc", None),
                "transaction_type_id": rng.pick(*[4] * 6, 5, None),
                "status": rng.pick(*["approved"] * 6, "void", None),
                "date_added": DST_GAP_TIMESTAMP
                + timedelta(minutes=30 * rng.randint(-30, 30))
                + rng.pick(0, 0, 1) * ONE_MICROSECOND,
            }
            for n in range(1, 401)
        ],
        "before_images": rng.with_copies(rng.images(services)),
        "run_logs": rng.with_copies(logs),
        "service_changes": rng.with_copies(changes),
    }
