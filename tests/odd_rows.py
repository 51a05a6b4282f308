"""Input tables extended with edge-case and malformed rows. All added rows are synthetic."""

import math
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pumphouse.sources.inputs import table_path
from tests.support import RUN_AT, TODAY, parse_date, days_ago

SOURCE_IDS = [1, 2, 500, 501, -7, 2**62]
OUTLET_IDS = [None, 0, 1, -3, 9000, 2**63 - 1, -(2**63)]
EDGE_PRICES = [0.0, -0.0, -2.31, -0.004, 0.0001, 0.49995, 0.5, 2.0, 15.0, 15.00005]
EXTREME_PRICES = [
    999999.9999,
    -999999.9999,
    999999.99995,
    1e300,
    -math.inf,
    math.nan,
    None,
]
EDGE_DATES = [
    None,
    *map(parse_date, ["1969-12-30", "2023-02-28", "2024-02-29", "2028-02-29"]),
]
GRADE_TEXTS = ["ron95", " RON95", "Diesel ", "\tron95", "", "É", None]
DATE_TEXTS = [
    "2025-1-1",
    "20251009",
    "2025-10-09 ",
    "٢٠٢٥-10-09",
    "0001-01-01",
    "9999-12-31",
]


class EdgeCaseRows:
    """Edge-case row generator with one public method per input table."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def _price(self):
        typical_price = round(self.random.uniform(0, 16), self.pick([2, 5]))
        return self.pick(
            [typical_price, self.pick(EDGE_PRICES), self.pick(EXTREME_PRICES)]
        )

    def _day(self):
        age_days = self.pick(
            [-1, 0, 21, 22, 363, 364, 365, 366, *self.random.sample(range(900), 3)]
        )
        return (
            days_ago(age_days) if self.random.random() < 0.8 else self.pick(EDGE_DATES)
        )

    def fuel_feed(self):
        for _ in range(2000):
            yield {
                "source_id": self.pick(SOURCE_IDS),
                "outlet_id": self.pick(OUTLET_IDS),
                "series_type": self.pick(
                    ["level"] * 5 + ["change", "change", "", None]
                ),
                "date": self._day(),
                **{
                    grade: self._price() for grade in ("ron95", "diesel", "ron95_fleet")
                },
            }

    def feed_snapshots(self):
        snapshot_dates = [
            parse_date("2025-08-01"),
            parse_date("2025-09-20"),
            parse_date("2025-09-21"),
            TODAY,
        ]
        return (
            {**row, "snapshot_date": self.pick(snapshot_dates)}
            for row in self.fuel_feed()
        )

    def price_notices(self):
        for i in range(1500):
            offset_hours = self.pick(
                [0, 504, 1008, 1009, self.random.randrange(-9000, 9000)]
            )
            announced_at = RUN_AT + timedelta(
                hours=offset_hours, microseconds=self.pick([0, 0, 1])
            )
            notice = {
                "notice_id": -i - 1,
                "source_id": self.pick(SOURCE_IDS),
                "outlet_id": self.pick(OUTLET_IDS),
                "fuel_type": self.pick(GRADE_TEXTS),
                "effective_date": self.pick([str(self._day())] * 9 + DATE_TEXTS),
                "price": self._price(),
                "withdrawn": self.pick([True, False, None]),
                "announced_at": announced_at,
                "received_at": announced_at
                + timedelta(days=1, microseconds=self.pick([0, 1])),
            }
            yield from [notice] * self.pick([1, 1, 2])

    def feed_sources(self):
        for source_id, url in {
            500: "a",
            777: "b",
            -7: "fixture:odd",
            2**62: "c",
        }.items():
            yield {
                "source_id": source_id,
                "source_name": "odd",
                "url": url,
                "price_min_rm": self.pick([None, -1.0, 20.0]),
                "price_max_rm": self.pick([None, math.inf]),
                "max_days_since_latest": self.pick([None, -5, 2**31 - 1]),
                "max_weekly_move_rm": self.pick([None, 0.0, math.nan]),
                "fail_on_error": False,
            }

    def outlets(self):
        for outlet_id, region in {-3: "unknown", 0: "", 9000: "r01 "}.items():
            yield {"outlet_id": outlet_id, "source_id": 1, "region_code": region}

    def manifest_log(self):
        for source_id in SOURCE_IDS:
            yield {
                "source_id": source_id,
                "snapshot_date": self.pick([TODAY, days_ago(-90)]),
                "fetched_at_utc": RUN_AT,
                "origin": self.pick(["fixture:x", "Fixture:x"]),
                "row_count": 0,
                "column_names": [],
                "sha256": "",
            }

    def dq_history(self):
        for source_id in SOURCE_IDS:
            for check_name in ("unique_grain", "Unique_grain"):
                yield {
                    "source_id": source_id,
                    "run_at": RUN_AT,
                    "check_name": check_name,
                    "severity": self.pick(["error", "ERROR", "warn"]),
                    "description": "",
                    "failing_rows": self.pick([0, -1234, 2**53 + 1]),
                    "passed": self.pick([True, False, False]),
                }

    def crude_quotes(self):
        weekend_quotes = {
            "2024-03-02": math.nan,
            "2024-03-03": -3.0,
            "2025-03-01": math.inf,
        }
        return (
            {"quote_date": parse_date(d), "usd_per_barrel": usd}
            for d, usd in weekend_quotes.items()
        )

    def region_cpi(self):
        for region, cpi_index in {"unknown": 101.0, "": math.inf}.items():
            yield {
                "region_code": region,
                "cpi_month": parse_date("2024-02-15"),
                "released_on": TODAY,
                "cpi_index": cpi_index,
            }


def write_with_edge_case_rows(data_dir, output_dir):
    """Copy the input tables to ``output_dir``, appending edge-case rows to each."""
    generator = EdgeCaseRows(seed=11)
    for name in (name for name in vars(EdgeCaseRows) if not name.startswith("_")):
        table = pq.read_table(table_path(data_dir, name))
        edge_case_table = pa.Table.from_pylist(
            list(getattr(generator, name)()), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), table_path(output_dir, name)
        )
