"""Generate a seeded export from low-cardinality values so ties and key collisions are common.

All data is synthetic, including the malformed JSON and CSV. The data is skewed: the asset 'hot'
accounts for about a third of the rows in every table.
"""

import json
import random
from collections.abc import Mapping
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tapehouse import schemas
from tests.building import (
    make_arrow_table,
    day,
    make_availability_marker,
    point,
    version,
)
from tests.comparing import TABLES

ASSETS = ["hot"] * 4 + ["a", "A", "a ", "b", "é", "asset-x-us", "asset-y", "z"]
SOURCES = ["feed", "feed", "Feed", "dailybars-public"]
QUALITIES = ["{}", '{"flag":null}', '{"flag":"x"}', '{"flag":false}']
EDGE_CASE_VALUES = [
    0,
    0,
    -3.5,
    True,
    False,
    None,
    "12.5",
    "a,b}",
    [1],
    {"close": 9},
    10_000,
    1.5e-05,
]


def write(output_dir: Path, rows_by_table: Mapping[schemas.Table, list]) -> str:
    for table in TABLES:
        arrow_table = make_arrow_table(table.ddl, rows_by_table.get(table, []))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


def generate_tables(seed: int) -> dict[schemas.Table, list]:
    generator = _RandomDataGenerator(seed)
    tables = {
        schemas.DATA_SOURCES: generator.sources(),
        schemas.ASSET_RECORDS: generator.asset_records(),
        schemas.OBSERVATIONS: generator.observations(),
        schemas.POINT_FEED: generator.with_copies(
            [generator.submission(i) for i in range(260)]
        ),
        schemas.PAYLOADS: [
            (i, generator.arrival(), generator.body()) for i in range(60)
        ],
        schemas.BAR_DOWNLOADS: [generator.download(i) for i in range(40)],
        schemas.DEACTIVATIONS: [generator.deactivation(i) for i in range(50)],
        schemas.CATALOG_LOOKUPS: generator.with_copies(
            [generator.lookup(i) for i in range(200)]
        ),
        schemas.SERIES_REQUESTS: [generator.request(i) for i in range(300)],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    tables[schemas.PAYLOAD_SPOOLS] = [
        generator.spool(spool_id) for spool_id in range(30, 0, -1)
    ]
    for backup in schemas.BACKUPS:
        tables[backup] = generator.backup(backup, tables[backup.original])
    return tables


def _deduplicate_records(rows: list[dict]) -> list[dict]:
    return list({row["record_id"]: row for row in rows}.values())


class _RandomDataGenerator(random.Random):
    def maybe(self, value, probability=0.8):
        return value if self.random() < probability else None

    def with_copies(self, rows):
        return rows + self.choices(rows, k=20) + rows[:1] * 30

    def asset(self):
        return self.choice([*ASSETS, "nowhere"])

    def catalog_time(self):
        return day(
            self.choice([-400, 0, 0, 0.5, 30, 66 + 2.5 / 24, 90, 90, 120, 181, 27_000])
        )

    def market_time(self):
        return day(self.randrange(0, 180, 3) + self.choice([0, 0, 0, 2.5 / 24]))

    def arrival(self):
        minutes = self.randrange(0, 3000, 30)
        return day(181) + timedelta(minutes=minutes, microseconds=self.randrange(2))

    def indicators(self, price, odd_share=0.1):
        bar_fields = ["open", "high", "low", "close", "volume"]
        quote_fields = ["close", "bid", "ask"]
        extra_fields = [["quoted_price"], ["Close"], ["adj.close"], ["écart"]]
        names = self.choice(
            [bar_fields, bar_fields, bar_fields, quote_fields]
        ) + self.choice([[]] * 6 + extra_fields)
        return {
            name: (
                self.choice(EDGE_CASE_VALUES)
                if self.random() < odd_share
                else round(
                    price * (1 if name == "close" else self.uniform(0.99, 1.01)), 3
                )
            )
            for name in names
        }

    def sources(self):
        rows = []
        for i in range(30):
            source_id = self.choice(["feed", "feed", "dailybars-public", "x"])
            row = version(
                source_id,
                self.catalog_time(),
                source_id=source_id,
                vendor_type="sample",
            )
            rows.append(row | {"name": f"Provider {i}", "license": self.maybe("open")})
        return _deduplicate_records(rows)

    def asset_records(self):
        rows = [
            make_availability_marker("only-markers", day(3)),
            version("late", day(100), symbol="abc"),
        ]
        rows += [
            version("backdated", day(90), ingested_at=day(91)),
            version("withdrawn", day(1), ingested_at=day(90)),
            make_availability_marker("withdrawn", day(1)) | {"ingested_at": day(95)},
        ]
        for _ in range(150):
            asset_id = self.choice(ASSETS)
            valid_from = (
                day(self.randrange(200)) if asset_id == "hot" else self.catalog_time()
            )
            security_code = self.choice([f"C{self.randrange(60)}", "", 7, None])
            rows.append(
                make_availability_marker(
                    asset_id, valid_from, self.choice(["delisted", "", None])
                )
                if self.random() < 0.2
                else version(
                    asset_id,
                    valid_from,
                    symbol=self.choice(["ABC", " abc\xa0", "XYZ", asset_id, None]),
                    asset_class=self.choice(["stock", "stock", "Stock", None]),
                    region=self.choice(["US", "EU", None]),
                    description=self.choice(["", None, "text"]),
                    attributes=json.dumps({"security_code": security_code}),
                )
            )
        return _deduplicate_records(rows)

    def observations(self):
        rows = [
            point("hot", day(0), '{"close":1,"close":100.5,"x":{"a":1,"a":2}}'),
            point("hot", day(0.1), '{ "clo\\u0073e" :\n101e0 }'),
            point("no-values", day(0), {}),
            *(point("flat", day(i), {"close": 5}) for i in range(25)),
            *(point("zeros", day(i), {"close": 0}) for i in range(4)),
            *(point("late", day(99 + i), {"close": 10 + i}) for i in range(2)),
        ]
        series_keys = sorted(
            {(self.choice(ASSETS), self.choice(SOURCES)) for _ in range(16)}
        )
        for asset_id, source_id, count in [("hot", "feed", 300)] + [
            (*key, 70) for key in series_keys
        ]:
            price = 100.0
            volatility = self.choice([0.005, 0.025, 0.05])
            odd_share = self.choice([0, 0, 0.1])
            extra_timestamps = (
                {day(self.uniform(0, 181)) for _ in range(count * 2)}
                if count > 100
                else set()
            )
            for ts in sorted(
                {self.market_time() for _ in range(count)} | extra_timestamps
            ):
                price *= 1 + self.gauss(0, volatility)
                lineage = {
                    "source_id": source_id,
                    "ingested_at": ts
                    + timedelta(hours=self.choice([-1, 0, 0, 24, 24.5, 900])),
                    "quality": self.choice(QUALITIES),
                    "provenance": self.choice(
                        ["{}", '{"dataset":"d\\u00e9"}', '{"dataset":1,"provider":"p"}']
                    ),
                }
                rows.append(
                    point(asset_id, ts, self.indicators(price, odd_share), **lineage)
                )
        return _deduplicate_records(rows[::-1])

    def submission(self, submission_id):
        json_text = json.dumps(self.indicators(self.gauss(100, 2), odd_share=0.03))
        return (
            submission_id,
            self.arrival(),
            self.maybe(self.asset(), 0.97),
            self.maybe(self.choice(SOURCES[:3]), 0.97),
            self.maybe(self.market_time(), 0.97),
            self.choice(
                [json_text] * 30 + [None, json_text[:-1], json_text + " x", "[]", "1"]
            ),
            self.choice(["{}"] * 20 + [None, None, '{"flag":"x"}', "null"]),
            self.choice(["{}"] * 20 + [None, ""]),
        )

    def stamp(self, ts):
        iso_with_offset = (ts + timedelta(hours=5, minutes=30)).isoformat() + "+05:30"
        epoch_seconds = int((ts - day(0)).total_seconds()) + 1_767_225_600
        representations = [
            ts.isoformat(),
            ts.isoformat(" ") + "Z",
            iso_with_offset,
            epoch_seconds,
            str(ts.date()),
        ]
        return self.choice(representations * 30 + ["2026-02-30", "2026-7", True, 1.5])

    def body(self):
        def maybe_add_valid_from(record):
            return record | self.choice(
                [{"valid_from": self.stamp(self.catalog_time())}, {}]
            )

        def make_asset():
            metadata = {"symbol": "S", "name": "Näme", "region": "US", "currency": None}
            base_fields = {
                "asset_id": self.asset(),
                self.choice(["class", "asset_class"]): "etf",
            }
            return maybe_add_valid_from(
                base_fields
                | metadata
                | self.choice([{}, {"attributes": {"lots": [1, 2.5]}}])
            )

        def make_point():
            series_key = {"asset_id": self.asset(), "source_id": self.choice(SOURCES)}
            timestamp = self.stamp(self.market_time())
            return series_key | {
                "timestamp": timestamp,
                "indicators": self.indicators(90),
            }

        def make_source():
            return maybe_add_valid_from(
                {"source_id": self.choice(SOURCES), "name": f"N{self.randrange(99)}"}
            )

        factories = {
            "sources": make_source,
            "assets": make_asset,
            "time_series": make_point,
        }
        payload = {
            name: [factory() for _ in range(self.randrange(5))]
            for name, factory in factories.items()
        }
        overrides = [
            {"assets": None},
            {"sources": [1, {"name": 5}]},
            {"time_series": {}},
            {"other": 1},
        ]
        text = json.dumps(
            payload | self.choice([{}] * 20 + overrides), indent=self.maybe(1, 0.3)
        )
        return self.choice([text] * 30 + [None, "", text[:-3], f"[{text}]", text + "}"])

    def spool(self, spool_id):
        def make_line():
            text = (self.body() or " ").replace("\n", "")
            return text.replace(
                '"volume": ', '"volume": 1, "big": 1e999, "volume": ', 1
            )

        line_endings = ["\n", "\n", "\r\n", "\n\n"]
        content = "".join(
            make_line() + self.choice(line_endings) for _ in range(self.randrange(5))
        )
        content = self.choice([content] * 6 + [content[:-1], content[:-9], "\r\n"])
        return spool_id, day(self.choice([190, 196, 196, 200 + 1e-9])), content

    def backup(self, backup, source_rows):
        def maybe_corrupt(row):
            json_column = "indicators" if "indicators" in row else "attributes"
            reformatted = json.dumps(
                json.loads(row[json_column] or "{}"), sort_keys=True, indent=1
            )
            overrides = [
                {self.choice(list(row)): None},
                {"record_id": self.choice(source_rows)["record_id"]},
                {
                    "record_kind": self.choice(
                        ["version", "Version", "availability_marker"]
                    )
                },
                {"status": "inactive"},
                {"ingested_at": day(self.randrange(3))},
                {
                    json_column: self.choice(
                        [
                            reformatted,
                            reformatted,
                            reformatted + "}",
                            "[]",
                            '{"x":1e999}',
                        ]
                    )
                },
            ]
            return row | self.choice([{}] * 12 + overrides)

        rows = make_arrow_table(backup.original.ddl, source_rows).to_pylist()
        probabilities = [0.9 if row["ingested_at"] < day(90) else 0.1 for row in rows]
        sampled_rows = [
            row
            for row, probability in zip(rows, probabilities)
            if self.maybe(True, probability)
        ]
        return [
            maybe_corrupt(row) | {"row_id": -n}
            for n, row in enumerate(self.with_copies(sampled_rows))
        ]

    def download(self, download_id):
        layouts = ["Date,Open,High,Low,Close,Volume"] * 6
        layouts += ["Note,Volume,Close,Low,High,Open,Date"] * 3
        header = self.choice([*layouts, "Date,Close"]).split(",")
        lines = [",".join(header)]
        for _ in range(self.randrange(12)):
            fields = {name: f"{self.uniform(90, 110):.2f}" for name in header}
            fields |= {"Date": str(self.market_time().date()), "Note": '"a,b"'}
            overrides = {
                "Close": "",
                "Date": "",
                "Open": "NaN",
                "Volume": "",
                "Low": " +1e1 ",
            }
            fields |= self.choice(
                [{}] * 25 + [{name: text} for name, text in overrides.items()]
            )
            line = ",".join(fields[name] for name in header)
            lines.append(self.choice([line] * 30 + ["", line[:16]]))
        return (
            download_id,
            self.arrival(),
            self.choice(["x.us", "\tX.US\n", "x-us", "Y\xa0", "new"]),
            self.choice([None, None, "", "hot", "hot"]),
            *(self.maybe(value, 0.5) for value in ("etf", "EU", "EUR")),
            self.choice([None] * 6 + [0, 1, 3, 3, 5000, 5001]),
            self.maybe(self.choice(["\n", "\r\n"]).join(lines), 0.95),
        )

    def deactivation(self, request_id):
        reason = self.choice([None, "", f"reason {request_id}"])
        return (
            request_id,
            self.arrival(),
            self.asset(),
            self.maybe(self.catalog_time()),
            reason,
        )

    def lookup(self, lookup_id):
        asset = ("asset", self.asset())
        source = ("source", self.choice(SOURCES))
        entity_type, entity_id = self.choice([asset, asset, source])
        as_of = self.catalog_time() - timedelta(microseconds=self.randrange(2))
        return lookup_id, self.arrival(), entity_type, entity_id, self.maybe(as_of, 0.6)

    def request(self, request_id):
        return (
            request_id,
            self.arrival(),
            self.choice(
                ["points", "summary"] * 3 + ["details", "trend", "forecast", "risk"]
            ),
            self.choice([self.asset()] * 9 + ["flat", "zeros", "late", "no-values"]),
            self.choice(SOURCES),
            self.choice([None] * 5 + ["volume", "Close", "adj.close", "écart", ""]),
            self.maybe(self.market_time(), 0.5),
            self.maybe(self.market_time(), 0.5),
            self.choice([None, None, 0, 1, 5, 200, 10_000, 10_001]),
        )
