"""Small synthetic input tables with edge-case and deliberately corrupted values."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from flatmart import schemas
from flatmart.schemas import SOURCE_COLUMNS
from tests.support import make_arrow_table

SCHEMAS = {
    "resale_raw": schemas.RAW,
    "resale_batch": schemas.RAW,
    "download_lines": schemas.DOWNLOAD_LINES,
    "street_locations": schemas.LOOKUP,
    "geocode_responses": schemas.SEARCH_RESPONSES,
    "gazetteer": schemas.GAZETTEER,
    "amenities": schemas.AMENITIES,
    "lookup_runs": schemas.LOOKUP,
}

# Towns on the equator, across the date line and at a pole.
TOWNS = {"VELMORA": (0.0, 0.0), "ZÉLUMAR": (-20.0, 180.0), "OSTRAVALE": (89.99, 30.0)}
STREET_WORDS = ["MILL", "MILE", "HILL", "HALL", "ÉTANG", "ETANG", "A", "LONG MEADOW"]
SKEWED_STREET = ("VELMORA", "VELMORA RING RD")
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

PADDING = [
    " ",
    "\t",
    "\n",
    "\r\n",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "null",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "x\ny",
    "x\ry",
    "#",
    BOM,
]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-1",
    "+5e4",
    ".5",
    "5.",
    ".",
    "1e999",
    "nan",
    "inf",
    "12d",
    "1,200",
    "٣٣",
]
EDGE_CASE_VALUES = {
    "month": [
        "2019-3",
        "2019/03",
        "2019-13",
        "2019-03-15",
        "0000-01",
        "19-03",
        "2019",
        "1500-02",
    ],
    "flat_type": ["STUDIO", "4ROOM", "MULTI GENERATION", "multi-generation"],
    "block": ["0012", "12b", "12B"],
    "street_name": [
        "NIL",
        "-",
        "MILL  RD 1",
        "MIL RD 1",
        "HILL RD",
        "\N{ZERO WIDTH SPACE}A RD",
    ],
    "storey_range": [
        "09 TO 07",
        "7 to 9",
        "07-09",
        "07  TO 09",
        "1000 TO 1002",
        "0 TO 0",
    ],
    "floor_area_sqm": EDGE_CASE_NUMBERS,
    "lease_commence_date": ["1979.0", "+1979", "-5", "9223372036854775808", "0x1A"],
    "remaining_lease": [
        "61",
        "1 Year",
        "61 YEARS 1 month",
        "61 years 04",
        "61years",
        "0",
    ],
    "resale_price": [*EDGE_CASE_NUMBERS, "4000000", "40000.5"],
}
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "[]",
    "<html>",
    "{}",
    '{"results":null}',
    '{"results":[]}',
    ' {"results" : [ ] } ',
    '{"results":[]} and more',
    '{"results":"[]"}',
    '{"results":{}}',
    '{"results":0}',
    '{"results":[null]}',
    '{"results":[{"LATITUDE":"1.5"',
    "{'results':[]}",
    '[{"results":[]}]',
    '{"RESULTS":[{"LATITUDE":"1","LONGITUDE":"2"}]}',
]
EDGE_CASE_ENTRIES = [
    7,
    {},
    {"LATITUDE": "NIL", "LONGITUDE": "2"},
    {"LATITUDE": "1e999", "LONGITUDE": "2"},
    {"LATITUDE": True, "LONGITUDE": [2]},
    {"LATITUDE": 91, "LONGITUDE": 2},
    {"latitude": "1", "longitude": "2"},
]


class _TableGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.streets = [SKEWED_STREET] + [
            (town, f"{word} {street_type}{number}")
            for town, street_type in zip(TOWNS, ["RD", "ST", "WAY"])
            for word in STREET_WORDS
            for number in ["", " 1", " 12"]
        ]

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def spoil(self, column: str, value: str) -> str | None:
        if self.chance(0.04):
            value = self.choice(
                EDGE_CASE_STRINGS + EDGE_CASE_VALUES.get(column, []) * 2
            )
        if value and self.chance(0.02):
            value = value.lower()
        if value and self.chance(0.02):
            value = self.choice(PADDING) + value + self.choice(["", *PADDING])
        return value

    def point(self, town: str) -> tuple[float | None, float | None]:
        if self.chance(0.08):
            return self.choice(
                [(None, 1.0), (1.0, None), (0.0, 0.0), (120.0, 7.0), (45.0, -90.0)]
            )
        latitude, longitude = TOWNS[town]
        lon_offset = (
            self.uniform(-180, 180) if latitude > 89 else self.uniform(-0.008, 0.008)
        )
        return (
            latitude + self.uniform(-0.008, 0.008),
            (longitude + lon_offset + 180) % 360 - 180,
        )

    def record(self, years: list[int]) -> dict:
        town, street = SKEWED_STREET if self.chance(0.4) else self.choice(self.streets)
        rooms = self.choice([3, 4, 4, 4])
        storey = self.randrange(1, 20, 3)
        year = self.choice(years)
        area = rooms * 22 + self.randrange(24) / 2
        lease_years = self.randrange(50, 95)
        price = (
            area
            * (30 + storey / 4 + lease_years / 10 + year - 2020)
            * self.uniform(95, 105)
        )
        values = [
            f"{year}-{self.randint(1, 12):02d}",
            town,
            f"{rooms} ROOM",
            str(self.randint(11, 13)),
            street,
            f"{storey:02d} TO {storey + 2:02d}",
            f"{area:g}",
            "Classic",
            str(year + lease_years - 99),
            f"{lease_years} years {self.randrange(12):02d} months",
            f"{round(price, -3):.0f}",
        ]
        return {
            column: self.spoil(column, value)
            for column, value in zip(SOURCE_COLUMNS, values)
        }

    def loads(self, records: list[dict], load_times: list[datetime]) -> list[dict]:
        rows = records + self.choices(records, k=len(records) // 4) + [records[0]] * 50
        null_row = dict.fromkeys(SOURCE_COLUMNS)
        return [
            row | {"ingested_at": self.choice(load_times)}
            for row in [*rows, null_row, null_row]
        ]

    def csv_file(self, header: str, columns: list[str]) -> list[str]:
        lines = [header]
        for _ in range(60):
            record = self.record([2024, 2025])
            fields = [record.get(column, "extra") or "" for column in columns]
            line = ",".join(
                '"' + field.replace('"', '""') + '"' if self.chance(0.3) else field
                for field in fields
            )
            truncated = line[: self.randrange(len(line))]
            edge_cases = [
                "",
                " ",
                ",",
                '""',
                header,
                f"{line},",
                f" {line}",
                f"{BOM}{line}",
                truncated,
                truncated,
            ]
            lines.append(self.choice(edge_cases) if self.chance(0.25) else line)
        return lines

    def download_lines(self, start_time: datetime) -> list[tuple]:
        columns = list(SOURCE_COLUMNS)
        layouts = [
            columns,
            columns[::-1],
            ["note", *columns, "town"],
            columns[1:],
            ["Month", *columns[1:]],
        ]
        files = [self.csv_file(",".join(layout), layout) for layout in layouts]
        files += [
            self.csv_file(BOM + ",".join(f'"{column}"' for column in columns), columns),
            self.csv_file('"a,""b",,' + ",".join(columns), ["a", "b", *columns]),
            self.csv_file(",".join(columns) + ',"open', columns),
            self.csv_file(", ".join(columns), columns),
            ["", ",".join(columns)],
            [",".join(columns)],
        ]
        return [
            (
                file_id,
                3 * index - file_id,
                line,
                start_time + timedelta(hours=file_id * 9 + index % 3),
            )
            for file_id, lines in enumerate(files)
            for index, line in enumerate(lines)
        ]

    def body(self, town: str) -> str | None:
        if self.chance(0.35):
            return self.choice(EDGE_CASE_BODIES)
        entries = []
        for _ in range(self.randint(1, 4)):
            coordinates = [
                self.choice([value, str(value)]) for value in self.point(town)
            ]
            entry = dict(zip(["LATITUDE", "LONGITUDE"], coordinates))
            entries.append(
                self.choice(EDGE_CASE_ENTRIES) if self.chance(0.2) else entry
            )
        return json.dumps({"results": entries}, indent=self.choice([None, 1]))


def generate_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = _TableGenerator(seed)
    midnight = datetime(2026, 1, 3, tzinfo=UTC)
    load_times = [
        midnight + timedelta(days=day, microseconds=-1) for day in (-60, -30, 0)
    ] + [midnight]
    batch_times = [midnight + timedelta(days=day) for day in (30, 45, 60)]

    existing_records = [rng.record([2020, 2023, 2024, 2025]) for _ in range(2_000)]
    raw = rng.loads(existing_records, load_times)
    reloaded_records = rng.sample(existing_records, 150)
    batch = rng.loads(
        reloaded_records + [rng.record([2025, 2026]) for _ in range(80)], batch_times
    )

    town_by_street = {street: town for town, street in rng.streets}
    street_names = sorted({row["street_name"] for row in raw + batch} - {None})
    street_towns = [
        (name, town_by_street.get(name.strip().upper(), "VELMORA"))
        for name in street_names
    ]
    statuses = ["OK"] * 12 + ["NOT_FOUND", "ERROR", "ERROR", "ok", "OK "]
    attempts = [street for street in street_towns for _ in range(rng.randrange(6))]
    rng.shuffle(attempts)
    opening_dates = [
        None,
        date(2000, 1, 1),
        date(2024, 6, 1),
        date(2024, 6, 2),
        date(2030, 1, 1),
    ]
    amenity_types = ["STATION", "SCHOOL", " station\t", "School", "DEPOT", None]
    sites = [rng.point(rng.choice(list(TOWNS))) for _ in range(40)]
    return {
        "resale_raw": raw,
        "resale_batch": batch,
        "download_lines": rng.download_lines(midnight),
        "street_locations": [
            (name, *rng.point(town), rng.choice(statuses), rng.choice(load_times[:2]))
            for name, town in street_towns
            if rng.chance(0.7)
        ],
        "geocode_responses": [
            (
                row_id,
                name,
                rng.choice(load_times),
                rng.choice([200, 200, 200, 200, 304, 429, 429, None, 401, 502]),
                rng.body(town),
            )
            for row_id, (name, town) in enumerate(attempts)
        ],
        "gazetteer": [
            (
                row_id,
                rng.spoil("street_name", name),
                rng.spoil("block", "12"),
                *rng.point(town),
            )
            for row_id, (town, name) in enumerate(rng.choices(rng.streets, k=150))
        ],
        "amenities": [
            (
                row_id,
                rng.choice(amenity_types),
                rng.choice(["Halt", None]),
                *site,
                rng.choice(opening_dates),
            )
            for row_id, site in enumerate(rng.choices(sites, k=60))
        ],
        "lookup_runs": [
            (
                name,
                *(base_point if rng.chance(0.8) else rng.point(town)),
                rng.choice(statuses),
                run_time,
            )
            for name, town, base_point in [
                (*street, rng.point(street[1])) for street in street_towns
            ]
            for run_time in [
                midnight - timedelta(days=day) for day in (200, 100, 60, 30, 0)
            ]
            if rng.chance(0.85)
        ],
    }


def write(folder: Path, tables: dict[str, list]) -> str:
    """Write every input table as Parquet; tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
