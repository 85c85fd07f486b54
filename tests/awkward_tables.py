"""Small synthetic test tables with a high proportion of edge cases."""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cairnway.plans.tables import SCHEMAS
from cairnway.session import as_schema
from tests.support import generate_positions

INVALID_POSITIONS = [
    (None, None),
    (None, 1.0),
    (1.0, nan),
    (inf, 1.0),
    (91.0, 0.0),
    (1.0, -180.5),
]
PLACEHOLDER_POSITIONS = [(0.0, 0.0), (-0.0, 0.0)]
EQUIVALENT_POSITIONS = [
    (90.0, 33.0),
    (90.0, -120.0),
    (-21.0, 180.0),
    (-21.0, -180.0),
    (-0.0, 71.5),
    (0.0, 71.5),
]
REMOTE_POSITIONS = [(-90.0, 0.0), (-50.0, -100.0), (12.0, -30.0)]
HOT_POSITION = (37.9801, 23.7202)

TEXTS = [
    *(
        None,
        "",
        " ",
        " padded\t",
        "\\N",
        "NULL",
        "back\\slash\\",
        '"',
        '""',
        'say "hi"',
        "a,b",
    ),
    *(
        "two\nlines",
        "crlf\r\nend",
        "lone\rreturn",
        "\n",
        "#first",
        "Αθήνα 🚧",
        "nul\0byte",
    ),
]
NUMBERS = [
    None,
    nan,
    inf,
    -inf,
    -0.0,
    0.005,
    -0.005,
    1.005,
    2.5e-320,
    0.1 + 0.2,
    123456.785,
]
# Covers day boundaries, a year boundary, and 02:30 in a daylight saving time gap.
TIMESTAMPS = [datetime(2023, 1, 1), datetime(2023, 3, 12, 2, 30), datetime(2024, 7, 1)]

OTHER_SCHEMAS = {
    "orders": "o_orderkey bigint, o_orderstatus string, o_totalprice double",
    "lineitem": """
        l_orderkey bigint, l_extendedprice double, l_discount double, l_returnflag string,
        l_shipdate timestamp_ntz""",
    "documents": "doc_id bigint, text string, lang string, n_chars bigint",
    "events": "event_id bigint, ts timestamp_ntz, value double, props string",
}


def write(
    output_dir: Path, keep: Callable[[str, list], list] = lambda name, rows: rows
) -> str:
    """Write the tables to ``output_dir`` as Parquet, filtering each table's rows with ``keep``."""
    for name, rows in _generate_tables(random.Random(7)).items():
        schema = to_arrow_schema(as_schema({**SCHEMAS, **OTHER_SCHEMAS}[name]))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in keep(name, rows)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def pick(*choices):
        return rng.choice(choices)

    def random_positions(n: int, n_hot: int) -> list[tuple]:
        positions = generate_positions(rng.randrange(999), n, 70) + generate_positions(
            rng.randrange(999), n, 3_000
        )
        positions += (
            INVALID_POSITIONS
            + PLACEHOLDER_POSITIONS
            + EQUIVALENT_POSITIONS
            + REMOTE_POSITIONS
            + [HOT_POSITION] * n_hot
        )
        return rng.sample(positions, len(positions))

    def random_timestamp() -> datetime:
        offset = timedelta(
            minutes=15 * rng.randint(-8, 8), microseconds=pick(0, 0, 0, 1)
        )
        return pick(*TIMESTAMPS) + offset + timedelta(days=pick(0, 0, 0, 3, 45))

    def random_event_times() -> tuple[datetime, datetime]:
        occurred_at = random_timestamp()
        return occurred_at, occurred_at + timedelta(days=pick(0, 0, 1, 400))

    def random_address() -> tuple:
        street = pick(
            None, "", " ", "1 Quay", " 1  QUAY ", "2 Éa Road", "2 éA road", "2 Ea Road"
        )
        return street, pick(None, "", "00501", "501", "10558")

    def random_date() -> date | None:
        return pick(None, None, random_timestamp().date())

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=20) + rows[:1] * 30

    def random_station_id() -> int | None:
        return pick(None, 999, 1, 1, 1, rng.randrange(40), rng.randrange(8))

    incidents = []
    for incident_id, position in enumerate(random_positions(150, 60)):
        occurred_at, received_at = random_event_times()
        category = pick(None, "", " ", "fire", " FIRE ", "Flood")
        response_s = pick(None, -1, 0, rng.randrange(900), rng.randrange(900))
        base_fields = (
            incident_id,
            pick(None, *[occurred_at] * 9),
            received_at,
            random_station_id(),
            category,
            *random_address(),
        )
        incidents.append((*base_fields, *position, response_s, pick(*TEXTS)))
    fixes = [
        (
            fix_id,
            pick(1, 1, 1, 2, 3, 5_000_000),
            random_station_id(),
            *random_event_times(),
            *position,
        )
        for fix_id, position in enumerate(random_positions(120, 40))
    ]
    endpoints = zip(random_positions(30, 5), random_positions(30, 5))
    return {
        "incidents": with_duplicates(incidents),
        "vehicle_fixes": with_duplicates(fixes),
        "stations": [
            (
                station_id,
                pick(None, "North", "Βορράς"),
                *position,
                random_date(),
                random_date(),
            )
            for station_id, position in enumerate(
                [HOT_POSITION] * 2 + random_positions(9, 2)
            )
        ],
        "addresses": [
            (address_id, *random_address(), *position, pick(None, -3, 0, 2, 300))
            for address_id, position in enumerate(random_positions(90, 25))
        ],
        "journeys": [
            (n, "Air", pick(None, random_timestamp()), *origin, *dest)
            for n, (origin, dest) in enumerate(endpoints)
        ],
        "orders": [
            (n, pick(None, "", "F", "f", " F"), pick(*NUMBERS)) for n in range(60)
        ],
        "lineitem": [
            (
                1,
                pick(*NUMBERS),
                pick(*NUMBERS),
                pick(None, "", "R"),
                pick(None, datetime(year, 1, 1)),
            )
            for year in rng.choices([1997, 1998, 1998, 1999], k=200)
        ],
        "documents": [
            (n, text, pick(*TEXTS), pick(None, -1)) for n, text in enumerate(TEXTS)
        ],
        "events": with_duplicates(
            [(1, random_timestamp(), x, text) for x in NUMBERS for text in TEXTS]
        ),
    }
