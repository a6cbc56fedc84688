"""Small synthetic raw tables full of dirty data. All phones, accounts and calls are fictitious."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from callweave.sources import schemas

SCHEMAS = {
    "phone_relations": schemas.RELATION,
    "accounts": schemas.ACCOUNTS,
    "flagged_phones": schemas.FLAGGED,
    "review_lines": schemas.REVIEW_LINES,
    "call_records": schemas.CALLS,
}

SNAPSHOTS = "20170606", "20170807", "20171008"
DIALLER, SERVICE = "999500100", "999074"
USER_PHONES = [str(999_000_000_000 + 37 * i) for i in range(96)]
EXTERNAL_PHONES = [str(999_100_000_000 + i) for i in range(1_050)]
EDGE_CASE_PHONES = [
    *(
        None,
        "",
        " ",
        "unknown",
        "null",
        "0",
        "-7",
        "７７",
        "￮",
        "\U0001f4de",
        "1,2#3",
        "1" * 400,
    ),
    *(
        str(2**63 - 1),
        str(2**63),
        f" {USER_PHONES[0]} ",
        f"\x01{USER_PHONES[1]}",
        f"+{USER_PHONES[2]}",
        f"00{USER_PHONES[3]}",
    ),
]

# Use few distinct timestamps to force ties. They include the jobs' boundary values, and calendar and DST gaps.
TIMES = [
    *(
        "1000-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "2016-02-29 23:59:59",
        "2016-11-06 01:30:00",
    ),
    *(
        "2017-03-12 02:30:00",
        "2017-04-11 02:30:00",
        "2017-06-06 23:59:59",
        "2017-06-07 00:00:00",
    ),
    *(
        "2017-08-01 00:00:00",
        "2017-08-15 08:00:00",
        "2017-08-31 23:59:59",
        "2017-09-01 00:00:00",
    ),
    *("2017-10-10 10:00:00", "9999-12-31 23:59:59"),
]
BAD_TEXT_TIMES = [
    *(
        None,
        "",
        "2017-08-00 00:00:00",
        "2017-02-30 10:00:00",
        "2017-08-15",
        "2017-08-15T08:00:00",
    ),
    *(
        "2017-08-15 24:00:00",
        "2017-08-15 08:00:60",
        "2017-08-15 08:00:00 ",
        "0999-01-01 00:00:00",
    ),
]
BAD_CALL_TIMES = [
    None,
    0,
    -20170101000000,
    20170815,
    1502784000000,
    20170230100000,
    20170101000060,
    2**63 - 1,
]


def call_time(timestamp: str | datetime) -> int:
    """Encode a timestamp as a ``yyyyMMddHHmmss`` integer."""
    return int("".join(filter(str.isdigit, str(timestamp))))


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write a raw table's rows to Parquet atomically, so a stream never reads a partial file."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    temp_path = path.with_name(f".{path.name}")
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all five raw tables; omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


class DirtyDataGenerator:
    """Generates dense contact clusters, a dialler and a service number, with dirty values and duplicates throughout."""

    def __init__(self, seed: int = 0) -> None:
        self._random = random.Random(seed)

    def draw(self) -> dict[str, list[tuple]]:
        """Generate the rows of each raw table."""
        tables = (
            self._relation(),
            self._accounts(),
            self._listings(),
            self._review_lines(),
            self._calls(),
        )
        return {
            name: self._with_copies(rows)
            for name, rows in zip(SCHEMAS, tables, strict=True)
        }

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.sample(rows, len(rows) // 10) + rows[:1] * 150
        return self._random.sample(rows, len(rows))

    def _mostly(self, typical_values: Sequence, edge_cases: Sequence):
        return self._random.choice(
            edge_cases if self._random.random() < 0.12 else typical_values
        )

    def _anyone(self) -> str | None:
        return self._random.choice(USER_PHONES + EDGE_CASE_PHONES)

    def _text_time(self) -> str | None:
        return self._mostly(TIMES, BAD_TEXT_TIMES)

    def _many_times(self) -> list[str]:
        return [
            str(datetime(2017, 5, 20) + timedelta(hours=17 * step))
            for step in range(140)
        ]

    def _relation(self) -> list[tuple]:
        pairs = [(self._anyone(), self._anyone()) for _ in range(130)]
        for start in range(0, len(USER_PHONES), 8):
            cluster, density = [
                *USER_PHONES[start : start + 8],
                self._random.choice(EDGE_CASE_PHONES),
            ], self._random.random()
            pairs += [
                pair
                for pair in permutations(cluster, 2)
                if self._random.random() < 0.7 * density
            ]
        pairs += [(DIALLER, phone) for phone in USER_PHONES[::2] + EDGE_CASE_PHONES]
        pairs += [
            (phone, SERVICE) for phone in USER_PHONES[::3] + EXTERNAL_PHONES[:150]
        ]
        pairs += [
            (phone, phone) for phone in USER_PHONES[:3] + EDGE_CASE_PHONES[:3]
        ] + pairs[::15]
        call_times = [call_time(time) for time in TIMES]
        rows = [
            (
                *pair,
                self._mostly(call_times, BAD_CALL_TIMES),
                self._mostly(call_times, BAD_CALL_TIMES),
                self._mostly([1, 2, 9], [None, 0, -4]),
                self._mostly([11, 600], [None, 10, -20]),
                dt,
            )
            for pair in pairs
            for dt in SNAPSHOTS
            if self._random.random() < 0.85
        ]
        return rows + [
            (DIALLER, phone, call_times[2], call_times[8], 1, 11, dt)
            for phone in EXTERNAL_PHONES
            for dt in SNAPSHOTS[::2]
        ]

    def _accounts(self) -> list[tuple]:
        phones = [self._anyone() for _ in range(210)] + EXTERNAL_PHONES[:5] + ["999777"]
        rows = [
            (phone, self._mostly([f"u{n}"], [None, "", "U1"]), self._text_time())
            for n, phone in enumerate(phones)
        ]
        return rows + [
            (DIALLER, f"d{n}", time) for n, time in enumerate(self._many_times())
        ]

    def _listings(self) -> list[tuple]:
        return [(self._anyone(), self._text_time()) for _ in range(90)] + [
            ("999888", TIMES[3])
        ]

    def _review_lines(self) -> list[tuple]:
        lines = [
            f'u\t{self._text_time() or ""}\t"note\\\t山\t{self._anyone() or ""}'
            for _ in range(90)
        ]
        lines += [f"\t{time}\t\t\t{DIALLER}\textra\t" for time in self._many_times()]
        lines += [
            "",
            "\t\t\t",
            "\t\t\t\t",
            f"u,{TIMES[9]},a,b,{USER_PHONES[5]}",
            f"u\t{TIMES[9]}\ta\tb\t999777",
        ]
        return [(line,) for line in lines]

    def _calls(self) -> list[tuple]:
        pairs = [(self._anyone(), self._anyone()) for _ in range(250)]
        pairs += [(DIALLER, self._random.choice(USER_PHONES)) for _ in range(200)]
        pairs += [
            tuple(self._random.choices(USER_PHONES[8:12], k=2)) for _ in range(120)
        ]
        rows = []
        for call_id, pair in enumerate(pairs):
            base_time = self._mostly(
                [datetime(2017, 10, 10, 9)],
                [datetime(2017, 10, 19, 22), datetime(2017, 3, 12, 1)],
            )
            started_at = base_time + timedelta(
                minutes=15 * self._random.randrange(16),
                seconds=self._random.randrange(2),
            )
            received_at = started_at + timedelta(
                seconds=self._mostly([5, 86_400], [-60, 86_401, 2_000_000])
            )
            duration = self._mostly([0, 0, 11, 90], [None, -1, 10])
            rows.append(
                (
                    call_id,
                    *pair,
                    self._mostly([call_time(started_at)], BAD_CALL_TIMES),
                    duration,
                    received_at,
                )
            )
        return rows
