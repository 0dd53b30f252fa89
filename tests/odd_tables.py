"""Small source tables with a high density of edge cases.

All names, ids and malformed strings are synthetic. Values are sampled from short lists, so ties,
duplicates and nulls are common. The data is skewed: one listener and one track each account for
a third of the plays.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_WHOLE = pa.int64()
_TIME = pa.timestamp("us")
_TRACK_FIELDS = {
    "track_id": _TEXT,
    "title": _TEXT,
    "track_genre": _TEXT,
    "artists": _TEXT,
    "duration_ms": _WHOLE,
    "popularity": _TEXT,
}
_SCHEMAS = {
    "streams": {
        "seq": _WHOLE,
        "user_id": _WHOLE,
        "track_id": _TEXT,
        "listen_time": _TIME,
        "delivered_at": _TIME,
    },
    "tracks": _TRACK_FIELDS,
    "users": {"user_id": _WHOLE, "username": _TEXT, "created_at": _TIME},
    "raw_streams": dict.fromkeys(
        ("user_id", "track_id", "listen_time", "source_file"), _TEXT
    ),
    "stream_files": {"object_key": _TEXT, "modified_at": _TIME, "body": _TEXT},
    "track_snapshots": {"snapshot_date": pa.date32(), **_TRACK_FIELDS},
    "legacy_tracks": {
        "track_id": _WHOLE,
        "title": _TEXT,
        "genre": _TEXT,
        "duration": pa.float64(),
        "artist": _TEXT,
    },
    "genre_kpi_loads": {
        "row_id": _WHOLE,
        "loaded_at": _TIME,
        "track_genre": _TEXT,
        "listen_count": _WHOLE,
        "avg_track_duration": pa.float64(),
        "popularity_index": pa.float64(),
        "track_id": _TEXT,
    },
    "hourly_kpi_loads": {
        "row_id": _WHOLE,
        "loaded_at": _TIME,
        "hour": _WHOLE,
        "unique_listeners": _WHOLE,
        "top_artist_per_hour": _TEXT,
        "track_diversity_index": pa.float64(),
    },
}

_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    " a ",
    'say "hi"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "back\\",
    "é",
    "é",
]
# These two sort differently by code point than by UTF-16 code unit.
_HIGH_CODE_POINTS = ["\U0001f3b5", "\uff5e"]
_TRACK_IDS = [
    *map(str, range(1, 30)),
    "007",
    " 7",
    "x" * 1200,
    *_HIGH_CODE_POINTS,
    *_EDGE_CASE_STRINGS,
]
_GENRES = [
    "pop",
    "pop",
    "rock",
    "jazz",
    "Pop",
    "pop ",
    "",
    "N/A",
    "g" * 101,
    *_HIGH_CODE_POINTS,
]
_ARTISTS = [
    "Ann",
    "Bob",
    "Ann;Bob",
    "Bob; Cy ;Bob",
    ";",
    "Cy;Dee;Ed",
    "ann",
    "Fay;Gil",
    "h" * 256,
]
_POPULARITIES = [
    "50",
    "50",
    "100",
    " 42 ",
    "42.5",
    "4.2e1",
    "+7",
    "-1",
    "250",
    "0",
    ".5",
    "5.",
]
_INVALID_POPULARITIES = [
    "42%",
    "42d",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "\t42",
    "",
    "bad",
]
_RAW_IDS = [
    "1",
    "2",
    "3",
    "007",
    "-1",
    "1.0",
    " 4",
    "u5",
    "½",
    "٣",
    "四",
    "9" * 19,
    "1e3",
    "5\n",
]
_METRIC_VALUES = [0.0, 0.5, 200_000.0, float("nan"), float("-inf")]
_RAW_TIMES = [
    "2025-03-09 02:30:00",
    "2025-03-09T02:30:00.5Z",
    "2025-03-10T23:59:59.999999+02:00",
    "2024-02-29 00:00:00-05:00",
]
_INVALID_TIMES = [
    "2025-02-29 10:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 10:00:60",
    "2025-03-09 10:00:00.1234567",
    "2025-03-09 10:00:00\n",
    " 2025-03-09 10:00:00",
    "2025-03-09",
    "09/03/2025 10:00",
    "0000-00-00 00:00:00",
]
_HEADERS = [
    ["user_id", "track_id", "listen_time"],
    ["Listen Time", "USER_ID", "Track ID"],
    ["user_id", "Device.Name", "track_id", "listen_time", "object_key", ""],
    ["user_id", "track_id", "listen_time", "User ID"],
    ["user_id", "track_id", "timestamp"],
    ["user_id", "track_id", " listen_time", 'a "b",\nc'],
]


def write_empty_tables(output_dir: Path) -> str:
    """Write every source table with no rows."""
    return _write(output_dir, dict.fromkeys(_SCHEMAS, ()))


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write every source table with generated edge-case rows."""
    generator = _RowGenerator(seed)
    tracks = [generator.track() for _ in range(90)]
    tables = {
        "streams": generator.play_log(),
        "tracks": tracks + tracks[:10],
        "users": [
            (id_, generator.one(_EDGE_CASE_STRINGS), generator.one([generator.time()]))
            for id_ in range(14)
        ],
        "raw_streams": [
            (*generator.raw_play(n), f"file {n}") for n in range(8) for _ in range(25)
        ],
        "stream_files": generator.stream_files(),
        "track_snapshots": generator.snapshots(tracks),
        "legacy_tracks": [generator.legacy_track(id_) for id_ in range(20, 45)],
        "genre_kpi_loads": generator.loads(
            [3, 8, 9, 12], _GENRES, [0, 900], _METRIC_VALUES, _METRIC_VALUES, ["1"]
        ),
        "hourly_kpi_loads": generator.loads(
            [1, 3, 9], [0, 1, 23, 24], [4, 9], _ARTISTS, _METRIC_VALUES
        ),
    }
    return _write(output_dir, tables)


def _write(output_dir: Path, tables: dict) -> str:
    for name, rows in tables.items():
        records = [dict(zip(_SCHEMAS[name], row, strict=True)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(_SCHEMAS[name]))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


class _RowGenerator(random.Random):
    def one(self, values: list, null_rate: float = 0.05):
        return None if self.random() < null_rate else self.choice(values)

    def time(self) -> datetime:
        # Edge cases: near a week boundary, around the DST gap, and the epoch (an unset clock).
        edge_cases = [
            datetime(2025, 3, 9, 23, 30),
            datetime(2025, 3, 9, 1, 45),
            datetime(1970, 1, 1),
        ]
        offset = timedelta(days=self.randrange(50), hours=self.randrange(3))
        return self.choice([*edge_cases, *[datetime(2025, 2, 1) + offset] * 12])

    def track(self) -> tuple:
        return (
            self.one(_TRACK_IDS),
            self.one(_EDGE_CASE_STRINGS),
            self.one(_GENRES),
            self.one(_ARTISTS + _EDGE_CASE_STRINGS),
            self.one([200_000, 200_000, 100_000, 20_000, 30_000, 1, 0, -1, 7_200_000]),
            self.one(_POPULARITIES + _INVALID_POPULARITIES),
        )

    def play_log(self) -> list[tuple]:
        track_ids = [*_TRACK_IDS, "35", "gone", "unknown", *["1"] * 24]
        plays = []
        for _ in range(160):
            user_id = self.choice(
                [1, self.randrange(-1, 12), self.randrange(2**62, 2**62 + 3)]
            )
            listen_time = self.time()
            repeated_track = self.choice(track_ids) if self.random() < 0.1 else None
            for _ in range(
                self.randrange(18, 45) if repeated_track else self.randrange(1, 8)
            ):
                plays.append(
                    (user_id, repeated_track or self.choice(track_ids), listen_time)
                )
                gaps = (
                    [30, 60] * 20 + [60.001]
                    if repeated_track
                    else [0, 20, 30, 200, 1800, 1800.001]
                )
                listen_time += timedelta(seconds=self.choice(gaps))
        for play in self.sample(plays, 90):
            plays.append(tuple(self.one([value], 0.2) for value in play))
        self.shuffle(plays)
        delivery_times = [datetime(2025, 3, day, 5) for day in (2, 9, 10, 25)]
        return [
            (3 * seq, *play, self.choice(delivery_times))
            for seq, play in enumerate(plays)
        ]

    def raw_play(self, file_number: int) -> tuple:
        if file_number == 0:
            return (
                self.choice(["1", " 2", "1e3"]),
                self.choice(["1", "+2"]),
                self.one(["", "NA"]),
            )
        ids = ["1", "2"] if file_number < 3 else _RAW_IDS + ["", "NULL"]
        timestamps = _RAW_TIMES + ["nan"] + (_INVALID_TIMES if file_number > 4 else [])
        return (
            self.one(ids),
            self.one(ids + _TRACK_IDS[: file_number * 8]),
            self.one(timestamps),
        )

    def stream_files(self) -> list[tuple]:
        bodies = [self.csv_body(header) for header in _HEADERS * 3]
        bodies += [
            "",
            "",
            "\ufeff",
            "\r\n\n",
            "user_id,track_id,listen_time",
            *bodies[:3] * 2,
        ]
        key_templates = ["{}.csv", "_{}.csv", "a b/.{}%20.csv", "_sub/d=1/{} (1).csv"]
        keys = [
            self.choice(key_templates).format(index) for index in range(len(bodies))
        ]
        non_csv_files = [(key, bodies[0]) for key in ("a.CSV", "a.csv.tmp", "b.csv/c")]
        files = [*zip(keys, bodies), *non_csv_files]
        return [
            (key, datetime(2025, 3, self.randint(1, 2)), body) for key, body in files
        ]

    def csv_body(self, header: list[str]) -> str:
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        buffer.write(self.choice(["", "\ufeff"]) + self.choice(["", line_end]))
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
        writer.writerow(header)
        for _ in range(30):
            play = dict(zip(_HEADERS[0], self.raw_play(self.randrange(1, 8))))
            column_names = (name.lower().replace(" ", "_") for name in header)
            record = [
                play.get(name, self.choice(_EDGE_CASE_STRINGS)) for name in column_names
            ]
            writer.writerow(
                self.choice([record] * 9 + [record[:-1], [*record, ""], [], header])
            )
        return buffer.getvalue().removesuffix(self.choice(["", line_end]))

    def snapshots(self, tracks: list[tuple]) -> list[tuple]:
        all_tracks = [*tracks, *tracks[:10], ("gone", "title", "pop", "Ann", 1000, "1")]
        dates = [
            date(2025, 2, 10),
            date(2025, 2, 11),
            date(2025, 3, 3),
            date(2025, 3, 10),
        ]
        rows = [
            (day, *track)
            for day in dates
            for track in all_tracks
            if self.random() < 0.7
        ]
        return [
            *rows,
            (date(2025, 2, 24), None, "an extract without ids", None, None, None, None),
        ]

    def loads(self, days: list[int], *column_values: list) -> list[tuple]:
        load_times = [datetime(2025, 3, day, hour) for day in days for hour in (2, 5)]
        return [
            (row_id, self.choice(load_times), *map(self.one, column_values))
            for row_id in range(70)
        ]

    def legacy_track(self, track_id: int) -> tuple:
        durations_sec = [
            180.5,
            0.0005,
            -0.0015,
            0.0,
            1e16,
            2.0**63 / 1000,
            float("nan"),
            float("inf"),
        ]
        return track_id, *map(
            self.one, (_EDGE_CASE_STRINGS, _GENRES, durations_sec, _ARTISTS)
        )
