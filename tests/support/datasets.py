"""Small test datasets. All names, URLs and corrupted fields are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tonearm import schema
from tonearm.schema import TRACK_COLUMNS, UNIT_INTERVAL_MEASURES

Rows = list[dict]

SCHEMAS = {
    "tracks_raw": to_arrow_schema(schema.RAW_TRACKS_SCHEMA),
    "track_updates": to_arrow_schema(schema.TRACK_UPDATES_SCHEMA),
    "track_lines": to_arrow_schema(schema.TRACK_LINES_SCHEMA),
    "track_documents": to_arrow_schema(schema.TRACK_DOCUMENTS_SCHEMA),
    "song_requests": to_arrow_schema(schema.SONG_REQUESTS_SCHEMA),
    "artist_stats": to_arrow_schema(schema.ARTIST_STATS_SCHEMA),
    "artist_genres": to_arrow_schema(schema.ARTIST_GENRES_SCHEMA),
    "year_stats": to_arrow_schema(schema.YEAR_STATS_SCHEMA),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

ARTISTS = [
    "Ana",
    "ana",
    "Ana ",
    "D'Or",
    "Sun, Moon",
    "[x] Lúa",
    "Lúa",
    "～",
    "🎷",
    "A\\B",
    '"Q" O\'N',
]
ARTISTS += [f"Band {i}" for i in range(30)]
GENRES = ["folk", "Folk", "children's music", "r&b", *(f"style {i}" for i in range(12))]
TITLES = [
    "One",
    "one",
    " One ",
    'Suite "Sol", Pt. 1',
    "NULL",
    "Back\\",
    "Two\nLines",
    "Ночь",
    "x" * 5000,
]
TITLES += [f"Song {i}" for i in range(20)]
EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "0,5",
    "True",
    "19xx",
    "1d",
    "0x10",
    "NaN",
    "-nan",
    "-Infinity",
    "+INF",
]
EDGE_CASE_NUMBERS += [" 1 ", "1.", ".5", "+1e0", "-1.9", "1E-2"]
EDGE_CASE_LISTS = [
    None,
    "",
    "[]",
    "Ana",
    "['Ana', 'B",
    "['Ana',]",
    "['', 'Ana', 'Ana']",
    " [ 'Ana' , \"Band 1\" ] ",
]
NAN, INF = float("nan"), float("inf")


def timestamp_at_minute(minute: float) -> datetime:
    return datetime(2021, 2, 1, 22) + timedelta(minutes=minute)


def track(track_id: str | None, sound: object = None, **fields: str | None) -> dict:
    """Build a complete raw track with random measures seeded by `sound`, or by `track_id` if `sound` is None."""
    rng = random.Random(str(track_id if sound is None else sound))
    return {
        "id": track_id,
        "name": f"Song {track_id}",
        "artists": "['Ana']",
        "release_date": "1999-01",
        "year": str(rng.randint(1921, 2020)),
        **{name: f"{rng.random():.3f}" for name in UNIT_INTERVAL_MEASURES},
        "loudness": f"{-30 * rng.random():.2f}",
        "tempo": f"{60 + 120 * rng.random():.2f}",
        "duration_ms": str(rng.randint(60_000, 400_000)),
        "mode": str(rng.randint(0, 1)),
        "popularity": str(rng.randint(0, 100)),
        "key": str(rng.randint(0, 11)),
        "explicit": str(rng.randint(0, 1)),
    } | fields


def update(
    update_id: int, sent_minute: float, track_id: str | None, **fields: str | None
) -> dict:
    return (
        {"update_id": update_id, "sent_at": timestamp_at_minute(sent_minute)}
        | track(track_id, f"update {update_id}")
        | fields
    )


def make_document(
    fetch_id: int,
    fetched_minute: float,
    track_id: object,
    title: str | None = "Title",
    images: int = 3,
) -> dict:
    album = {
        "images": [
            {"url": f"https://covers.example/{fetch_id}/{size}"}
            for size in range(images)
        ]
    }
    payload = json.dumps(
        {"id": track_id, "name": title, "album": album, "popularity": 1}
    )
    return {
        "fetch_id": fetch_id,
        "fetched_at": timestamp_at_minute(fetched_minute),
        "payload": payload,
    }


def make_request(
    request_id: int,
    label: str | None,
    listener: int | None = 1,
    requested_minute: float = 0,
) -> dict:
    return {
        "request_id": request_id,
        "requested_at": timestamp_at_minute(requested_minute),
        "listener_id": listener,
        "artists_song": label,
    }


def make_track_label(raw_track: dict) -> str | None:
    if not raw_track["artists"] or not raw_track["name"]:
        return None
    return (
        raw_track["artists"].translate(str.maketrans(",", ";", "[]'"))
        + " - "
        + raw_track["name"]
    )


def csv_line(fields: list[str | None]) -> str:
    values = [(field or "").replace("\n", " ") for field in fields]
    return ",".join(
        '"' + value.replace('"', '""') + '"' if set(value) & set(',"') else value
        for value in values
    )


def make_file_lines(files: dict[str, list[str | None]], first_id: int = 0) -> Rows:
    file_lines = [(name, line) for name, lines in files.items() for line in lines]
    return [
        {"line_id": line_id, "file_name": name, "csv_line": line}
        for line_id, (name, line) in enumerate(file_lines, first_id)
    ]


def make_csv_lines(tracks: Rows, header: tuple[str, ...] = TRACK_COLUMNS) -> list[str]:
    return [
        ",".join(header),
        *(
            csv_line([raw_track.get(name, "4") for name in header])
            for raw_track in tracks
        ),
    ]


def make_dataframe(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def write_rows(path: Path, table: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_tables(folder: Path, tables: dict[str, Rows]) -> str:
    """Write every table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_edge_case_tables() -> dict[str, Rows]:
    rng = random.Random(7)
    tracks = _make_edge_case_tracks(rng)
    return {
        "tracks_raw": tracks,
        "track_updates": _make_edge_case_updates(rng, tracks),
        "track_lines": _make_edge_case_lines(tracks),
        "track_documents": _make_edge_case_documents(rng, tracks),
        "song_requests": _make_edge_case_requests(rng, tracks),
        "artist_stats": [
            {
                "artists": name,
                "count": rng.choice([None, 1, 5, 5, 9]),
                "popularity": rng.choice([None, NAN, 3.0, 70.5]),
            }
            for name in [*ARTISTS[:25], *ARTISTS[:8], None, "", "Nobody"]
        ],
        "artist_genres": [
            {
                "artists": name,
                "genres": rng.choice(
                    [*EDGE_CASE_LISTS, *[repr(rng.sample(GENRES, 3))] * 12]
                ),
            }
            for name in [*ARTISTS, *ARTISTS[:15], None, ""]
        ],
        "year_stats": [
            {
                name: rng.choice([None, NAN, INF, 0.25, 0.5])
                for name in ("duration_ms", *UNIT_INTERVAL_MEASURES)
            }
            | {"year": year}
            for year in [None, None, 1800, 1990, 1990, *range(1985, 2000)]
        ],
        "embeddings": _make_edge_case_embeddings(rng),
    }


def _make_edge_case_tracks(rng: random.Random) -> Rows:
    def make_random_track(track_id: str | None, sound: object = None) -> dict:
        artists = repr(rng.sample(ARTISTS, rng.choice([1, 1, 2, 3])))
        return track(track_id, sound, artists=artists, name=rng.choice(TITLES))

    tracks = [make_random_track(f"t{i}") for i in range(450)]
    tracks += [make_random_track(f"same{i}", "hit") for i in range(100)]
    tracks += [track(f"reissue{i}", "hit", name="Hit") for i in range(100)]
    tracks += [track("copied", "hit", name="Copied")] * 100
    tracks += [make_random_track("T1", i) for i in range(20)]
    tracks += [
        track(f"list{i}", artists=text) for i, text in enumerate(EDGE_CASE_LISTS)
    ]
    tracks += [track("choir", artists=repr([f"Singer {i}" for i in range(15)]))]
    tracks += [
        track("left", artists="['Mid', 'Solo B']"),
        track("right", artists="['Mid', 'Solo A']"),
    ]
    tracks += [
        track(None),
        track(""),
        track("unnamed", name=""),
        track("ancient", year="-5"),
        *tracks[:10],
    ]
    tracks += [
        track("huge", year="3e9", duration_ms="9223372036854775808"),
        track("long", duration_ms="1" * 24),
    ]
    for name in ("year", "energy", "key"):
        tracks += [
            make_random_track(f"{name}{i}") | {name: text}
            for i, text in enumerate(EDGE_CASE_NUMBERS)
        ]
    rng.shuffle(tracks)
    return tracks


def _make_edge_case_updates(rng: random.Random, tracks: Rows) -> Rows:
    ids = [
        None,
        "",
        "copied",
        "T1",
        *(f"t{i}" for i in range(30)),
        *(f"new{i}" for i in range(20)),
    ]
    updates = [
        {"update_id": i, "sent_at": timestamp_at_minute(rng.randint(0, 5))}
        | rng.choice(tracks)
        | {"id": rng.choice(ids)}
        for i in range(200)
    ]
    return [*updates, *updates[:20], *[updates[7]] * 100]


def _make_edge_case_lines(tracks: Rows) -> Rows:
    valid_lines = make_csv_lines(tracks[:60])
    bad_lines = [
        None,
        "",
        valid_lines[0],
        valid_lines[1],
        valid_lines[2][:30],
        valid_lines[3] + ",1,2",
    ]
    bad_lines += ['a"b' + valid_lines[4], '"a"b,c', '"open']
    return make_file_lines(
        {
            "regular.csv": valid_lines + bad_lines,
            "reversed.csv": make_csv_lines(
                tracks[60:400], ("time_signature", *reversed(TRACK_COLUMNS))
            ),
            "short.csv": make_csv_lines(tracks[400:420], TRACK_COLUMNS[:-1]),
            "repeated.csv": [
                '"id",id,,Name,year',
                'a,b,"",c, 7 ',
                '"""",",",x,"a"",""b",99999999999999999999',
            ],
            "single.csv": ["id", '""', " ", "a,b"],
            "header only.csv": valid_lines[:1],
            "null header.csv": [None, *valid_lines[:3]],
            "empty header.csv": ["", "one field"],
            "broken header.csv": ['id,"name', "a,b", 'id,"name'],
        }
    )


def _make_edge_case_documents(rng: random.Random, tracks: Rows) -> Rows:
    ids = [raw_track["id"] for raw_track in tracks] + ["elsewhere", 5, True, ["t1"]] * 5
    documents = [
        make_document(
            i,
            rng.randint(0, 5),
            rng.choice(ids),
            rng.choice([None, "", *TITLES[:8]]),
            rng.randint(0, 3),
        )
        for i in range(700)
    ]
    payloads = [None, "", " ", "null", "<html>", '{"id":"t1"', '{"id":"t1"} junk']
    payloads += ['{"id":"t1"}{"id":"t2"}', '{"id":"t1"}]', '{"id":"t1"},{"id":"t2"}']
    payloads += [
        '[{"id":"t1"}]',
        "{'id':'t1'}",
        '{"error":{"id":"t1"}}',
        '{"ID":"t1"}',
        '"t1"',
    ]
    payloads += [
        ' {"id":"bare"}\n',
        '{"id":"a1","album":null}',
        '{"id":"a2","album":{"images":[null,{"url":null}]}}',
    ]
    return documents + [
        {"fetch_id": i, "fetched_at": timestamp_at_minute(9), "payload": payload}
        for i, payload in enumerate(payloads, 1000)
    ]


def _make_edge_case_requests(rng: random.Random, tracks: Rows) -> Rows:
    labels = [make_track_label(raw_track) for raw_track in tracks] + [
        None,
        "",
        "ana - hit",
        "Ana - Hit ",
        "Unknown - Song",
    ] * 10
    listeners = [None, *[1] * 30, *range(2, 60)]
    requests = [
        make_request(
            i, rng.choice(labels), rng.choice(listeners), 30 * rng.randint(0, 9)
        )
        for i in range(300)
    ]
    return [*requests, *requests[:30], make_request(999, "Unknown - Song", listener=99)]


def _make_edge_case_embeddings(rng: random.Random) -> Rows:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(80)]
    vectors += [vectors[0]] * 40 + [
        None,
        [],
        vectors[1][:63],
        *([invalid, *vectors[2][1:]] for invalid in (None, NAN, -INF)),
    ]
    labels = [None, 0, 0, 0, 3, 3, 7]
    rows = [
        {"vec_id": i, "embedding": vector, "label": rng.choice(labels)}
        for i, vector in enumerate(vectors)
    ]
    return [*rows, {"vec_id": 500, "embedding": vectors[5], "label": -1}]
