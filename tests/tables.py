"""Source table builders for tests. All data is synthetic, and much of it is deliberately malformed."""

import json
import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from popstrata.schemas import SOURCE_TABLES

START = datetime(2024, 9, 20, tzinfo=UTC)

_SIMILAR_NAMES = ["Nova Five", "Nova Fiva", "Nova Fives"]
_GROUPS = [
    *_SIMILAR_NAMES,
    "Moonrise",
    "Déjà Vu",
    "별빛소녀단",
    "Salt & Sand",
    "Echo",
    "A\u200bB",
]
_SOLOISTS = ["Mirae", "Miraee", "Juno", "Star🌟light", "Starlight", "Star🌙light"]
_TYPOS = ["Nova Fivo", "Mooonrise", "Monorise", "Deja Vu", "별빛소녀"]
_MISSING_NAMES = [None, "", "NA", "null", " ", "\u3000", " NA"]
_RECENT_DATES = ["2024-09-25", "2024-10-20", "2024-11-15"]
_DATES = [
    "2015-03-01",
    "2016-02-29",
    "2016-12-31",
    "2019-07-04",
    *_RECENT_DATES,
    "2026-01-01",
]
_BAD_DATES = [
    None,
    "2015",
    "2015-02-30",
    "03/12/2011",
    "0000-01-01",
    "TBA",
    "2015-3-1",
    " 2015-03-01",
    "2015-03-01\n",
]
_LINE_BREAKS = ["two\nlines", "cr\r\nlf", "lone\rcr"]
_TEXTS = [
    "plain",
    "a,b;c",
    'say "hi"',
    "back\\slash\\",
    *_LINE_BREAKS,
    "#hash",
    " pad ",
    '"',
    "N/A",
]
_NUMBERS = [None, math.nan, 0.0, -0.0, 1e-7, 171.5, 1e21, math.inf]
_KEYS = ["k1", "k2", "K2", "k3", "k4&t=3s", "k4", "k5?si=x", "k6", "k7", "k8"]


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in SOURCE_TABLES.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(*rows: dict) -> list[dict]:
    """Build records for a manually maintained dataset, with sequential line numbers and a default load time."""
    return [
        {"line_no": line_no, "loaded_at": START, **row}
        for line_no, row in enumerate(rows, start=1)
    ]


def link(video_key: str) -> str:
    return f"https://www.tube.example/watch?v={video_key}"


def body(**counts: object) -> str:
    """Build a JSON response body in the API's standard format."""
    item = {
        "kind": "video",
        "id": "x",
        "statistics": {f"{name}Count": str(count) for name, count in counts.items()},
    }
    return json.dumps({"kind": "videoList", "items": [item]}, separators=(",", ":"))


def make_response(
    response_id: int,
    video_key: str,
    payload: str | None,
    hours: float = 0,
    status: int | None = 200,
) -> dict:
    timestamp = START + timedelta(hours=hours)
    fields = {
        "response_id": response_id,
        "video_key": video_key,
        "fetched_at": timestamp,
        "landed_at": timestamp,
    }
    return {**fields, "http_status": status, "body": payload}


def stored_files(*files: tuple[str, bytes | str]) -> list[dict]:
    """Build ``stored_files`` rows from (``<container>/<file name>``, content) pairs given in arrival order."""
    return [
        {
            "file_id": 2**33 + index,
            "container": path.partition("/")[0],
            "file_name": path.partition("/")[2],
            "modified_at": START + timedelta(hours=7 * index),
            "content": content.encode() if isinstance(content, str) else content,
        }
        for index, (path, content) in enumerate(files)
    ]


def _random_name_variant(rng: random.Random, names: list[str]) -> str | None:
    """Return a random, possibly dirty or missing name, skewed so the first name gets about a third of the rows."""
    name = names[0] if rng.random() < 0.3 else rng.choice(names)
    return rng.choice(
        [
            name,
            name,
            name,
            name.upper(),
            f"\xa0{name}\t",
            f" {name}\x1f",
            rng.choice(_MISSING_NAMES),
        ]
    )


def _random_date(rng: random.Random) -> str | None:
    return rng.choice(_DATES if rng.random() < 0.75 else _BAD_DATES)


def _add_duplicates_and_lineage(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add duplicates, some with different null markers, and assign random line numbers and load times to all rows."""
    duplicates = (
        [dict(row) for row in rng.choices(rows, k=len(rows) // 5)]
        + [rows[0]] * 8
        + [{}, {}]
    )
    duplicates += [
        {**row, "native_name": "n/a"} for row in rows[:6] if row["native_name"] is None
    ]
    rows = rng.sample(rows + duplicates, len(rows) + len(duplicates))
    line_nos = rng.sample(
        [base + n for base in (0, 2**16 - 60, 2**32, 2**50) for n in range(150)],
        len(rows),
    )
    return [
        {
            **row,
            "line_no": line_no,
            "loaded_at": START + timedelta(hours=12 * rng.randrange(180)),
        }
        for row, line_no in zip(rows, line_nos, strict=True)
    ]


def _make_group(rng: random.Random, index: int) -> dict:
    names = [*_GROUPS, *(f"Unit {n}" for n in range(12))]
    return {
        "name": _random_name_variant(rng, names) if index % 2 else names[index // 2],
        "native_name": rng.choice([None, "별"]),
        "debut": _random_date(rng),
        "company": _random_name_variant(rng, ["Big Music", "Small, Ltd.", "Tiny"]),
        "members": rng.choice([None, 0, 2, 5]),
        "end_year": rng.choice([None, None, 1990, 2016, 2020, 2023, 2024, 2030, 2**40]),
        "parent_group": rng.choice(
            [None, "Nobody", _random_name_variant(rng, names), rng.choice(names)]
        ),
        "fanclub_name": rng.choice(_TEXTS),
        "orig_members": rng.choice([None, 4]),
    }


def _make_idol(rng: random.Random) -> dict:
    return {
        "stage_name": _random_name_variant(rng, _SOLOISTS),
        "full_name": rng.choice(_TEXTS),
        "native_name": rng.choice([None, "미래", "주노"]),
        "birth_date": _random_date(rng),
        "group_name": _random_name_variant(rng, [*_GROUPS, "Unlisted", "Unit 3"]),
        "other_group": rng.choice(_GROUPS[3:]) if rng.random() < 0.06 else None,
        "country": _random_name_variant(rng, ["Northland", "Île"]),
        "gender": rng.choice(["F", "M", "f", None]),
        "height_cm": rng.choice(_NUMBERS),
    }


def _make_video(rng: random.Random) -> dict:
    artists = [*_GROUPS, *_SOLOISTS, *_TYPOS]
    key = rng.choice(_KEYS)
    collaboration = " & ".join(
        _random_name_variant(rng, artists) or "" for _ in range(rng.randint(2, 4))
    )
    edge_case_urls = [
        None,
        "NA",
        "https://tb.example/",
        "tube.example/embed/k1",
        "https://else.example/k1",
        link("none"),
    ]
    return {
        "release_date": _random_date(rng),
        "artist": (
            collaboration if rng.random() < 0.15 else _random_name_variant(rng, artists)
        ),
        "song_name": rng.choice([*_TEXTS, "long " * 4000]),
        "native_name": rng.choice([None, "노래"]),
        "video": rng.choice(
            [
                link(key),
                link(key),
                f"https://tb.example/{key}",
                rng.choice(edge_case_urls),
            ]
        ),
        "release_kind": rng.choice(["Single", "single", "Live", None]),
        "duration_s": rng.choice(_NUMBERS),
    }


def _make_responses(rng: random.Random) -> list[dict]:
    def make_random_body() -> str | None:
        views = rng.choice(
            [0, 999, 10**6, 10**9, rng.randrange(10**4), rng.randrange(10**9), 10**14]
        )
        valid_body = body(
            view=views, like=rng.choice([0, 7, views // 40, views * 2]), comment=3
        )
        edge_cases = [
            body(view=views),
            body(),
            json.dumps(json.loads(valid_body), indent=1),
            valid_body[:-1],
            None,
            "<html>",
        ]
        return (
            valid_body
            if rng.random() < 0.8
            else rng.choice([*edge_cases, body(view="1.2K"), '{"items":[]}'])
        )

    keys = [*_KEYS, "unlisted", *["k1"] * 5]
    rows = [
        make_response(
            2**34 - n,
            rng.choice(keys),
            make_random_body(),
            6 * rng.randrange(360),
            rng.choice([200] * 12 + [403, None]),
        )
        for n in range(500)
    ]
    # The latest responses for these keys tie on fetch time; the first of each pair has the higher ID.
    for index, key in enumerate(_KEYS[:6]):
        rows.append(
            make_response(
                100 + index,
                key,
                body(view=5000 * index, like=3**index * index),
                hours=2300,
            )
        )
        rows.append(make_response(index, key, None, hours=2300, status=500))
    # The latest request for this key fails just after a successful one.
    rows.append(make_response(200, "k7", body(view=800, like=9), hours=2299))
    rows.append(make_response(201, "k7", None, hours=2300, status=502))
    for row in rng.sample(rows, 40):
        row["landed_at"] += timedelta(days=20)
    return rng.sample(rows + rows[:25], len(rows) + 25)


def _files() -> list[dict]:
    video_header = "Date,Artist,Song Name,Video,Length (s)"
    fact_header = "id_video;nom_du_groupe;vues;likes;ratio_engagement;lien_video"
    return stored_files(
        (
            "bronze/music_videos.1.csv",
            f'{video_header}\n2020-01-01, Echo ,"a,""b""\r\nc",x\\,+12\nNA,"null",,"",7.0\n',
        ),
        (
            "bronze/music_videos.2.csv",
            f'\ufeff{video_header}\r\n\r\na,b\r\na,b,,NA\r\n,,,,\r\n \r\nq"q,"x"y,\r,z, 5',
        ),
        (
            "bronze/music_videos.3.csv",
            "Artist,Date,ARTIST,Artist,Artist,Length-(s) \nx,y,z,u,v,1e3\n",
        ),
        ("bronze/music_videos.4.csv", f"{video_header}\n1,2,3,4,5,\n"),
        ("bronze/music_videos.5.csv", f'{video_header}\n1,"never closed\n2,3\n'),
        ("bronze/music_videos.6.csv", f"{video_header}\n".encode() + b'\xff,"open'),
        ("bronze/music_videos.7.csv", video_header),
        (
            "bronze/music_videos.8.csv",
            'Video,Date\n""\n' + "v,1234567890123456789\n" * 300,
        ),
        ("bronze/music_videos.9.CSV", f"{video_header}\nnot,a,CSV,file,1\n"),
        ("bronze/music_videos.csv.bak", f"{video_header}\nnot,a,CSV,file,1\n"),
        (
            "bronze/idols.1.csv",
            "Stage Name,Touring?,Height (cm),n,Été ²\nA,TRUE,.5,-0, 7\nB,false,1.,+3,8 \n",
        ),
        (
            "bronze/idols.2.csv",
            "Stage Name,Touring?,Height (cm),n,`?`\nA,true,nan,1,\nB,,NA,,\t1\n",
        ),
        ("bronze/idols.3.csv", ""),
        ("bronze/idols.4.csv", "\ufeff\n\r\n"),
        ("bronze/old.v1/a.csv.csv", '"a\nb",,x.y\n1,2,3\n'),
        ("bronze/../up.csv", "a\n1\n"),
        ("bronze/.csv", "a\n2\n"),
        ("bronze/archive/idols.csv", "Stage Name\n"),
        ("silver/idols.csv", "Stage Name,Height (cm)\nNA,1;2\n🌟,\nshort\n,too,long\n"),
        ("scratch/idols.csv", "a\n1,2\n"),
        (
            "gold/table_faits.1.csv",
            f'{fact_header}\n1;a,b;120,0;1,2e3;9,5e-05;"x;y"\n2,5;;nan;1.5;0,05;NA;more\n',
        ),
        (
            "gold/table_faits.2.csv",
            f"{fact_header}\n9223372036854775807;;9223372036854775808;-1200e-2;1;\n 1;;1,;,5;e;",
        ),
        (
            "gold/dimension_videos.csv",
            "likes;id_video\n0,0e99;9007199254740993,00\n1e19;+0,1E1\n",
        ),
        ("gold/dimension_idols.csv", 'nom_idol;id_idol\n"a;b";1\n'),
    )


def make_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate small tables with hot keys, ties, duplicates, missing names and other dirty data."""
    rng = random.Random(seed)
    return {
        "idols": _add_duplicates_and_lineage(rng, [_make_idol(rng) for _ in range(90)]),
        "boy_groups": _add_duplicates_and_lineage(
            rng, [_make_group(rng, index) for index in range(40)]
        ),
        "girl_groups": _add_duplicates_and_lineage(
            rng, [_make_group(rng, index) for index in range(30)]
        ),
        "music_videos": _add_duplicates_and_lineage(
            rng, [_make_video(rng) for _ in range(400)]
        ),
        "stats_responses": _make_responses(rng),
        "stored_files": _files(),
    }
