"""Sample source data for tests. All names, IDs and URLs are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.raw import SCHEMAS, Sources

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "date": pa.date32(),
    "decimal(38,0)": pa.decimal128(38, 0),
    "timestamp_ntz": pa.timestamp("us"),
}

# Names that differ only in case, whitespace or Unicode normalization form, and two that sort
# differently by UTF-8 bytes than by UTF-16 code units.
NAMES = [
    "Ann",
    "ann",
    "Ann ",
    "",
    "Ren\u00e9",
    "Rene\u0301",
    "O'Hara, J",
    "\uff5e",
    "\U0001f3c0",
]
# Includes IDs that overflow a bigint and collide when cast to double.
IDS = [Decimal(value) for value in (0, 7, *range(18 * 10**18, 18 * 10**18 + 9), 10**37)]


def january(day: int) -> date:
    return date(2023, 1, day)


def make_hit(
    user, event_time, host="a.example", url="/", device=1, received=None
) -> dict:
    """Build a web event row. Timestamps are ISO strings; `received` defaults to `event_time`."""
    return {
        "user_id": None if user is None else Decimal(user),
        "device_id": None if device is None else Decimal(device),
        "host": host,
        "url": url,
        "event_time": event_time and datetime.fromisoformat(event_time),
        "received_at": datetime.fromisoformat(received or event_time),
    }


def season(player: str, year: int, pts: float | None, **extra_fields) -> dict:
    return {"player_name": player, "season": year, "pts": pts, **extra_fields}


def make_box_score_line(
    game: int, team: int | None, player: int | None, **extra_fields
) -> dict:
    return {"game_id": game, "team_id": team, "player_id": player, **extra_fields}


def make_game(game_id: int, day: date | None, home_team: int | None = 1) -> dict:
    return {
        "game_id": game_id,
        "game_date_est": day,
        "season": 2022,
        "home_team_id": home_team,
    }


def make_source_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source's schema. Missing columns are set to null."""
    ddl_tokens = SCHEMAS[name].split()
    types = (_ARROW_TYPES[token.rstrip(",")] for token in ddl_tokens[1::2])
    return pa.Table.from_pylist(rows, pa.schema(zip(ddl_tokens[::2], types)))


def make_source_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_source_table(name, rows), SCHEMAS[name])


def make_sources(spark: SparkSession, **tables: list[dict]) -> Sources:
    source_dfs = {
        name: make_source_df(spark, name, rows) for name, rows in tables.items()
    }
    return Sources(spark, **source_dfs)


def write_sources(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source to `directory` as Parquet. Sources missing from `tables` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_source_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small source tables with many nulls, duplicates, ties and boundary values."""
    rng = random.Random(seed)
    tables = {
        "player_seasons": _generate_player_seasons(rng),
        "actor_films": _generate_actor_films(rng),
        "games": _generate_games(rng),
        "game_details": _generate_game_details(rng),
        "devices": _generate_devices(rng),
        "web_events": _generate_web_events(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"actor_film_updates": _generate_actor_film_updates(rng)}


def _generate_player_seasons(rng: random.Random) -> list[dict]:
    choice = rng.choice
    years = [
        1999,
        2000,
        2001,
        2002,
        2013,
        2014,
        2015,
        2016,
        2019,
        2020,
        2021,
        2022,
        2023,
    ]
    draft_years = [
        None,
        "1998",
        " 2001 ",
        "Undrafted",
        "",
        "-5",
        "1998\n",
        "1234567890",
        "١",
    ]
    rows = [
        season(
            name,
            year,
            choice([None, 0.0, 10.0, 10.1, 15.0, 20.0, 20.1, 31.5]),
            college=choice([None, None, "", "None", "North"]),
            country=choice([None, "Atlantis"]),
            draft_year=choice(draft_years),
            gp=choice([None, 1, 82]),
            reb=choice([None, 3.3]),
        )
        for name in NAMES
        for year in rng.sample(years, rng.randint(3, len(years)))
    ]
    return rows + [
        season("rookie", 2022, None),
        season("not yet", 2024, 30.0),
        season("only late", 2015, 21.0),
        *(season("steady", year, 12.0) for year in range(2013, 2023)),
        *(season("from zero", year, pts) for year, pts in [(1999, 0.0), (2000, 25.0)]),
        *(season("from null", year, pts) for year, pts in [(2000, None), (2001, 22.0)]),
    ]


def _generate_actor_films(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        {
            "actor": actor,
            "film_year": choice(
                [None, 1966, 1969, 1970, 1971, 1973, 1974, 1975, 1976, 1976, 1977]
            ),
            "film": choice([None, "", 'The "Kiln", II']),
            "votes": choice([None, 5]),
            "rating": choice([None, 6.0, 7.0, 8.0, 7.9, 8.1, 9.0]),
            "filmid": filmid,
        }
        for actor in NAMES
        for filmid in rng.sample(NAMES, rng.randint(2, len(NAMES)))
    ]
    debuts = [
        {"actor": f"debut {year}", "film_year": year, "filmid": "f"}
        for year in (None, 1973, 1976, 1977)
    ]
    return rows + rng.choices(rows, k=25) + debuts


def _generate_actor_film_updates(rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        {
            "actor": choice([*NAMES[:6], "newcomer"]),
            "film_year": choice([None, 1969, 1972, 1976, 1977]),
            "votes": choice([None, 5]),
            "rating": choice([None, 6.0, 8.1]),
            "filmid": choice(NAMES[-4:]),
        }
        for _ in range(40)
    ]
    rows += [
        {"actor": "debut 1973", "film_year": None, "filmid": "f"},
        {"actor": "debut 1976", "film_year": 1976, "filmid": "f"},
        {"actor": "debut None", "film_year": 1964, "filmid": "f"},
    ]
    update_ids = rng.sample(range(100), len(rows))
    rows = [
        row | {"update_id": update_id, "received_at": datetime(2023, 1, choice([1, 2]))}
        for row, update_id in zip(rows, update_ids)
    ]
    return rows + rows[:5]


def _generate_games(rng: random.Random) -> list[dict]:
    days = [date(2020, 1, 31), date(2020, 2, 1), date(2020, 2, 29), date(2021, 12, 31)]
    return [
        make_game(game_id, rng.choice([None, *days, *days]), rng.choice([None, 1, 2]))
        | {"season": rng.choice([None, 2019, 2021, 2023])}
        for game_id in range(14)
    ]


def _generate_game_details(rng: random.Random) -> list[dict]:
    choice = rng.choice
    minutes_played = [
        None,
        "34:30",
        "12",
        "29.0:24",
        "0:00",
        "",
        "n/a",
        "5:",
        ":5",
        "1:2:3",
        "7\n",
        "1e1",
    ]
    rows = [
        make_box_score_line(
            rng.randint(1, 15),
            choice([None, 1, 1, 1, 2, 2]),
            choice([None, 10, 10, 11, 12]),
            player_name=choice([None, "steady", *NAMES[-3:]]),
            start_position=choice([None, None, "F", "g", "", "C "]),
            comment_text=choice([None, None, "", "DNP - rest", "dnp", " DND, NWT"]),
            min_played=choice(minutes_played),
            **{
                name: choice([None, 0, 3])
                for name in ("fgm", "fga", "reb", "pts", "plus_minus")
            },
        )
        for _ in range(150)
    ]
    corrected = [
        row | {choice(["pts", "plus_minus"]): choice([None, 1, 9])} for row in rows[:60]
    ]
    return rows + corrected + rng.choices(rows, k=30)


def _generate_devices(rng: random.Random) -> list[dict]:
    browsers = [None, "", "Fox", "fox", *NAMES[-2:]]
    device_browsers = [(IDS[0], None), (IDS[0], None), (IDS[1], "unknown")]
    device_browsers += [(device, rng.choice(browsers)) for device in IDS[2:7] * 2]
    return [
        {"device_id": device, "browser_type": browser}
        for device, browser in device_browsers
    ]


def _generate_web_events(rng: random.Random) -> list[dict]:
    choice = rng.choice
    days = [
        date(2022, 10, 30),
        date(2022, 12, 1),
        date(2022, 12, 30),
        date(2022, 12, 31),
    ]
    days += [january(day) for day in (1, 2, 3, 7, 8, 9, 17, 24, 25, 26, 30, 31)]
    days += [date(2023, 2, 1), date(2023, 2, 2)]
    rows = []
    for user in [None, *IDS]:
        for day in rng.choices(days, k=choice([1, 3, 12, 90])):
            event_time = (
                f"{day} {choice(['00:00:00', '12:00:00.000001', '23:59:59.999999'])}"
            )
            host = choice([None, "", "a.example", "a.example", "A.EXAMPLE"])
            url = choice([None, "/", "/", "/", "/" + "x" * 3000, *NAMES, "/a", "/b"])
            for _ in range(choice([1, 1, 2])):
                received = (
                    f"{day + timedelta(choice([0, 0, 0, 1, 6, -1]))} 23:59:59.999999"
                )
                rows.append(
                    make_hit(
                        user, event_time, host, url, choice([None, *IDS[:9]]), received
                    )
                )
    return rows + [
        *rng.choices(rows, k=20),
        make_hit(7, None, received="2023-01-05"),
        make_hit(1, "2022-10-30", host="gone.example", device=7),
        make_hit(2, "2023-01-08", host="new.example", device=7, received="2023-02-09"),
        make_hit(3, "2023-02-01", device=7),
        make_hit(4, "2023-01-31", url=None, device=0),
        make_hit(7, "2023-02-04", url=None),
        make_hit(None, "2023-02-06"),
        make_hit(None, "2023-03-12 02:30:00.25", host=None),
    ]
