"""Small input tables consisting mostly of edge cases. All data is synthetic, including the malformed CSV."""

from collections.abc import Callable
from datetime import date, timedelta
from random import Random

from reelmart.sources.landing import run_time
from tests.support import hours, add_row_ids

IDS = [
    None,
    "",
    " t1",
    "T1",
    "ANN",
    *["hot"] * 8,
    *[f"t{number}" for number in range(50)],
]
NAMES = [None, "", "  ", "Ann", " ann ", "Anne", "An", "Ann\t"]
NAMES += ["Weiß", "WEISS", "é", "e\u0301", "B|C", "C", "ｚ", "𝒜", "t1"]
LISTS = [
    None,
    "",
    "[]",
    "['drama']",
    "['Drama', 'drama']",
    '["war", "drama"]',
    "['war', '', 'comedy',]",
    "[ 'sci fi' ,'\twar' ]",
    "['a|b']",
    "['a', \"children's\"]",
    " , ,",
]
VALID_NUMBERS = [None, "", " ", "0", "-0", "7", " 7.5 ", "10", "10.01", "-2.5", "44.5"]
VALID_NUMBERS += ["1.2e3", "6e-04", ".5", "5.", "+8"]
INVALID_NUMBERS = [
    "TBA",
    "1,204",
    "NaN",
    "Infinity",
    "7\n",
    "\t7",
    "1d",
    "0x10",
    "٣",
    "3e9",
    "1e19",
    "1e999",
]
YEARS = [None, "", "1899", "1899.5", "1999", "2000", "2000.0", "2001", "2030.4", "2031"]

HEADER = "id,title,type,release_year,genres,imdb_score"
VALID_TITLES = [
    "a,Alpha,MOVIE,2001,\"['drama', 'war']\",7.5",
    'b,"Two\n\nlines, ""quoted""",SHOW,1999.0,[],NA',
]
VALID_CREDITS = [
    "a,Ann,ACTOR,Hero",
    "a, ann ,ACTOR,Hero",
    "b,Bob 5'10\",ACTOR",
    "b,C:\\,DIRECTOR,",
    "  ",
    "",
]


def _random_title(rng: Random, numbers: list) -> dict:
    choices = {
        "id": IDS,
        "title": [None, "", "Alpha", " alpha ", "Beta", "Gamma", "Ω", "ｚ", "𝒜"],
        "type": [None, "show", " MOVIE", *["MOVIE", "SHOW"] * 4],
        "description": [None, " ", "...", 'a "quote"\nand a \\', "war war peace"],
        "release_year": YEARS
        + [number for number in numbers if number in INVALID_NUMBERS[:3]],
        "age_certification": [None, "", "  ", " PG ", "PG", "PG\t", "R"],
        "genres": LISTS,
        "production_countries": LISTS,
        "imdb_id": [*[None] * 9, "", " ", "x1", " x1", "X1", "x2"],
    }
    for column in (
        "runtime",
        "seasons",
        "imdb_score",
        "imdb_votes",
        "tmdb_popularity",
        "tmdb_score",
    ):
        choices[column] = numbers
    return {column: rng.choice(values) for column, values in choices.items()}


def _random_credit(rng: Random) -> dict:
    return {
        "id": rng.choice([*IDS, "unknown"]),
        "name": rng.choice(NAMES + [f"Extra {number}" for number in range(40)]),
        "role": rng.choice(
            [None, "actor", "ACTOR ", "WRITER", "DIRECTOR", "DIRECTOR", *["ACTOR"] * 7]
        ),
        "character": rng.choice([None, "", "Hero", "hero"]),
        "person_id": rng.choice([None, -1, 1, 2, 3, 4]),
    }


def _random_feed_timestamps(rng: Random) -> dict:
    """Return random load and export timestamps that cover boundary cases.

    Load times fall at midnight and on both sides of every threshold.
    Export times include ties and can precede or follow the load time.
    """
    load_hour = rng.choice([0, 6, 6.5, 24, 49, 74.5, 123.5, 173, 174])
    lag_hours = rng.choice([None, -1, 0, 6, 6.5, 49])
    return {
        "loaded_at": hours(load_hour),
        "exported_at": None if lag_hours is None else hours(load_hour - lag_hours),
    }


def _make_deliveries() -> tuple[list[dict], list[dict]]:
    """Build a week of CSV file metadata and records, with a different data quality issue on most days."""
    credits_delivery = ("credits", "id,name,role,character", VALID_CREDITS, 0)
    daily_deliveries = [
        [
            ("titles", HEADER, ['a,"never closed,MOVIE', *VALID_TITLES], 0),
            ("credits", "id,name", ["a,b,"], 0),
        ],
        [
            (
                "titles",
                "\ufeff" + HEADER.upper() + ',"odd,""name",ID',
                VALID_TITLES,
                -7,
            ),
            credits_delivery,
        ],
        [
            ("titles", HEADER, VALID_TITLES, 0.001),
            ("titles", HEADER, [HEADER, 'a,"cut'], 3),
            ("Titles", HEADER, ["x"], 0),
        ],
        [
            ("titles", HEADER, [*VALID_TITLES, "c,,MOVIE,2001,,TBA"], 0),
            ("credits", "role,name,id", [], 0),
        ],
        [
            ("titles", HEADER, VALID_TITLES, 0),
            ("titles", HEADER, [*VALID_TITLES, "a,,MOVIE,2001"], 0),
            credits_delivery,
        ],
        [("posters", "id", ["a"], 0)],
        [("titles", HEADER, ["a,Alpha,MOVIE,2001,['comedy'],11"], 0), credits_delivery],
    ]
    files, records = [], [{"file_id": -1, "record_text": "belongs,to,no,file"}]
    for day, deliveries in enumerate(daily_deliveries):
        run_date = date(2023, 12, 1) + timedelta(days=day)
        for source, header, lines, hours_late in deliveries:
            file_id = len(files) + 1
            arrived_at = run_time(run_date) + timedelta(hours=hours_late)
            files.append(
                dict(
                    file_id=file_id,
                    source_name=source,
                    run_date=run_date,
                    arrived_at=arrived_at,
                    header_line=header,
                )
            )
            records += [{"file_id": file_id, "record_text": line} for line in lines]
    return (
        files,
        [{"record_id": index} | record for index, record in enumerate(records)][::-1],
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all input tables. Current snapshots keep most prior-day rows, with some updates, deletes and inserts."""
    rng = Random(seed)
    titles = [_random_title(rng, VALID_NUMBERS) for _ in range(60)]
    credits = [_random_credit(rng) for _ in range(400)]

    def perturb_title(row: dict) -> dict:
        return row | dict(
            rng.sample(
                list(_random_title(rng, VALID_NUMBERS).items()),
                rng.choice([0, 0, 1, 3]),
            )
        )

    def add_loaded_at(rows: list[dict], base_hour: int) -> list[dict]:
        return [
            row | {"loaded_at": hours(base_hour + rng.choice([-1, 0, 0.5]))}
            for row in rows
        ]

    def make_feed(make_row: Callable[[], dict]) -> list[dict]:
        return add_row_ids(
            make_row() | _random_feed_timestamps(rng) for _ in range(200)
        )

    files, records = _make_deliveries()
    return {
        "titles_prior": add_loaded_at(titles[:52] + titles[:3], -19),
        "titles_raw": add_loaded_at(
            [perturb_title(row) for row in titles[8:]] + titles[9:12], 5
        ),
        "credits_prior": add_loaded_at(credits[:370], -19),
        "credits_raw": add_loaded_at(credits[30:] + credits[40:60], 5),
        "title_feed": make_feed(
            lambda: _random_title(rng, VALID_NUMBERS * 4 + INVALID_NUMBERS)
        ),
        "credit_feed": make_feed(
            lambda: rng.choice([*credits[:60], _random_credit(rng)])
        ),
        "csv_files": files,
        "csv_records": records,
    }
