"""Two days of sample catalog data, small enough to verify every result by hand."""

from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from reelmart.sources.landing import Delivery, Landing, run_time
from reelmart.sources.tables import DEFAULT_TIMES, Export
from tests.support import credit, make_input_df, title

DAY_1, DAY_2 = DEFAULT_TIMES

TITLES_1 = [
    title(
        "t1",
        age_certification=" PG ",
        runtime="44.5",
        genres="['drama', 'action']",
        imdb_score="7.5",
    ),
    title(
        "t2",
        type="SHOW",
        age_certification="   ",
        seasons="2.0",
        imdb_id="",
        tmdb_popularity="3.25",
    ),
    title("t3", genres="[]", production_countries="[\"us\", 'GB']"),
    title("t4", genres=None, imdb_id=" ", imdb_votes="1e3"),
    title("t5", type="show", genres="['comedy']"),
    title("t6", title=None, genres="['action']", imdb_score="4"),
    title("t7", genres="['action', 'comedy', 'drama']"),
    title(None),
]
CREDITS_1 = [
    credit("t1", " Ann Lee ", character="Hero"),
    credit("t1", "ann lee", character="Hero"),
    credit("t1", "Ann Lee", character="Villain"),
    credit("t1", "Bob", "DIRECTOR"),
    credit("t1", "Eve", "WRITER"),
    credit("t2", "Ann Lee"),
    credit("t2", "Cid", "actor"),
    credit("t3", "Cid"),
    credit("t4", "Cid"),
    credit("t7", "Ann Lee"),
    credit("t7", "Cid"),
    credit("t9", "Dee"),
    credit(None, "Fay"),
    credit("t2", None),
]

# t2 gains a genre, t3 and t4 are deleted, t8 is inserted, and t1 changes only in formatting.
TITLES_2 = [
    TITLES_1[0] | {"genres": "['DRAMA', 'Action']", "release_year": "2000.0"},
    TITLES_1[1] | {"genres": "['drama', 'comedy']"},
    *TITLES_1[4:],
    title("t8", type="SHOW", genres="['action']"),
]
CREDITS_2 = [*CREDITS_1, credit("t8", "Ann Lee"), credit("t8", "Gus")]

TITLES_CSV = "id,title,type,release_year,genres,imdb_score\nt1,Alpha,MOVIE,2001,\"['drama', 'war']\",7.5\n"
CREDITS_CSV = "id,name,role,character\nt1,Ann,ACTOR,Hero\n"


def export(
    spark: SparkSession, titles: list[dict], credits: list[dict] = (), run_at=DAY_2
) -> Export:
    return Export(
        make_input_df(spark, "titles_raw", titles),
        make_input_df(spark, "credits_raw", credits),
        run_at,
    )


def first_day(spark: SparkSession) -> Export:
    return export(spark, TITLES_1, CREDITS_1, DAY_1)


def make_day_2_export(spark: SparkSession) -> Export:
    return export(spark, TITLES_2, CREDITS_2, DAY_2)


def march_date(day: int) -> date:
    return date(2024, 3, day)


def deliver_file(
    landing: Landing,
    source: str,
    day: int,
    content: str | bytes,
    hours_late=-1.0,
    name="a.csv",
) -> Delivery:
    """Write a file and its arrival marker to the landing zone for the given day in March."""
    file_id = len(list(Path(str(landing.root)).rglob("*.arrived"))) + 1
    delivery = Delivery(
        source,
        march_date(day),
        file_id,
        run_time(march_date(day)) + timedelta(hours=hours_late),
    )
    folder = Path(str(landing.root / delivery.folder))
    folder.mkdir(parents=True)
    (folder / name).write_bytes(
        content.encode() if isinstance(content, str) else content
    )
    landing.announce(delivery)
    return delivery


def deliver_daily_files(
    landing: Landing, day: int, more_titles: str = "", more_credits: str = ""
) -> date:
    """Deliver valid titles and credits CSV files, with any extra lines appended, and return the run date."""
    deliver_file(landing, "titles", day, TITLES_CSV + more_titles)
    deliver_file(landing, "credits", day, CREDITS_CSV + more_credits)
    return march_date(day)
