"""Test reports and audits against hand-computed results, covering ties, nulls and boundary values."""

from itertools import count

import pytest

from reelmart.jobs import JOBS
from reelmart.sources.landing import run_time
from tests.support import (
    assert_same_rows,
    credit,
    hours,
    add_row_ids,
    collect_sorted_rows,
    title,
    write_inputs,
)
from tests.two_days import march_date


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return its result."""
    folders = (tmp_path / str(i) for i in count())
    return lambda name, **tables: JOBS[name](
        spark, write_inputs(next(folders), **tables)
    )


def make_archive_tables(*files: tuple) -> dict[str, list[dict]]:
    """Build the archive tables from (source, run day, arrival day, header, records) tuples. Files arrive at 06:00."""
    file_rows = [
        dict(
            file_id=file_id,
            source_name=source,
            run_date=march_date(run_day),
            arrived_at=run_time(march_date(arrival_day)),
            header_line=header,
        )
        for file_id, (source, run_day, arrival_day, header, _) in enumerate(files)
    ]
    record_texts = [
        (file_id, text) for file_id, file in enumerate(files) for text in file[-1]
    ]
    record_rows = [
        dict(record_id=record_id, file_id=file_id, record_text=text)
        for record_id, (file_id, text) in enumerate(record_texts)
    ]
    return {"csv_files": file_rows, "csv_records": record_rows}


def test_delivery_audit(run):
    # The malformed records are synthetic test data.
    records = [
        "",
        "  ",
        'a,"open',
        "a,b",
        '"a,b,c,d"',
        "a,b,c,d,",
        'a,"b\n""x"",",c,d',
        'a,6"2,c,',
        'a,6"2,c,',
    ]
    archive_tables = make_archive_tables(
        ("credits", 1, 1, '\ufeffID,"Name",z,extra', records),
        ("credits", 1, 2, "character,role,name,id,x,X", []),
        ("posters", 1, 1, "id", ["a"]),
    )
    assert collect_sorted_rows(run("delivery_audit", **archive_tables)) == [
        (0, False, "character,role", "extra,z", 9, 2, 1, 2, 1, 3),
        (1, True, "", "x", 0, 0, 0, 0, 0, 0),
    ]


def test_delivery_volume_check(run):
    record_counts = [
        ("titles", 1, 8),
        ("titles", 2, 4),
        ("titles", 8, 3),
        ("titles", 9, 3),
        ("credits", 9, 0),
    ]
    archive_tables = make_archive_tables(
        *[
            (source, day, day, "id", ["a"] * size + [" "])
            for source, day, size in record_counts
        ]
    )
    result_df = run("delivery_volume_check", **archive_tables)
    assert collect_sorted_rows(
        result_df, "file_id", "records", "recent_peak", "peak_share", "cut_short"
    ) == [
        (0, 8, None, None, False),
        (1, 4, 8, 0.5, False),
        (2, 3, 8, 0.375, True),
        (3, 3, 4, 0.75, False),
        (4, 0, None, None, False),
    ]


def test_number_cast_audit(run):
    feed = [
        title("a", runtime="95 min", loaded_at=hours(2)),
        title("a", runtime="95 min", imdb_score="NaN", loaded_at=hours(1)),
        title(None, runtime="95 min", tmdb_score="1e999", loaded_at=hours(3)),
        title(
            "b",
            runtime="2147483647.4",
            seasons="2147483647.5",
            imdb_votes="3e9",
            imdb_score=" ",
            tmdb_score=" 7. ",
        ),
    ]
    assert collect_sorted_rows(
        run("number_cast_audit", title_feed=add_row_ids(feed))
    ) == [
        ("imdb_score", "NaN", "not_a_number", 1, 1, hours(1)),
        ("runtime", "95 min", "not_a_number", 3, 1, hours(1)),
        ("seasons", "2147483647.5", "overflow", 1, 1, hours(0)),
        ("tmdb_score", "1e999", "overflow", 1, 0, hours(3)),
    ]


def test_raw_column_profile(run):
    names = ["b", "b", "B", "B", "", "  ", "𝒜𝒜𝒜", None, None, None]
    profile = collect_sorted_rows(
        run("raw_column_profile", credits_raw=[credit("a", name) for name in names])
    )
    assert len(profile) == 38
    assert ("credits_raw", "name", 10, 3, 2, 5, 3, "B", 2) in profile
    assert ("credits_raw", "character", 10, 10, 0, 0, None, None, 0) in profile
    assert ("titles_prior", "id", 0, 0, 0, 0, None, None, 0) in profile


def test_name_collisions(run):
    appearances = [
        ("a", "Ann", 9),
        ("b", " ann", 9),
        ("b", "ANN", 3),
        ("c", "Ann", 3),
        *[("d", "Ann", 1)] * 3,
    ]
    appearances += [
        ("e", "Ann", None),
        (None, "Ann", 7),
        ("a", "Bob", 4),
        ("b", "Bob", 4),
        ("a", " ", 5),
        ("a", " ", 6),
    ]
    credits = [
        credit(key, name, person_id=person_id) for key, name, person_id in appearances
    ]
    credits.append(credit("a", "Bob", "DIRECTOR", person_id=8))
    assert collect_sorted_rows(run("name_collisions", credits_raw=credits)) == [
        ("ANN", 3, 4, 3, 2)
    ]


def test_data_test_changes(run):
    prior_credits = [credit(None, None, None), credit("a", "Ann")]
    current_credits = [
        credit(None, None),
        credit(None, None, "WRITER"),
        credit(None, "Ann"),
        credit("a", "Ann"),
    ]
    changes_df = run(
        "data_test_changes", credits_prior=prior_credits, credits_raw=current_credits
    )
    assert changes_df.count() == 40
    assert collect_sorted_rows(changes_df.where("trend <> 'passing'")) == [
        ("credits_raw", "id", "not_null", 1, 3, 2, 4, "worse"),
        ("credits_raw", "name", "not_null", 1, 2, 2, 4, "no_worse"),
        ("credits_raw", "role", "accepted_values", 0, 1, 2, 4, "broken"),
        ("credits_raw", "role", "not_null", 1, 0, 2, 4, "fixed"),
    ]


def test_popularity_movers(run):
    def make_titles(*popularity_pairs):
        return [
            title(key, tmdb_popularity=popularity)
            for key, popularity in popularity_pairs
        ]

    prior_titles = make_titles(("a", "9"), ("b", "9.0"), ("c", "1"), ("d", "NaN"))
    current_titles = make_titles(("a", "2"), ("c", "1"), ("c", "1e1"), ("d", "2"))
    current_titles += [
        title("a", type="SHOW", tmdb_popularity="0"),
        title("e", type="show", tmdb_popularity="99"),
    ]
    assert collect_sorted_rows(
        run("popularity_movers", titles_prior=prior_titles, titles_raw=current_titles)
    ) == [
        ("MOVIE", "a", 9.0, 2.0, 1, 2, -1),
        ("MOVIE", "b", 9.0, None, 1, None, None),
        ("MOVIE", "c", 1.0, 10.0, 3, 1, 2),
        ("MOVIE", "d", None, 2.0, None, 2, None),
        ("SHOW", "a", None, 0.0, None, 1, None),
    ]


def test_actor_appearances_by_person(run):
    appearances = [
        ("a", "Ann", 1),
        ("b", "Ann", 1),
        ("b", "Anm", 1),
        ("c", "Anm", None),
        ("a", "Bob", 2),
        ("a", "Bob", 3),
    ]
    credits = [
        credit(key, name, person_id=person_id)
        for key, name, person_id in [*appearances, ("b", "Bob", None)]
    ]
    counts_df = run(
        "actor_appearances_by_person",
        titles_raw=list(map(title, "abc")),
        credits_raw=credits,
    )
    assert collect_sorted_rows(counts_df.drop("genre")) == [
        (None, "BOB", 1),
        (1, "ANN", 3),
        (2, "BOB", 1),
        (3, "BOB", 1),
    ]


def test_title_list_bridge(run):
    titles = [
        title("a", genres="['war', '', \"Drama\", 'WAR',]", production_countries="[]"),
        title("a", genres="['\twar', 'drama']"),
        title("b", title=None),
    ]
    assert collect_sorted_rows(run("title_list_bridge", titles_raw=titles)) == [
        ("a", "genres", "", 2, 2),
        ("a", "genres", "\tWAR", 1, 1),
        ("a", "genres", "DRAMA", 2, 2),
        ("a", "genres", "WAR", 1, 2),
        ("a", "production_countries", "", 1, 1),
    ]


def test_country_genre_share(run):
    titles = [
        title(f"s{i}", type="SHOW", production_countries="['us']") for i in range(14)
    ]
    titles += [
        title("m", genres="drama,DRAMA,", production_countries="['US', 'GB', 'us']")
    ] * 2
    titles += [
        title("x", type="show", production_countries="US"),
        title("n", type=None, production_countries="US"),
    ]
    assert collect_sorted_rows(run("country_genre_share", titles_raw=titles)) == [
        ("GB", "DRAMA", 1, 0, 1, 100.0, 0.0),
        ("US", "DRAMA", 1, 14, 16, 6.3, 87.5),
    ]


def test_genre_score_summary(run):
    ratings = [
        ("10", "3", "9"),
        ("2", "1", "6"),
        ("0", "-5", None),
        ("10.1", "99", "3"),
        ("TBA", None, "-1"),
    ]
    titles = [
        title("a", imdb_score=imdb, imdb_votes=votes, tmdb_score=tmdb)
        for imdb, votes, tmdb in ratings
    ]
    assert collect_sorted_rows(
        run(
            "genre_score_summary",
            titles_raw=[*titles, title("b", type="SHOW"), title("c", type="x")],
        )
    ) == [
        ("DRAMA", "MOVIE", 5, 3, 3, 4.0, 6.0, 8.0, 2.5),
        ("DRAMA", "SHOW", 1, 0, 0, None, None, None, None),
    ]


def test_top_titles_per_genre(run):
    ratings = [
        ("z", "10", None),
        ("y", "10", "-1"),
        ("x", "10", "2.5"),
        ("w", "10", "3"),
        ("w", "1", "9"),
    ]
    ratings += [("over", "10.01", "9"), *[(f"f{i}", "5", "1") for i in range(7)]]
    titles = [
        title(key, imdb_score=score, imdb_votes=votes) for key, score, votes in ratings
    ]
    top_titles_df = run(
        "top_titles_per_genre",
        titles_raw=[*titles, title("w", title="A", imdb_score="10", imdb_votes="3")],
    )
    assert collect_sorted_rows(
        top_titles_df, "place", "id", "title", "imdb_score", "imdb_votes"
    ) == [
        (1, "w", "A", 10.0, 3),
        (2, "x", "Title x", 10.0, 3),
        (3, "y", "Title y", 10.0, -1),
        (4, "z", "Title z", 10.0, None),
        *[(5 + i, f"f{i}", f"Title f{i}", 5.0, 1) for i in range(6)],
    ]


def test_genre_trend_by_year(run):
    years = [
        ("a", "1899.5"),
        ("a", "1900"),
        ("b", "1900"),
        ("c", "1901"),
        ("d", "2030.4"),
        ("e", "2031"),
        ("f", None),
    ]
    titles = [title(key, release_year=year) for key, year in years] + [
        title("g", release_year="1901", genres="[]")
    ]
    assert collect_sorted_rows(run("genre_trend_by_year", titles_raw=titles)) == [
        ("DRAMA", 1900, 2, 1.0, 2, 2),
        ("DRAMA", 1901, 1, 0.5, -1, 3),
        ("DRAMA", 2030, 1, 1.0, 1, 4),
    ]


def test_catalog_rollup(run):
    titles = [
        title(
            "a",
            age_certification=" PG ",
            release_year="1999.5",
            runtime="44.5",
            imdb_score="6",
        ),
        title(
            "a",
            age_certification="PG",
            release_year="2009",
            runtime="0",
            imdb_score="8",
        ),
        title(
            "b",
            age_certification=" ",
            release_year="1899",
            runtime="15",
            imdb_score="11",
        ),
    ]
    assert collect_sorted_rows(run("catalog_rollup", titles_raw=titles)) == [
        (0, None, None, None, 3, 30.0, 7.0),
        (1, "MOVIE", None, None, 3, 30.0, 7.0),
        (2, "MOVIE", None, None, 1, 15.0, None),
        (2, "MOVIE", "PG", None, 2, 45.0, 7.0),
        (3, "MOVIE", None, None, 1, 15.0, None),
        (3, "MOVIE", "PG", 2000, 2, 45.0, 7.0),
    ]


def test_person_dimension(run):
    titles = [title("a", genres="war", release_year="1990", imdb_score="4")] * 2
    titles += [
        title("b", imdb_score="11"),
        title("c", genres="news", release_year="2031"),
        title("d", title=None),
    ]
    credits = [credit(key, "Ann") for key in "aabcd"] + [
        credit("a", " ann", "DIRECTOR"),
        credit("x", "Bob"),
    ]
    assert collect_sorted_rows(
        run(
            "person_dimension",
            titles_raw=titles,
            credits_raw=[*credits, credit("a", "Cid", "actor")],
        )
    ) == [
        ("ANN", 4, 4, 1, 1990, 2000, 4.0, "DRAMA"),
        ("BOB", 1, 1, 0, None, None, None, None),
    ]


def test_director_genre_ratings(run):
    titles = [
        title("a", imdb_score="2"),
        title("a", genres=None, imdb_score="9"),
        title("b"),
    ]
    titles += [
        title("undirected", imdb_score="3"),
        title("c", genres="war", imdb_score="0"),
    ]
    credits = [
        credit(key, name, "DIRECTOR")
        for key, name in zip("aabbc", ["Ann", "ann", "Ann", "Bob", "Bob"])
    ]
    assert collect_sorted_rows(
        run(
            "director_genre_ratings",
            titles_raw=titles,
            credits_raw=[*credits, credit("a", "Bob")],
        )
    ) == [
        ("DRAMA", "ANN", 2, 1, 9.0, 1.5),
        ("DRAMA", "BOB", 1, 0, None, None),
        ("WAR", "BOB", 1, 1, 0.0, None),
    ]


def test_duplicate_title_clusters(run):
    titles = [
        title("c", imdb_id=" x1 "),
        title("b", imdb_id="x1", title="Same"),
        title("a", title=" same", release_year="2000.0"),
        title("d", imdb_id="X1", title="Same", type="SHOW"),
        *[title(key, imdb_id=" ", title=" ") for key in "ef"],
        *[title(key, title="Undated", release_year="TBA") for key in "gh"],
    ]
    expected = [(key, "a", 3) for key in "abc"] + [(key, key, 1) for key in "defgh"]
    assert (
        collect_sorted_rows(run("duplicate_title_clusters", titles_raw=titles))
        == expected
    )


def test_genre_association_rules(run):
    baskets = [
        "a,b,c",
        "C,b,a",
        "a",
        "a",
        "b",
        "b",
        "b",
        "x,y",
        *["filler"] * 392,
        "[]",
    ]
    titles = [
        title(str(key), genres=genre)
        for key, basket in enumerate(baskets)
        for genre in basket.split(",")
    ]
    expected = [
        ("A", "B", 2, 0.5, 40.0),
        ("A", "C", 2, 0.5, 100.0),
        ("A,B", "C", 2, 1.0, 200.0),
        ("A,C", "B", 2, 1.0, 80.0),
        ("B,C", "A", 2, 1.0, 100.0),
        ("C", "A", 2, 1.0, 100.0),
        ("C", "B", 2, 1.0, 80.0),
    ]
    assert_same_rows(
        collect_sorted_rows(run("genre_association_rules", titles_raw=titles)), expected
    )
