"""Reference queries in plain DuckDB SQL for the reports with exact results."""

from reelmart.models.sql import (
    PERCENTAGES,
    TODAYS_MODELS,
    VIEWS,
    entries,
    null_if_out_of_range,
    number,
    parts,
    whole,
)
from reelmart.plans.sql import MERGED_FACTS

ACTOR_RANK_IN_GENRE = f"""
WITH {TODAYS_MODELS}
SELECT genre, actor_name, total_performances,
    rank() OVER (PARTITION BY genre ORDER BY total_performances DESC) AS genre_rank,
    total_performances / sum(total_performances) OVER (PARTITION BY genre) AS genre_share
FROM actors
"""

TOP_ACTORS_PER_GENRE = (
    f"SELECT * EXCLUDE genre_share FROM ({ACTOR_RANK_IN_GENRE}) WHERE genre_rank <= 10"
)

TOP_TITLES_PER_GENRE = f"""
WITH {VIEWS},
entrants AS (
    SELECT genre, type, id, title, imdb, {whole("imdb_votes", "BIGINT")} AS votes
    FROM listed WHERE type IN ('MOVIE', 'SHOW') AND imdb IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY genre, type, id ORDER BY imdb DESC, votes DESC NULLS LAST, title) = 1
)
SELECT genre, type,
    (row_number() OVER (PARTITION BY genre, type ORDER BY imdb DESC, votes DESC NULLS LAST, id))::INTEGER AS place,
    id, title, imdb AS imdb_score, votes AS imdb_votes
FROM entrants QUALIFY place <= 10
"""


def _popularity_ranks_sql(table: str) -> str:
    return f"""
    SELECT type, id, max({number("tmdb_popularity")}) AS popularity,
        rank() OVER (PARTITION BY type ORDER BY popularity DESC) AS place
    FROM {table}
    WHERE id IS NOT NULL AND title IS NOT NULL AND type IN ('MOVIE', 'SHOW') AND {number("tmdb_popularity")} IS NOT NULL
    GROUP BY type, id"""


POPULARITY_MOVERS = f"""
WITH o AS ({_popularity_ranks_sql("titles_prior")}), n AS ({_popularity_ranks_sql("titles_raw")})
SELECT type, id, o.popularity AS old_popularity, n.popularity AS new_popularity,
    o.place AS old_rank, n.place AS new_rank, o.place - n.place AS places_gained
FROM o FULL JOIN n USING (type, id)
"""

COUNTRY_GENRE_SHARE = f"""
WITH {VIEWS},
placed AS (SELECT id, type, genre, unnest({entries("production_countries")}) AS country FROM listed)
SELECT country, genre, count(DISTINCT id) FILTER (type = 'MOVIE') AS total_movies,
    count(DISTINCT id) FILTER (type = 'SHOW') AS total_shows, count(DISTINCT id) AS total_content, {PERCENTAGES}
FROM placed WHERE type IS NOT NULL GROUP BY country, genre
"""

GENRE_SCORE_SUMMARY = f"""
WITH {VIEWS},
voted AS (SELECT *, {number("imdb_votes")} AS votes FROM listed WHERE type IN ('MOVIE', 'SHOW'))
SELECT genre, type, count(*) AS titles, count(imdb) AS imdb_rated, count(tmdb) AS tmdb_rated,
    avg(imdb) AS imdb_mean, avg(tmdb) AS tmdb_mean,
    sum(imdb * votes) FILTER (votes > 0) / sum(votes) FILTER (votes > 0 AND imdb IS NOT NULL) AS vote_weighted_mean,
    avg(abs(imdb - tmdb)) AS mean_abs_gap
FROM voted GROUP BY ALL
"""

GENRE_TREND_BY_YEAR = f"""
WITH {VIEWS},
counts AS (SELECT genre, year, count(DISTINCT id) AS titles FROM listed WHERE year IS NOT NULL GROUP BY ALL)
SELECT genre, year AS release_year, titles,
    titles / (SELECT count(DISTINCT id) FROM named WHERE named.year = own.year) AS year_share,
    titles - coalesce((SELECT titles FROM counts WHERE genre = own.genre AND year = own.year - 1), 0) AS change_on_year,
    (sum(titles) OVER (PARTITION BY genre ORDER BY year))::BIGINT AS running_titles
FROM counts own
"""

CATALOG_ROLLUP = f"""
WITH {VIEWS},
measured AS (
    SELECT type, nullif(trim(age_certification, ' '), '') AS age_certification, year // 10 * 10 AS decade,
        round({number("runtime")}) AS minutes, imdb
    FROM named
)
SELECT (3 - grouping(type) - grouping(age_certification) - grouping(decade))::INTEGER AS depth,
    type, age_certification, decade, count(*) AS titles,
    avg(minutes) FILTER (minutes > 0) AS mean_runtime, avg(imdb) AS mean_imdb_score
FROM measured GROUP BY ROLLUP (type, age_certification, decade) HAVING count(*) > 0
"""

DIRECTOR_GENRE_RATINGS = f"""
WITH {VIEWS},
scored AS (
    SELECT id, genre, score, avg(score) OVER (PARTITION BY genre) AS genre_mean
    FROM (SELECT DISTINCT id, genre FROM listed) JOIN (SELECT id, max(imdb) AS score FROM named GROUP BY id) USING (id)
)
SELECT genre, name AS director_name, count(*) AS titles, count(score) AS rated_titles, avg(score) AS mean_score,
    avg(score) / nullif(max(genre_mean), 0) AS genre_ratio
FROM directing JOIN scored USING (id) GROUP BY ALL
"""

TITLE_LIST_BRIDGE = f"""
WITH {VIEWS},
lists AS (
    SELECT id, 'genres' AS list_name, {parts("genres")} AS parts FROM named
    UNION ALL SELECT id, 'production_countries', {parts("production_countries")} FROM named
)
SELECT id, list_name, entry, min(place)::INTEGER AS first_position, count(*) AS occurrences
FROM (SELECT id, list_name, unnest(parts) AS entry, generate_subscripts(parts, 1) AS place FROM lists)
GROUP BY ALL
"""

PERSON_DIMENSION = f"""
WITH {VIEWS},
main_genres AS (
    SELECT name, genre FROM people JOIN listed USING (id) GROUP BY name, genre
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(DISTINCT id) DESC, genre) = 1
)
SELECT name AS person_name, count(DISTINCT id) AS titles,
    count(DISTINCT id) FILTER (role = 'ACTOR') AS acted_titles,
    count(DISTINCT id) FILTER (role = 'DIRECTOR') AS directed_titles,
    min(year) AS first_year, max(year) AS last_year, max(imdb) AS best_imdb_score, max(genre) AS main_genre
FROM people LEFT JOIN named USING (id) LEFT JOIN main_genres USING (name) GROUP BY name
"""

TITLE_CAST_EXPORT = f"""
WITH {VIEWS}
SELECT id, title,
    coalesce(string_agg(DISTINCT name, '|' ORDER BY name) FILTER (role = 'DIRECTOR'), '') AS directors,
    coalesce(string_agg(DISTINCT name, '|' ORDER BY name) FILTER (role = 'ACTOR'), '') AS actors,
    count(DISTINCT name) FILTER (role = 'DIRECTOR') AS director_count,
    count(DISTINCT name) FILTER (role = 'ACTOR') AS actor_count,
    count(DISTINCT (name, character)) FILTER (role = 'ACTOR') AS performances
FROM (SELECT id, min(title) AS title FROM named GROUP BY id) LEFT JOIN people USING (id) GROUP BY id, title
"""

ACTOR_APPEARANCES_BY_PERSON = f"""
WITH {VIEWS},
credited AS (FROM people WHERE role = 'ACTOR'),
only_numbers AS (
    SELECT name, min(person_id) AS only_number FROM credited GROUP BY name HAVING count(DISTINCT person_id) = 1
),
usual_names AS (
    SELECT person_id AS number, name AS usual_name FROM credited GROUP BY person_id, name
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY count(*) DESC, name) = 1
),
resolved AS (
    SELECT DISTINCT id, character, number AS person_id, coalesce(usual_name, name) AS actor_name
    FROM credited LEFT JOIN only_numbers USING (name) LEFT JOIN usual_names ON number = coalesce(person_id, only_number)
)
SELECT genre, person_id, actor_name, count(*) AS total_performances
FROM (SELECT id, unnest({parts("genres")}) AS genre FROM named) JOIN resolved USING (id)
GROUP BY ALL
"""

_LAST_RUN = "run_at = (SELECT max(run_at) FROM runs)"

WAREHOUSE_GENRE_REPORT = f"""
WITH {MERGED_FACTS},
casts AS (
    SELECT genre, count(*) AS actors, sum(total_performances)::BIGINT AS performances,
        array_to_string(list(actor_name ORDER BY total_performances DESC, actor_name)[:10], '|') AS top_actors
    FROM stored_actors WHERE {_LAST_RUN} GROUP BY genre
),
rated AS (
    SELECT genre, count(score) AS rated_titles, avg(score) AS mean_imdb_score,
        first(id ORDER BY tmdb_popularity DESC, id) FILTER (tmdb_popularity IS NOT NULL) AS most_popular_id
    FROM (
        SELECT *, {null_if_out_of_range("imdb_score", 0, 10)} AS score, unnest(list_distinct({parts("genres")})) AS genre
        FROM stored_popularity WHERE {_LAST_RUN}
    ) GROUP BY genre
)
SELECT genre, total_content, movie_pct, show_pct, coalesce(actors, 0) AS actors,
    coalesce(performances, 0) AS performances, top_actors, coalesce(rated_titles, 0) AS rated_titles,
    mean_imdb_score, most_popular_id
FROM (FROM stored_shares WHERE {_LAST_RUN}) FULL JOIN casts USING (genre) LEFT JOIN rated USING (genre)
"""
