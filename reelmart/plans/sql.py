"""DuckDB reference queries for the output of the load, build and daily run jobs."""

from reelmart.models.sql import (
    BOTH_DAYS_MODELS,
    MODELS,
    TODAY,
    TODAYS_MODELS,
    YESTERDAY,
    number,
    parts,
    whole,
)
from reelmart.quality.sql import TEST_RESULTS
from reelmart.schemas import CREDIT_COLUMNS, TITLE_COLUMNS
from reelmart.sources.sql import PARSED_FILES

SHOW_DETAILS_STAGE = (
    f"WITH {TODAYS_MODELS} SELECT * EXCLUDE run_at, run_at AS loaded_at FROM details"
)

CREDITS_STAGE = f"WITH {TODAYS_MODELS} SELECT * EXCLUDE run_at FROM staged_credits"

SCORES_VOTES_STAGE = f"WITH {TODAYS_MODELS} SELECT * EXCLUDE run_at FROM scores"

POPULARITY_FACT = f"WITH {TODAYS_MODELS} SELECT * EXCLUDE run_at, run_at AS updated_at FROM popularity"

ACTORS_DOMINATING_FACT = (
    f"WITH {TODAYS_MODELS} SELECT * EXCLUDE run_at, run_at AS updated_at FROM actors"
)

CONTENT_TYPE_SHARE_FACT = (
    f"WITH {TODAYS_MODELS} SELECT * EXCLUDE run_at, run_at AS updated_at FROM shares"
)

STAGE_LAYER_BUILD = f"WITH {BOTH_DAYS_MODELS}" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, before AS rows_before, read AS rows_read, filtered AS rows_filtered,
    read - filtered - written AS rows_collapsed, written AS rows_written
FROM (
    SELECT (SELECT count(*) FROM {stage_cte} WHERE run_at = {YESTERDAY}) AS before, count(*) AS read,
        count(*) FILTER ({drop_condition}) AS filtered, (SELECT count(*) FROM {stage_cte} WHERE run_at = {TODAY}) AS written
    FROM {raw_table}
)"""
    for table, stage_cte, raw_table, drop_condition in [
        ("show_details_stage", "details", "titles_raw", "id IS NULL OR title IS NULL"),
        ("scores_votes_stage", "scores", "titles_raw", "id IS NULL"),
        (
            "credits_stage",
            "staged_credits",
            "credits_raw",
            "id IS NULL OR name IS NULL OR role IS NULL OR role NOT IN ('ACTOR', 'DIRECTOR')",
        ),
    ]
)

_UNMERGED_TEST_RESULTS = f"""
stored_popularity AS (FROM popularity),
stored_actors AS (FROM actors),
stored_shares AS (FROM shares),
{TEST_RESULTS}"""

_TODAYS_TEST_RESULTS = (
    f"{TODAYS_MODELS}, runs AS (SELECT {TODAY} AS run_at), {_UNMERGED_TEST_RESULTS}"
)

DATA_TEST_SUITE = f"WITH {_TODAYS_TEST_RESULTS} SELECT * EXCLUDE run_at FROM results"

FAILURE_AUDIT = f"WITH {_TODAYS_TEST_RESULTS} SELECT * EXCLUDE run_at FROM failing"

DATA_TEST_CHANGES = f"""
WITH {BOTH_DAYS_MODELS}, runs AS (SELECT unnest([{YESTERDAY}, {TODAY}]) AS run_at), {_UNMERGED_TEST_RESULTS}
SELECT table_name, column_name, test_name,
    arg_min(failures, run_at) AS old_failures, arg_max(failures, run_at) AS new_failures,
    arg_min(row_count, run_at) AS old_rows, arg_max(row_count, run_at) AS new_rows,
    CASE WHEN old_failures + new_failures = 0 THEN 'passing'
        WHEN old_failures = 0 THEN 'broken'
        WHEN new_failures = 0 THEN 'fixed'
        WHEN new_failures / new_rows > old_failures / old_rows THEN 'worse'
        ELSE 'no_worse' END AS trend
FROM results JOIN sizes USING (run_at, table_name)
GROUP BY table_name, column_name, test_name
"""

RUN_REPORT = f"""
WITH {_TODAYS_TEST_RESULTS},
labelled AS (SELECT *, column_name || ':' || test_name AS label FROM results),
per_table AS (
    SELECT run_at, table_name, count(*) AS tests_run,
        coalesce(string_agg(label, ',' ORDER BY label) FILTER (status = 'fail'), '') AS failed_tests,
        coalesce(string_agg(label, ',' ORDER BY label) FILTER (status = 'warn'), '') AS warned_tests
    FROM labelled GROUP BY ALL
)
SELECT 'dev' AS env, run_at, string_split(table_name, '_')[-1] AS layer, table_name, row_count, tests_run,
    failed_tests, warned_tests,
    CASE WHEN failed_tests <> '' THEN 'fail' WHEN warned_tests <> '' THEN 'warn' ELSE 'pass' END AS status,
    CASE WHEN bool_or(failed_tests <> '') OVER () THEN 'failure' ELSE 'success' END AS run_status
FROM per_table JOIN sizes USING (run_at, table_name)
"""

LOAD_TITLES_CSV = f"WITH {PARSED_FILES} SELECT * FROM title_rows"

LOAD_CREDITS_CSV = f"WITH {PARSED_FILES} SELECT * FROM credit_rows"

_LOADS = f"""{PARSED_FILES},
runs AS (SELECT DISTINCT run_date, to_timestamp(epoch(run_date + INTERVAL 6 HOUR)) AS run_at FROM csv_files),
taken AS (
    SELECT run_at, source_name, file_id FROM files JOIN runs USING (run_date) WHERE arrived_at <= run_at
    QUALIFY row_number() OVER (PARTITION BY run_at, source_name ORDER BY arrived_at DESC, file_id DESC) = 1
),
loads AS (
    SELECT run_date, run_at,
        CASE WHEN count(taken.file_id) < 2 THEN 'wait_failed'
            WHEN count(rejected.file_id) > 0 THEN 'load_failed' ELSE 'loaded' END AS load_outcome
    FROM runs LEFT JOIN taken USING (run_at) LEFT JOIN rejected USING (file_id) GROUP BY run_date, run_at
)"""

RAW_LOAD = f"""
WITH {_LOADS},
logged AS (
    SELECT run_date, source_name, file_id, load_outcome AS outcome,
        CASE WHEN load_outcome = 'loaded' THEN coalesce(n, 0) ELSE 0 END AS rows_loaded
    FROM (SELECT *, unnest(['titles', 'credits']) AS source_name FROM loads)
    LEFT JOIN taken USING (run_at, source_name)
    LEFT JOIN (SELECT file_id, count(*) AS n FROM accepted GROUP BY file_id) USING (file_id)
)
SELECT *, coalesce(arg_max(rows_loaded, run_date) FILTER (outcome = 'loaded') OVER so_far, 0) AS table_rows,
    max(run_date) FILTER (outcome = 'loaded') OVER so_far AS table_run_date
FROM logged WINDOW so_far AS (PARTITION BY source_name ORDER BY run_date)
"""


def _any_cast_failure_sql(cast_exprs: dict[str, str]) -> str:
    return " OR ".join(
        f"(trim({column}, ' ') <> '' AND {expr} IS NULL)"
        for column, expr in cast_exprs.items()
    )


def _stored_fact_sql(fact: str, key: str, merged_runs: str) -> str:
    """Build a CTE of a fact table's state after each run: the most recently merged row per key."""
    return f"""
stored_{fact} AS (
    SELECT runs.run_at, merged.* EXCLUDE run_at
    FROM runs JOIN (FROM {fact} WHERE run_at IN ({merged_runs})) merged ON merged.run_at <= runs.run_at
    QUALIFY row_number() OVER (PARTITION BY runs.run_at, {key} ORDER BY merged.run_at DESC) = 1
)"""


_DETAILS_CAST_FAILURE = _any_cast_failure_sql(
    {column: whole(column) for column in ("release_year", "runtime", "seasons")}
)
_SCORES_CAST_FAILURE = _any_cast_failure_sql(
    {"imdb_votes": whole("imdb_votes", "BIGINT")}
    | {
        column: number(column)
        for column in ("imdb_score", "tmdb_popularity", "tmdb_score")
    }
)

LOADED_MODELS = f"""{_LOADS},
loaded AS (SELECT run_at, file_id FROM taken JOIN loads USING (run_at) WHERE load_outcome = 'loaded'),
titles AS (FROM loaded JOIN title_rows USING (file_id)),
credits AS (FROM loaded JOIN credit_rows USING (file_id)),
{MODELS},
bad_details AS (SELECT run_at FROM titles WHERE id IS NOT NULL AND title IS NOT NULL AND ({_DETAILS_CAST_FAILURE})),
bad_scores AS (SELECT run_at FROM titles WHERE id IS NOT NULL AND ({_SCORES_CAST_FAILURE}))"""

_DAILY_STEPS = f"""{LOADED_MODELS},
steps AS (
    SELECT run_date, run_at,
        CASE WHEN load_outcome = 'wait_failed' THEN 'wait'
            WHEN load_outcome = 'load_failed' THEN 'load'
            WHEN run_at IN (FROM bad_details UNION FROM bad_scores) THEN 'stage'
            WHEN run_at IN (SELECT run_at FROM popularity GROUP BY run_at, id HAVING count(*) > 1) THEN 'facts'
        END AS failed_step
    FROM loads
),
merged_runs AS (SELECT run_at FROM steps WHERE failed_step IS NULL)"""

MERGED_FACTS = f"""{_DAILY_STEPS},
{_stored_fact_sql("popularity", "id", "FROM merged_runs")},
{_stored_fact_sql("actors", "genre, actor_name", "FROM merged_runs")},
{_stored_fact_sql("shares", "genre", "FROM merged_runs")}"""

DAILY_RUN = f"""
WITH {MERGED_FACTS},
{TEST_RESULTS},
tested AS (
    SELECT run_at, count(*) FILTER (status = 'fail') AS failed_tests, count(*) FILTER (status = 'warn') AS warned_tests
    FROM results SEMI JOIN merged_runs USING (run_at) GROUP BY run_at
)
SELECT run_date, coalesce(failed_step, CASE WHEN failed_tests > 0 THEN 'tests' ELSE 'success' END) AS outcome,
    (SELECT count(*) FROM stored_popularity t WHERE t.run_at = steps.run_at) AS popularity_rows,
    (SELECT count(*) FROM stored_actors t WHERE t.run_at = steps.run_at) AS actor_rows,
    (SELECT count(*) FROM stored_shares t WHERE t.run_at = steps.run_at) AS genre_rows,
    (SELECT coalesce(sum(total_performances), 0)::BIGINT FROM stored_actors t WHERE t.run_at = steps.run_at)
        AS performances,
    failed_tests, warned_tests
FROM steps LEFT JOIN tested USING (run_at)
"""

DAILY_RUN_RESTART = f"""
WITH {_DAILY_STEPS}
SELECT genre, actor_name, arg_max(total_performances, run_at) AS total_performances, max(run_at) AS updated_at
FROM actors SEMI JOIN merged_runs USING (run_at) GROUP BY ALL
"""

_GATED_FACTS = {"popularity": "id", "actors": "genre, actor_name", "shares": "genre"}
_GATED_FACT_CTES = ",".join(
    _stored_fact_sql(fact, key, f"SELECT run_at FROM gates WHERE {fact}_open")
    for fact, key in _GATED_FACTS.items()
)

GATED_BUILD = f"""
WITH {LOADED_MODELS},
faults AS (
    SELECT run_date, run_at,
        run_at IN (
            SELECT run_at FROM titles GROUP BY run_at
            HAVING count(*)
                > least(count(DISTINCT id), count(release_year), count(*) FILTER (type IN ('MOVIE', 'SHOW')))
        ) AS titles_fail,
        run_at IN (
            SELECT run_at FROM credits GROUP BY run_at
            HAVING count(*) > least(count(id), count(name), count(*) FILTER (role IN ('ACTOR', 'DIRECTOR')))
        ) AS credits_fail,
        run_at IN (SELECT run_at FROM details WHERE release_year NOT BETWEEN 1900 AND 2030 OR release_year IS NULL)
            AS details_fail,
        run_at IN (FROM bad_details) AS details_error,
        run_at IN (FROM bad_scores) AS scores_error
    FROM loads WHERE load_outcome = 'loaded'
),
gates AS (
    SELECT *, NOT (titles_fail OR details_fail OR details_error) AS shares_open,
        shares_open AND NOT scores_error AS popularity_open, shares_open AND NOT credits_fail AS actors_open
    FROM faults
),
{_GATED_FACT_CTES},
{TEST_RESULTS},
attempts (run_date, run_at, table_name, attempted, errored) AS (
    SELECT run_date, run_at, unnest(['titles_raw', 'credits_raw']), true, false FROM gates
    UNION ALL SELECT run_date, run_at, 'show_details_stage', NOT titles_fail, details_error FROM gates
    UNION ALL SELECT run_date, run_at, 'scores_votes_stage', NOT titles_fail, scores_error FROM gates
    UNION ALL SELECT run_date, run_at, 'credits_stage', NOT credits_fail, false FROM gates
    UNION ALL SELECT run_date, run_at, 'popularity_fact', popularity_open, false FROM gates
    UNION ALL SELECT run_date, run_at, 'actors_dominating_fact', actors_open, false FROM gates
    UNION ALL SELECT run_date, run_at, 'content_type_share_fact', shares_open, false FROM gates
),
verdicts AS (SELECT run_at, table_name, count(*) FILTER (status = 'fail') AS failed FROM results GROUP BY ALL)
SELECT run_date, table_name,
    CASE WHEN NOT attempted THEN 'skipped' WHEN errored THEN 'error' WHEN failed > 0 THEN 'failed' ELSE 'passed' END
        AS status,
    coalesce(arg_max(row_count, run_at) FILTER (attempted AND NOT errored) OVER so_far, 0) AS row_count,
    CASE WHEN attempted AND NOT errored THEN failed END AS failed_tests
FROM attempts JOIN verdicts USING (run_at, table_name) JOIN sizes USING (run_at, table_name)
WINDOW so_far AS (PARTITION BY table_name ORDER BY run_at)
"""

RAW_SCHEMA_EVOLUTION = f"""
WITH {LOADED_MODELS},
sent AS (SELECT run_date, source_name, unnest(names) AS column_name FROM loaded JOIN files USING (file_id)),
gained AS (
    SELECT source_name, column_name, min(run_date) AS since FROM sent
    WHERE trim(column_name, ' ') <> '' AND NOT list_contains(
        CASE source_name WHEN 'titles' THEN {list(TITLE_COLUMNS)} ELSE {list(CREDIT_COLUMNS)} END, column_name)
    GROUP BY ALL
)
SELECT run_date, source_name, fields[list_position(names, 'id')] AS id,
    fields[list_position(names, CASE source_name WHEN 'titles' THEN 'title' ELSE 'name' END)] AS label,
    column_name, fields[list_position(names, column_name)] AS raw_value
FROM loaded JOIN runs USING (run_at) JOIN accepted USING (file_id) JOIN gained USING (source_name)
WHERE since <= run_date
"""

# Maps each fact to its table name, merge key and non-key columns.
_FACTS = {
    "popularity": (
        "popularity_fact",
        "id",
        "title type description release_year genres runtime_minutes age_certification "
        "imdb_id imdb_score imdb_votes tmdb_popularity tmdb_score",
    ),
    "actors": ("actors_dominating_fact", "genre, actor_name", "total_performances"),
    "shares": (
        "content_type_share_fact",
        "genre",
        "total_movies total_shows total_content movie_pct show_pct",
    ),
}


def _written_rows_sql(fact: str, table: str, key: str, columns: str) -> str:
    diff_exprs = (
        f"if({name} IS DISTINCT FROM lag({name}) OVER own, '{name}', NULL)"
        for name in columns.split()
    )
    return f"""
    SELECT '{table}' AS table_name, *, max(run_at) OVER (PARTITION BY {key}) AS final_updated_at FROM (
        SELECT run_at, {key},
            CASE WHEN row_number() OVER own > 1 THEN concat_ws(',', {", ".join(diff_exprs)}) END AS changed_columns
        FROM {fact} SEMI JOIN merged_runs USING (run_at) WINDOW own AS (PARTITION BY {key} ORDER BY run_at)
    ) WHERE changed_columns IS DISTINCT FROM ''"""


DAILY_CHANGED_MERGE = f"""
WITH {_DAILY_STEPS},
written AS ({" UNION ALL BY NAME ".join(_written_rows_sql(fact, *spec) for fact, spec in _FACTS.items())})
SELECT run_date, table_name, id, genre, actor_name,
    CASE WHEN changed_columns IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
    changed_columns, final_updated_at
FROM written JOIN runs USING (run_at)
"""

_SOURCE_KEYS = " UNION ALL ".join(
    f"SELECT run_at, '{table}' AS table_name, [{key}] AS key FROM {fact}"
    for fact, (table, key, _) in _FACTS.items()
)

DECLARED_FACT_MERGE = f"""
WITH {_DAILY_STEPS},
countries AS (SELECT run_at, id, unnest({parts("production_countries")}) AS country FROM details),
offered AS ({_SOURCE_KEYS}
    UNION ALL SELECT run_at, 'title_country_fact', [id, country] FROM countries WHERE country <> ''),
attempts AS (
    SELECT run_date, run_at, unnest({[table for table, _, _ in _FACTS.values()] + ["title_country_fact"]}) AS table_name
    FROM steps WHERE coalesce(failed_step, 'facts') = 'facts'
),
keys AS (SELECT run_at, table_name, key, count(*) AS n FROM offered GROUP BY ALL),
guarded AS (
    SELECT run_date, run_at, table_name, coalesce(sum(n), 0)::BIGINT AS source_rows,
        count(*) FILTER (n > 1) AS repeated_keys
    FROM attempts LEFT JOIN keys USING (run_at, table_name) GROUP BY ALL
),
entered AS (
    SELECT table_name, min(run_at) AS since FROM keys JOIN guarded USING (run_at, table_name)
    WHERE repeated_keys = 0 GROUP BY table_name, key
)
SELECT run_date, table_name, source_rows, repeated_keys, if(repeated_keys > 0, 'refused', 'merged') AS status,
    count(*) FILTER (since = run_at) AS inserted, if(repeated_keys > 0, 0, source_rows - inserted) AS updated,
    count(*) FILTER (since <= run_at) AS rows_after
FROM guarded LEFT JOIN entered USING (table_name) GROUP BY run_date, table_name, source_rows, repeated_keys
"""
