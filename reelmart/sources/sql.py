"""DuckDB SQL that parses the delivery archive from its stored records rather than from CSV files."""

from reelmart.schemas import CREDIT_COLUMNS, TITLE_COLUMNS

_FIELD = """(?:"(?:[^"]|"")*")?(?:[^,"][^,]*)?"""
_NULL_TOKENS = """'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"""


def _split_fields_sql(line: str) -> str:
    quoted, rest = (
        f"""regexp_extract(field, '(?s)^"((?:[^"]|"")*)"(.*)', {group})"""
        for group in (1, 2)
    )
    return f"""[CASE WHEN field LIKE '"%' THEN replace({quoted}, '""', '"') || {rest} ELSE field END
        FOR field IN regexp_extract_all(',' || {line}, ',({_FIELD})', 1)]"""


def _fields_by_name_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(
        f"""fields[list_position(names, '{column}')] AS "{column}\""""
        for column in columns
    )


PARSED_FILES = f"""
files AS (
    SELECT *, {_split_fields_sql("lower(ltrim(header_line, chr(65279)))")} AS names
    FROM csv_files WHERE source_name IN ('titles', 'credits')
),
records AS (
    SELECT file_id, source_name, names,
        [CASE WHEN text NOT IN ({_NULL_TOKENS}) THEN text END FOR text IN {_split_fields_sql("record_text")}] AS fields,
        CASE WHEN trim(record_text, ' ') = '' THEN 'blank'
            WHEN NOT regexp_full_match(record_text, '{_FIELD}(?:,{_FIELD})*') THEN 'unclosed'
            WHEN len(fields) < len(names) THEN 'short'
            WHEN len(fields) > len(names) THEN 'long'
            ELSE 'good' END AS kind
    FROM csv_records JOIN files USING (file_id)
),
rejected AS (SELECT DISTINCT file_id FROM records WHERE kind IN ('unclosed', 'long')),
accepted AS (SELECT * FROM records ANTI JOIN rejected USING (file_id) WHERE kind <> 'blank'),
title_rows AS (SELECT file_id, {_fields_by_name_sql(TITLE_COLUMNS)} FROM accepted WHERE source_name = 'titles'),
credit_rows AS (SELECT file_id, {_fields_by_name_sql(CREDIT_COLUMNS)} FROM accepted WHERE source_name = 'credits')"""
