"""DuckDB reference queries that define the expected audit results for the tests."""

from freightbook.functions.duckdb_sql import (
    DECIMAL_PATTERN,
    LEDGER_ENTRIES,
    EXPONENT_PATTERN,
    HAS_INVOICE_COLUMNS,
    RAW_NAME,
    amount,
    parse_csv_files,
    explode_csv_records,
    render_per_column,
    join_sorted_distinct,
    listed,
    is_missing_token,
    total,
    trim,
    find_files_with_invalid_amounts,
    without,
)
from freightbook.plans.duckdb_sql import (
    INGEST_STEPS,
    LOAD_STEPS,
    STAGED_NAME,
    STAMPED_FILES,
)
from freightbook.schemas import (
    AMOUNT_COLUMNS,
    FACT_COLUMNS,
    INVOICE_COLUMNS,
    ROUTING_COLUMNS,
    TEXT_COLUMNS,
)

_UPLOADS = parse_csv_files("landing_files")
_STAGED = parse_csv_files("staged_files", utf8=True)
_CLEAR = "NOT malformed AND NOT repeats_name"
_STAGED_PREFIX = r"'^' || lower(client_name) || '_transformed_\d{8}_\d{6}_'"
_STAGED_OWNERS = f"""(
    SELECT staged_name, client_id, regexp_replace(staged_name, {_STAGED_PREFIX}, '') AS file_name
    FROM staged_files JOIN client_registry ON regexp_matches(staged_name, {_STAGED_PREFIX}))"""


def _cells(table: str, columns: tuple[str, ...]) -> str:
    return f"""(
        SELECT *, unnest({listed(columns)}) AS column_name, unnest([{render_per_column("t.@", columns)}]) AS v
        FROM {table} t)"""


STAGED_HEADER_REPORT = f"""
SELECT staged_name, len(names)::INT AS column_count,
    coalesce(array_to_string(names, '|'), '') AS detected,
    {join_sorted_distinct(without(listed(ROUTING_COLUMNS), "names"))} AS missing_routing,
    {join_sorted_distinct(without(listed(INVOICE_COLUMNS), "names"))} AS missing_invoice,
    {join_sorted_distinct(without("names", listed(ROUTING_COLUMNS + INVOICE_COLUMNS)))} AS extra,
    {join_sorted_distinct("list_filter(names, lambda n: len(list_filter(names, lambda m: m = n)) > 1)")}
        AS repeated
FROM {_STAGED}"""

HEADER_DRIFT = f"""
SELECT file_path, client_name, modified_at, previous_file,
    {join_sorted_distinct(without("names", "before"))} AS added, {join_sorted_distinct(without("before", "names"))} AS removed
FROM (
    SELECT *, lag(file_name) OVER client AS previous_file, lag(names) OVER client AS before
    FROM {_UPLOADS} WHERE len(names) > 0
    WINDOW client AS (PARTITION BY client_name ORDER BY modified_at, file_name))
WHERE names <> before"""

# DuckDB computes edit distance in bytes, so first replace each non-ASCII character with one byte.
HEADER_NAME_SUGGESTIONS = f"""
WITH unknown AS (
    SELECT client_name, header_name, count(DISTINCT file_path) AS files,
        min(modified_at) AS first_seen
    FROM (SELECT *, unnest(names) AS header_name FROM {_UPLOADS})
    WHERE header_name <> '' AND NOT list_contains({listed(INVOICE_COLUMNS)}, header_name)
    GROUP BY ALL),
nearest AS (
    SELECT *, list_sort(list_transform({listed(INVOICE_COLUMNS)}, lambda c: {{
        'edits': levenshtein(regexp_replace(header_name, '[^[:ascii:]]', '?', 'g'), c),
        'name': c}}))[1] AS best
    FROM unknown)
SELECT * EXCLUDE (best), if(best.edits <= 2, best.name, NULL) AS suggestion,
    if(best.edits <= 2, best.edits, NULL)::INT AS distance
FROM nearest"""

READ_LANDING_RECORDS = (
    f"SELECT * FROM {explode_csv_records(f'{_UPLOADS} WHERE {_CLEAR}', 'file_path')}"
)

READ_STAGED_CSV = f"""
SELECT * FROM {explode_csv_records(f"{_STAGED} WHERE {_CLEAR}", "staged_name", (*FACT_COLUMNS, "carrier"))}
"""

ENCODING_AUDIT = """
SELECT file_path, octet_length(content) AS size_bytes,
    len(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b >= '80')) AS high_bytes,
    CASE WHEN size_bytes = 0 THEN 'empty' WHEN high_bytes = 0 THEN 'ascii'
        WHEN try(decode(content)) IS NULL THEN 'latin1'
        WHEN hex(content) LIKE 'EFBBBF%' THEN 'utf8_bom' ELSE 'utf8' END AS encoding,
    coalesce(length(regexp_replace(try(decode(content)), '[[:ascii:]]', '', 'g')), 0)
        - (encoding = 'utf8_bom')::INT AS garbled_chars
FROM landing_files"""

RAGGED_RECORDS = f"""
SELECT file_path, record_no, header_fields, record_fields,
    CASE WHEN ends_in_quotes AND record_no = record_count THEN 'open_quote'
        WHEN record_fields > header_fields THEN 'too_long'
        WHEN record_fields < header_fields THEN 'too_short' END AS problem
FROM (
    SELECT file_path, ends_in_quotes, record_count, len(header)::INT AS header_fields,
        generate_subscripts(records, 1) AS record_no, len(unnest(records))::INT AS record_fields
    FROM {_UPLOADS})
WHERE problem IS NOT NULL"""

ARCHIVE_INTEGRITY_AUDIT = f"""
SELECT raw_name, entry_controlno AS controlno, sha256(content) AS actual_hash,
    if(malformed, NULL, record_count) AS actual_records,
    CASE WHEN entry_controlno IS NULL THEN 'no_entry'
        WHEN entry_hash <> actual_hash THEN 'hash_mismatch'
        WHEN malformed THEN 'malformed_csv'
        WHEN entry_count <> record_count THEN 'count_mismatch'
        WHEN entry_hash IS NULL OR entry_count IS NULL THEN 'unverified' ELSE 'intact' END AS status
FROM {parse_csv_files("raw_archive")}
LEFT JOIN ({LEDGER_ENTRIES} JOIN client_registry USING (client_id)) ON raw_name = {RAW_NAME}"""

CORRECTED_FILE_DIFF = f"""
WITH both_versions AS (
    SELECT file_path, unnest([true, false]) AS is_new, unnest([l.content, a.content]) AS content
    FROM landing_files l JOIN raw_archive a ON raw_name = {RAW_NAME} AND l.content <> a.content),
versions AS MATERIALIZED {parse_csv_files("both_versions")},
counted AS (
    SELECT file_path, count(*) FILTER (WHERE NOT is_new) AS a, count(*) FILTER (WHERE is_new) AS b
    FROM {explode_csv_records("versions", "file_path, is_new")}
    GROUP BY file_path, {render_per_column('"@"', INVOICE_COLUMNS)})
SELECT file_path, comparable,
    if(comparable, coalesce(sum(least(a, b)), 0), NULL)::BIGINT AS records_kept,
    if(comparable, coalesce(sum(b - least(a, b)), 0), NULL)::BIGINT AS records_added,
    if(comparable, coalesce(sum(a - least(a, b)), 0), NULL)::BIGINT AS records_removed
FROM (SELECT file_path, bool_and({_CLEAR}) AS comparable FROM versions GROUP BY ALL)
LEFT JOIN counted USING (file_path)
GROUP BY file_path, comparable"""

INFER_COLUMN_TYPES = rf"""
WITH judged AS (
    SELECT staged_name, column_name, if({is_missing_token("v")}, NULL, {trim("v")}) AS v
    FROM {_cells("parsed_lines", INVOICE_COLUMNS)})
SELECT staged_name, column_name,
    CASE WHEN count(v) = 0 THEN 'empty'
        WHEN count(v) = count(*) AND bool_and(regexp_full_match(v, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(v, '{DECIMAL_PATTERN}({EXPONENT_PATTERN})?')) THEN 'float'
        ELSE 'text' END AS inferred_type,
    count(*) - count(v) AS missing_values,
    if(inferred_type = 'text', 0, count(*) FILTER (WHERE regexp_full_match(v, '[+-]?0\d+')))
        AS zeros_lost
FROM judged GROUP BY staged_name, column_name"""

AMOUNT_CLEANING_AUDIT = rf"""
SELECT clientid, column_name,
    CASE WHEN v IS NULL OR {is_missing_token("v")} THEN 'missing'
        WHEN {amount("v")} IS NULL THEN 'unreadable'
        WHEN regexp_full_match(v, '{DECIMAL_PATTERN}{EXPONENT_PATTERN}') THEN 'exponent'
        WHEN NOT regexp_matches(v, '\d') THEN 'no_digits'
        WHEN regexp_full_match(v, '[\d.-]+') THEN 'plain'
        WHEN regexp_matches(v, '\(|\x{{2212}}|CR') AND v NOT LIKE '%-%' THEN 'lost_sign'
        WHEN regexp_matches(v, ',\d\d?$') THEN 'decimal_comma' ELSE 'decorated' END AS kind,
    count(*) AS value_count, count(DISTINCT staged_name) AS files, min(v) AS example
FROM {_cells("parsed_lines", AMOUNT_COLUMNS)} GROUP BY 1, 2, 3"""

FACT_COLUMN_PROFILE = f"""
SELECT childid, column_name, count(*) AS fact_rows, count(*) - count(v) AS null_values,
    count(*) FILTER (WHERE {is_missing_token("v")}) AS token_values, count(DISTINCT v) AS distinct_values,
    max(length(v))::INT AS max_length, first(v ORDER BY uses DESC, v) AS top_value,
    max(uses) AS top_count
FROM (
    SELECT childid, column_name, v, count(v) OVER (PARTITION BY childid, column_name, v) AS uses
    FROM {_cells("invoice_facts", TEXT_COLUMNS)})
GROUP BY childid, column_name"""

BATCH_RECONCILIATION = f"""
SELECT controlno, clientid, filename, recordcount, coalesce(n, 0) AS fact_rows,
    coalesce(charges, 0) AS charge_total,
    CASE WHEN clientid IS NULL THEN 'no_entry' WHEN recordcount IS NULL THEN 'no_count'
        WHEN fact_rows = recordcount THEN 'matched' WHEN fact_rows = 0 THEN 'not_loaded'
        WHEN fact_rows < recordcount THEN 'short' ELSE 'over' END AS status
FROM control_ledger FULL JOIN (
    SELECT controlno, count(*) AS n, {total("chargeamount")} AS charges
    FROM invoice_facts GROUP BY ALL) USING (controlno)"""

FILE_LINEAGE = f"""
WITH landed AS (
    SELECT client_id, file_name, true AS landed
    FROM landing_files JOIN client_registry USING (client_name)),
archived AS (
    SELECT client_id, raw_name[length(client_name) + 2:] AS file_name, true AS archived
    FROM raw_archive JOIN client_registry ON starts_with(raw_name, lower(client_name) || '_')),
staged AS (SELECT client_id, file_name, count(*) AS copies FROM {_STAGED_OWNERS} GROUP BY ALL),
entered AS (
    SELECT client_id, filename AS file_name, count(DISTINCT l.controlno) AS entries,
        min(l.controlno) AS controlno, count(f.controlno) AS loaded
    FROM control_ledger l JOIN client_registry ON client_id = clientid
    LEFT JOIN invoice_facts f ON f.controlno = l.controlno GROUP BY 1, 2)
SELECT client_id, file_name, landed IS NOT NULL AS in_landing, archived IS NOT NULL AS in_archive,
    coalesce(copies, 0) AS staged_copies, coalesce(entries, 0) AS ledger_entries, controlno,
    coalesce(loaded, 0) AS fact_rows
FROM landed
FULL JOIN archived USING (client_id, file_name)
FULL JOIN staged USING (client_id, file_name)
FULL JOIN entered USING (client_id, file_name)"""

CONTROL_NUMBER_GAPS = """
WITH gaps AS (
    SELECT controlno + 1 AS gap_start, lead(controlno) OVER (ORDER BY controlno) - 1 AS gap_end
    FROM control_ledger QUALIFY gap_end >= gap_start)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_numbers,
    count(DISTINCT controlno) AS orphan_batches, count(controlno) AS orphan_rows
FROM gaps LEFT JOIN invoice_facts ON controlno BETWEEN gap_start AND gap_end
GROUP BY gap_start, gap_end"""

CONTROL_NUMBER_CONFLICTS = f"""
SELECT staged_name, controlno AS stamped_controlno, entry_controlno, filename AS owner_filename,
    count(*) OVER (PARTITION BY controlno) AS files_with_number,
    CASE WHEN controlno = entry_controlno THEN 'agrees' WHEN filename IS NULL THEN 'unknown_number'
        WHEN entry_controlno IS NULL THEN 'no_entry' ELSE 'conflict' END AS status
FROM {STAMPED_FILES}
LEFT JOIN {_STAGED_OWNERS} USING (staged_name)
LEFT JOIN {LEDGER_ENTRIES} USING (client_id, file_name)
LEFT JOIN control_ledger USING (controlno)
WHERE controlno IS NOT NULL"""

FOREIGN_ROWS_AUDIT = f"""
SELECT controlno, childid, clientid AS ledger_clientid, client_id IS NOT NULL AS is_registered,
    count(*) AS foreign_rows, batch_rows, {total("chargeamount")} AS charge_total
FROM (SELECT *, count(*) OVER (PARTITION BY controlno) AS batch_rows FROM invoice_facts)
JOIN control_ledger USING (controlno)
LEFT JOIN client_registry ON client_id = childid
WHERE childid IS DISTINCT FROM clientid
GROUP BY ALL"""

# New York is UTC-4 or UTC-5; an offset is valid if it round-trips to the same local time.
_EASTERN = "timezone('America/New_York', timezone('UTC', {}))"
LEDGER_TIMES_UTC = f"""
SELECT controlno, loadtimestamp, loadtimestamp + to_hours(if(summer, 4, 5)) AS utc_time,
    ['skipped', 'normal', 'repeated'][1 + summer::INT + winter::INT] AS time_kind
FROM (
    SELECT *, {_EASTERN.format("loadtimestamp + to_hours(4)")} = loadtimestamp AS summer,
        {_EASTERN.format("loadtimestamp + to_hours(5)")} = loadtimestamp AS winter
    FROM control_ledger)"""

DAILY_FEED_VOLUMES = """
WITH entries AS (
    SELECT client_id, loadtimestamp::DATE AS load_day, controlno, recordcount
    FROM control_ledger JOIN client_registry ON client_id = clientid),
calendar AS (
    SELECT client_id, unnest(generate_series(
        min(load_day), (SELECT max(load_day) FROM entries), INTERVAL 1 DAY))::DATE AS load_day
    FROM entries GROUP BY client_id),
daily AS (
    SELECT client_id, load_day, count(controlno) AS files,
        coalesce(sum(recordcount), 0)::BIGINT AS records
    FROM calendar LEFT JOIN entries USING (client_id, load_day) GROUP BY ALL)
SELECT *, (sum(records) OVER (so_far RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS records_7d,
    (load_day - max(load_day) FILTER (WHERE files > 0) OVER so_far)::INT AS silent_days
FROM daily WINDOW so_far AS (PARTITION BY client_id ORDER BY load_day)"""

UNUSUAL_BATCH_SIZES = """
SELECT controlno, clientid, recordcount, list_sort(history)[(len(history) + 1) // 2] AS usual_count,
    CASE WHEN recordcount > 5 * usual_count::HUGEINT THEN 'high'
        WHEN 5 * recordcount::HUGEINT < usual_count THEN 'low' END AS direction
FROM (
    SELECT *, list(recordcount) OVER (
        PARTITION BY clientid ORDER BY loadtimestamp, controlno
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS history
    FROM control_ledger WHERE recordcount IS NOT NULL)
WHERE len(history) >= 3 AND direction IS NOT NULL"""

DIAGNOSE_UPLOADS = f"""
WITH {INGEST_STEPS}
SELECT file_path, client_id, raw_name, {STAGED_NAME} AS staged_name,
    {_EASTERN.format("modified_at")} AS modified_on_ledger_clock,
    starts_with(file_name, 'transformed') AS has_skipped_prefix,
    raw_name IN (SELECT raw_name FROM raw_archive) AS archived, record_count AS recordcount,
    list_has_any(names, ['controlno', 'clientid', 'childid']) AS has_reserved_column,
    repeats_name, malformed, filehash, entry_controlno,
    (entry_hash <> filehash) IS TRUE AS differs_from_entry
FROM judged_uploads"""

DIAGNOSE_STAGED_FILES = f"""
WITH {LOAD_STEPS}
SELECT staged_name, ends_with(staged_name, '.csv') AS has_suffix,
    regexp_matches(lower(staged_name), 'client[abc]') AS has_denied_token, repeats_name, malformed,
    NOT list_has_all(names, {listed(ROUTING_COLUMNS)}) AS lacks_routing_column,
    NOT {HAS_INVOICE_COLUMNS} AS lacks_invoice_column, record_count AS recordcount,
    batch AS controlno, client AS childid, carrier,
    staged_name IN {find_files_with_invalid_amounts("zone", "staged_name")} AS has_bad_amount,
    staged_name IN (SELECT filename FROM ledger) AS in_ledger,
    (client IN (SELECT client_id FROM client_registry)) IS TRUE AS registered,
    (batch IN (SELECT controlno FROM invoice_facts)) IS TRUE AS loaded
FROM keyed"""

NEXT_CONTROL_NUMBER = (
    "SELECT coalesce(max(controlno) + 1, 1000) AS controlno FROM control_ledger"
)
