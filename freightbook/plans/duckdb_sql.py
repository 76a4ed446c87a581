"""DuckDB SQL reference queries that define each job's expected output for the tests."""

from freightbook.functions.duckdb_sql import (
    CLEANED_COLUMNS,
    LEDGER_ENTRIES,
    HAS_INVOICE_COLUMNS,
    RAW_NAME,
    HAS_INVALID_AMOUNT,
    amount,
    parse_csv_files,
    explode_csv_records,
    day,
    render_per_column,
    get_field,
    key,
    month,
    is_missing_token,
    total,
    trim,
    find_files_with_invalid_amounts,
)
from freightbook.reports.duckdb_sql import DISCOUNT_AUDIT
from freightbook.schemas import (
    AMOUNT_COLUMNS,
    FACT_COLUMNS,
    INVOICE_COLUMNS,
    TEXT_COLUMNS,
)

STAGED_NAME = "lower(client_name) || '_transformed_20250601_120000_' || file_name"
_BATCH_TOTALS = f"count(*) AS fact_rows, {total('chargeamount')} AS charge_total"

# Empty CTEs that shadow the tables of the same names.
NOTHING_STAGED_OR_LOADED = """
staged_files AS (FROM main.staged_files LIMIT 0),
invoice_facts AS (FROM main.invoice_facts LIMIT 0)"""
EMPTY_STORES = f"""
control_ledger AS (FROM main.control_ledger LIMIT 0),
raw_archive AS (FROM main.raw_archive LIMIT 0),{NOTHING_STAGED_OR_LOADED}"""

INGEST_STEPS = f"""
uploads AS MATERIALIZED {parse_csv_files("landing_files")},
judged_uploads AS MATERIALIZED (
    SELECT *, sha256(content) AS filehash, {RAW_NAME} AS raw_name, CASE
        WHEN client_id IS NULL THEN 'unknown_client'
        WHEN starts_with(file_name, 'transformed') THEN 'skipped_prefix'
        WHEN {RAW_NAME} IN (SELECT raw_name FROM raw_archive) THEN 'already_archived'
        WHEN record_count = 0 THEN 'empty_file'
        WHEN list_has_any(names, ['controlno', 'clientid', 'childid']) THEN 'reserved_column'
        WHEN repeats_name THEN 'duplicate_columns'
        WHEN malformed THEN 'malformed_csv'
        WHEN entry_hash <> sha256(content) THEN 'hash_mismatch'
        ELSE 'ingested' END AS status
    FROM uploads
    LEFT JOIN client_registry USING (client_name)
    LEFT JOIN {LEDGER_ENTRIES} USING (client_id, file_name)),
highest AS (SELECT coalesce(max(controlno), 999) FROM control_ledger),
ingested AS MATERIALIZED (
    SELECT *, {STAGED_NAME} AS staged_name, coalesce(
        entry_controlno,
        (FROM highest) + count(*) FILTER (WHERE entry_controlno IS NULL)
            OVER (ORDER BY client_order, client_name, file_name)) AS controlno
    FROM judged_uploads WHERE status = 'ingested'),
new_entries AS (
    SELECT controlno, client_id AS clientid, file_name AS filename, record_count AS recordcount,
        TIMESTAMP '2025-06-01 08:00:00' AS loadtimestamp, 'pipeline transfer' AS sourcesystem,
        filehash, 'FDX' AS carrier
    FROM ingested WHERE entry_controlno IS NULL),
staged_copies AS (
    SELECT staged_name, record_count, false AS repeats_name, false AS malformed,
        ['controlno', 'clientid'] || header || added AS header,
        ['controlno', 'childid'] || names || added AS names,
        list_transform(records, lambda r: [controlno::VARCHAR, client_id::VARCHAR]
            || list_transform(names || added,
                lambda n, i: if(n = 'carrier', 'FDX', coalesce(r[i], '')))) AS records
    FROM (SELECT *, if(list_contains(names, 'carrier'), [], ['carrier']) AS added FROM ingested))"""

# Requires two preceding CTEs: ``zone`` (parsed staged files) and ``ledger``.
_LOAD_ZONE = f"""
keyed AS (
    SELECT *, {key(get_field("records[1]", "controlno"))} AS batch,
        {key(get_field("records[1]", "childid"))} AS client,
        upper({trim(get_field("records[1]", "carrier"))}) AS carrier
    FROM zone),
tested AS (
    SELECT *, CASE
        WHEN NOT ends_with(staged_name, '.csv') THEN 'not_csv'
        WHEN regexp_matches(lower(staged_name), 'client[abc]') THEN 'denied_name'
        WHEN staged_name IN (SELECT filename FROM ledger) THEN 'in_ledger'
        WHEN repeats_name THEN 'duplicate_columns'
        WHEN malformed THEN 'malformed_csv'
        WHEN NOT list_has_all(names, ['controlno', 'childid', 'carrier']) THEN 'missing_required'
        WHEN record_count = 0 THEN 'empty_file'
        WHEN batch IS NULL OR client IS NULL THEN 'bad_key'
        WHEN carrier IS DISTINCT FROM 'FDX' OR client NOT IN (SELECT client_id FROM client_registry)
            THEN 'wrong_carrier_or_client'
        WHEN batch IN (SELECT controlno FROM invoice_facts) THEN 'already_loaded'
        WHEN NOT {HAS_INVOICE_COLUMNS} THEN 'missing_columns'
        WHEN staged_name IN {find_files_with_invalid_amounts("zone", "staged_name")} THEN 'bad_amount'
        END AS refusal
    FROM keyed),
judged_staged AS MATERIALIZED (
    SELECT *, coalesce(refusal, if(
        staged_name = min(staged_name) OVER (PARTITION BY batch, refusal),
        'loaded', 'duplicate_in_run')) AS status
    FROM tested),
appended AS MATERIALIZED (
    SELECT {key("controlno")} AS controlno, {key("childid")} AS childid, {CLEANED_COLUMNS}
    FROM {explode_csv_records("judged_staged WHERE status = 'loaded'", "staged_name", FACT_COLUMNS)}),
final_batches AS (
    SELECT controlno, count(*) FILTER (WHERE is_added) AS rows_added, {_BATCH_TOTALS}
    FROM (SELECT *, false AS is_added FROM invoice_facts UNION ALL SELECT *, true FROM appended)
    GROUP BY controlno)"""

LOAD_STEPS = f"""
zone AS MATERIALIZED {parse_csv_files("staged_files", utf8=True)},
ledger AS (FROM control_ledger),
{_LOAD_ZONE}"""

RUN_STEPS = f"""{INGEST_STEPS},
zone AS MATERIALIZED (
    FROM {parse_csv_files("staged_files", utf8=True)} UNION ALL BY NAME FROM staged_copies),
ledger AS (SELECT *, false AS is_new FROM control_ledger UNION ALL SELECT *, true FROM new_entries),
{_LOAD_ZONE},
final_entries AS (
    SELECT controlno, clientid, filename, recordcount, is_new,
        coalesce(rows_added, 0) AS rows_added, coalesce(fact_rows, 0) AS fact_rows,
        coalesce(charge_total, 0) AS charge_total
    FROM ledger LEFT JOIN final_batches USING (controlno))"""

INGEST_LANDING_FILES = f"""
WITH {INGEST_STEPS}
SELECT file_path, j.status, controlno, i.record_count AS recordcount
FROM judged_uploads j LEFT JOIN ingested i USING (file_path)"""

APPEND_LEDGER_ENTRIES = f"WITH {INGEST_STEPS} SELECT * FROM new_entries"

WRITE_STAGED_FILES = f"""
WITH {INGEST_STEPS}
SELECT staged_name, generate_subscripts([header] || records, 1) - 1 AS record_no,
    unnest(list_transform([header] || records, lambda r: array_to_string(r, '|'))) AS fields
FROM staged_copies"""

WRITE_STAGED_CSV = f"""
WITH {INGEST_STEPS} SELECT staged_name, controlno, record_count AS recordcount FROM ingested"""

WRITE_RAW_ARCHIVE = f"""
WITH {INGEST_STEPS}
SELECT raw_name, is_new, octet_length(content) AS size_bytes, sha256(content) AS filehash
FROM (
    SELECT raw_name, false AS is_new, content FROM raw_archive
    UNION ALL SELECT raw_name, true, content FROM ingested)"""

INGEST_RESTART = f"""
WITH {INGEST_STEPS}
SELECT file_path, controlno, (entry_controlno IS NULL)::BIGINT AS entries_added,
    2::BIGINT AS staged_copies, controlno AS staged_controlno, record_count AS staged_records,
    filehash AS archived_hash
FROM ingested"""

INGEST_INCREMENTAL_RUNS = f"""
WITH {INGEST_STEPS},
runs AS (
    SELECT *, CASE WHEN modified_at < '2025-03-01' THEN 1
        WHEN modified_at < '2025-05-01' THEN 2 ELSE 3 END AS run_no
    FROM ingested),
clocks (run_no, stamp, eastern) AS (VALUES
    (1, '20250301_000000', TIMESTAMP '2025-02-28 19:00:00'),
    (2, '20250501_000000', TIMESTAMP '2025-04-30 20:00:00'),
    (3, '20250601_000000', TIMESTAMP '2025-05-31 20:00:00'))
SELECT file_path, run_no,
    coalesce(entry_controlno, (FROM highest) + count(*) FILTER (WHERE entry_controlno IS NULL)
        OVER (ORDER BY run_no, client_order, client_name, file_name)) AS controlno,
    coalesce(entry_time, eastern) AS loadtimestamp, record_count AS recordcount,
    lower(client_name) || '_transformed_' || stamp || '_' || file_name AS staged_name
FROM runs JOIN clocks USING (run_no)"""

PENDING_UPLOADS = f"""
SELECT file_path, client_id, {RAW_NAME} AS raw_name,
    row_number() OVER (ORDER BY client_order, client_name, file_name) AS queue_position,
    octet_length(content) AS size_bytes,
    floor((epoch_us(TIMESTAMP '2025-06-01 12:00:00') - epoch_us(modified_at)) / 1e6)::BIGINT
        AS waiting_seconds,
    entry_controlno IS NOT NULL AS is_retry
FROM landing_files
JOIN client_registry USING (client_name)
LEFT JOIN {LEDGER_ENTRIES} USING (client_id, file_name)
WHERE NOT starts_with(file_name, 'transformed')
    AND {RAW_NAME} NOT IN (SELECT raw_name FROM raw_archive)"""

SKIP_DUPLICATE_CONTENT = f"""
WITH {INGEST_STEPS},
compared AS (
    SELECT *, if(entry_controlno IS NULL, coalesce(
        (SELECT arg_min(l.filename, l.controlno) FROM control_ledger l
         WHERE l.clientid = i.client_id AND l.filehash = i.filehash),
        (SELECT min(o.file_name) FROM ingested o
         WHERE o.client_id = i.client_id AND o.filehash = i.filehash AND o.file_name < i.file_name)
        ), NULL) AS duplicate_of
    FROM ingested i)
SELECT file_path, filehash, if(duplicate_of IS NULL, 'ingested', 'duplicate_content') AS status,
    duplicate_of,
    if(duplicate_of IS NULL, coalesce(entry_controlno, (FROM highest)
        + count(*) FILTER (WHERE entry_controlno IS NULL AND duplicate_of IS NULL)
            OVER (ORDER BY client_order, client_name, file_name)), NULL) AS controlno
FROM compared"""

LOAD_STAGED_FILES = f"""
WITH {LOAD_STEPS}
SELECT staged_name, status, if(status = 'loaded', batch, NULL) AS controlno,
    if(status = 'loaded', record_count, 0) AS rows_loaded
FROM judged_staged"""

APPEND_INVOICE_FACTS = f"WITH {LOAD_STEPS} SELECT * FROM appended"

LOAD_RESTART = f"""
WITH {LOAD_STEPS} SELECT controlno, fact_rows, rows_added, charge_total FROM final_batches"""

LOAD_SQL_WAREHOUSE = f"""
WITH invoice_facts AS (FROM main.invoice_facts LIMIT 0), {LOAD_STEPS}
SELECT controlno, childid, count(*) AS fact_rows, count(DISTINCT trackingnumber) AS shipments,
    {total("chargeamount")} AS charge_total,
    coalesce(sum(length(chargedescription)), 0)::BIGINT AS description_chars
FROM appended GROUP BY ALL"""

READ_PUBLISHED_FACTS = f"""
WITH {LOAD_STEPS} SELECT controlno, fact_rows, charge_total FROM final_batches"""

# With two overlapping runs, the first numbers the uploads from before May and the second the rest.
_NUMBER_IN_OVERLAP = """coalesce(
    entry_controlno, (FROM highest) + count(*) FILTER (WHERE entry_controlno IS NULL)
        OVER (ORDER BY modified_at >= '2025-05-01', client_order, client_name, file_name))"""

INGEST_OVERLAPPING_RUNS = f"""
WITH {NOTHING_STAGED_OR_LOADED}, {RUN_STEPS}
SELECT file_path, {_NUMBER_IN_OVERLAP} AS controlno,
    (entry_controlno IS NULL)::BIGINT AS entries_added, {_NUMBER_IN_OVERLAP} AS staged_controlno,
    filehash AS archived_hash, fact_rows, charge_total
FROM ingested JOIN final_entries USING (controlno)"""

# Expected output of ingest_into_sql_warehouse, excluding database-generated control numbers.
WAREHOUSE_ENTRIES = f"""
WITH {NOTHING_STAGED_OR_LOADED}, {RUN_STEPS}
SELECT l.* EXCLUDE (controlno, is_new), NOT l.is_new AS reused, fact_rows, charge_total,
    entry_controlno AS kept_controlno
FROM ledger l JOIN ingested USING (controlno) JOIN final_entries USING (controlno)"""

_DETAILS = [name for name in INVOICE_COLUMNS if name != "trackingnumber"]

FETCH_DISPUTE_EVIDENCE = f"""
WITH objects AS MATERIALIZED {parse_csv_files("raw_archive")},
requests AS (
    SELECT controlno, trackingnumber, raw_name, sha256(content) AS actual_hash, CASE
        WHEN clientid IS NULL THEN 'no_entry'
        WHEN raw_name IS NULL THEN 'not_archived'
        WHEN filehash <> actual_hash THEN 'hash_mismatch'
        WHEN malformed OR repeats_name THEN 'rejected' END AS obstacle
    FROM (SELECT DISTINCT controlno, trackingnumber FROM ({DISCOUNT_AUDIT}))
    LEFT JOIN control_ledger USING (controlno)
    LEFT JOIN client_registry ON client_id = clientid
    LEFT JOIN objects ON raw_name = lower(client_name) || '_' || filename
    WHERE controlno IS NOT NULL AND trackingnumber IS NOT NULL)
SELECT controlno, q.trackingnumber,
    coalesce(obstacle, if(record_no IS NULL, 'not_found', 'found')) AS status,
    q.raw_name, actual_hash, record_no, {render_per_column('"@"', _DETAILS)}
FROM requests q LEFT JOIN {explode_csv_records("objects", "raw_name")} r
    ON obstacle IS NULL AND r.raw_name = q.raw_name AND r.trackingnumber = q.trackingnumber"""

INGEST_AND_LOAD = f"WITH {RUN_STEPS} SELECT * FROM final_entries"

BACKFILL_FROM_LANDING = f"WITH {EMPTY_STORES}, {RUN_STEPS} SELECT * FROM appended"

FILE_OUTCOMES = f"""
WITH {RUN_STEPS}
SELECT TIMESTAMP '2025-06-01 12:00:00' AS run_at, * FROM (
    SELECT 'ingest' AS stage, file_path AS file, j.status, controlno,
        coalesce(i.record_count, 0) AS records
    FROM judged_uploads j LEFT JOIN ingested i USING (file_path)
    UNION ALL
    SELECT 'load', staged_name, status, if(status = 'loaded', batch, NULL),
        if(status = 'loaded', record_count, 0)
    FROM judged_staged)"""


def _file_validation_sql(files: str, name: str) -> str:
    """Build a subquery of each file's ``name``, hash, record count, charge total and validity."""
    return f"""(
        SELECT {name}, sha256(content) AS new_hash, record_count, new_charge,
            record_count > 0 AND NOT malformed AND NOT repeats_name AND {HAS_INVOICE_COLUMNS}
                AND {name} NOT IN {find_files_with_invalid_amounts(files, name)} AS sound
        FROM {files} LEFT JOIN (
            SELECT {name}, {total(amount("chargeamount"))} AS new_charge
            FROM {explode_csv_records(files, name, ["chargeamount"])} GROUP BY ALL) USING ({name}))"""


_BATCHES = f"(SELECT controlno, {_BATCH_TOTALS} FROM invoice_facts GROUP BY ALL)"

RELOAD_CORRECTED_FILES = f"""
WITH uploads AS MATERIALIZED {parse_csv_files("landing_files")}
SELECT file_path, entry_controlno AS controlno, if(sound, 'replaced', 'rejected') AS status,
    coalesce(fact_rows, 0) AS rows_before, if(sound, record_count, rows_before) AS rows_after,
    coalesce(charge_total, 0) AS charge_before,
    if(sound, new_charge, charge_before) AS charge_after,
    if(sound, new_hash, entry_hash) AS filehash
FROM landing_files
JOIN {_file_validation_sql("uploads", "file_path")} USING (file_path)
JOIN client_registry USING (client_name)
JOIN {LEDGER_ENTRIES} USING (client_id, file_name)
LEFT JOIN {_BATCHES} b ON b.controlno = entry_controlno
WHERE entry_hash <> new_hash"""

REPLAY_UNLOADED_BATCHES = f"""
WITH objects AS MATERIALIZED {parse_csv_files("raw_archive")}
SELECT controlno,
    CASE WHEN controlno <> entry_controlno THEN 'repeated_entry'
        WHEN raw_name IS NULL THEN 'not_archived'
        WHEN filehash <> new_hash THEN 'hash_mismatch'
        WHEN NOT sound THEN 'rejected' ELSE 'replayed' END AS status,
    if(status = 'replayed', record_count, 0) AS rows_loaded,
    if(status = 'replayed', new_charge, 0) AS charge_total
FROM control_ledger
JOIN client_registry r ON r.client_id = clientid
JOIN {LEDGER_ENTRIES} e ON e.client_id = clientid AND file_name = filename
LEFT JOIN {_file_validation_sql("objects", "raw_name")} ON raw_name = {RAW_NAME}
ANTI JOIN invoice_facts USING (controlno)"""

PURGE_DUPLICATE_BATCHES = f"""
SELECT controlno, clientid, filename, first(controlno) OVER same_bytes AS kept_controlno,
    fact_rows AS rows_removed, charge_total AS charge_removed,
    first(fact_rows) OVER same_bytes AS kept_rows
FROM control_ledger JOIN {_BATCHES} USING (controlno)
WHERE filehash IS NOT NULL
WINDOW same_bytes AS (PARTITION BY clientid, filehash ORDER BY controlno)
QUALIFY controlno <> kept_controlno"""

STAMPED_FILES = f"""(
    SELECT staged_name, content, record_count, if(
        NOT malformed AND len(list_filter(names, lambda n: n = 'controlno')) = 1,
        {key(get_field("records[1]", "controlno"))}, NULL) AS controlno
    FROM {parse_csv_files("staged_files", utf8=True)})"""

PRUNE_STAGED_ZONE = f"""
SELECT staged_name, controlno,
    (ends_with(staged_name, '_' || filename) AND fact_rows = record_count) IS TRUE AS removed,
    octet_length(content) AS size_bytes
FROM {STAMPED_FILES}
LEFT JOIN control_ledger USING (controlno)
LEFT JOIN {_BATCHES} USING (controlno)"""

CONFORM_PARSED_LINES = f"""
WITH first_rows AS (
    FROM parsed_lines QUALIFY record_no = min(record_no) OVER (PARTITION BY staged_name)),
kept AS (
    SELECT min(staged_name) FROM first_rows ANTI JOIN invoice_facts USING (controlno)
    WHERE upper({trim("carrier")}) = 'FDX' AND controlno IS NOT NULL
        AND clientid IN (SELECT client_id FROM client_registry)
        AND staged_name NOT IN (SELECT staged_name FROM parsed_lines WHERE {HAS_INVALID_AMOUNT})
    GROUP BY controlno)
SELECT staged_name, record_no, controlno, clientid AS childid, {CLEANED_COLUMNS}
FROM parsed_lines WHERE staged_name IN (FROM kept)"""

UPSERT_INVOICE_TOTALS = f"""
SELECT childid, invoicenumber, currency, count(*) AS lines, {total("chargeamount")} AS charge_total,
    max(controlno) AS last_controlno,
    CASE count(staged_name) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
        ELSE 'updated' END AS action
FROM (FROM invoice_facts UNION ALL BY NAME FROM ({CONFORM_PARSED_LINES}))
GROUP BY childid, invoicenumber, currency"""

_FAILURE = """
SELECT staged_name, record_no, '@' AS column_name, '{}' AS reason, @::VARCHAR AS raw_value"""
QUARANTINE_BAD_LINES = " UNION ALL ".join(
    render_per_column(
        f"{_FAILURE.format(reason)} FROM parsed_lines WHERE {condition}",
        columns,
        " UNION ALL ",
    )
    for reason, columns, condition in [
        ("no_number", ["controlno"], "@ IS NULL"),
        (
            "unknown_client",
            ["clientid"],
            "NOT EXISTS (FROM client_registry WHERE client_id = @)",
        ),
        ("wrong_carrier", ["carrier"], f"upper({trim('@')}) IS DISTINCT FROM 'FDX'"),
        ("bad_amount", AMOUNT_COLUMNS, f"{amount('@')} IS NULL"),
        (
            "bad_date",
            ["invoicedate", "shipdate"],
            f"@ IS NOT NULL AND {day('@')} IS NULL",
        ),
    ]
)

CLEAN_AMOUNTS = f"""
SELECT *, {render_per_column("(@ IS NULL)::INT", AMOUNT_COLUMNS, " + ")} AS unreadable_amounts
FROM (
    SELECT staged_name, record_no, {render_per_column(amount("@") + " AS @", AMOUNT_COLUMNS)}
    FROM parsed_lines)"""

NULLIFY_TOKENS = f"""
SELECT staged_name, record_no, {render_per_column(f'if({is_missing_token("p.@")}, NULL, p.@) AS "@"', TEXT_COLUMNS)},
    {render_per_column(f"if({is_missing_token('p.@')}, 1, 0)", TEXT_COLUMNS, " + ")} AS nulled
FROM parsed_lines p"""

_TYPED = ("invoicedate", "shipdate", "pieces", "loadtimestamp")
COERCE_TARGET_TYPES = rf"""
SELECT * EXCLUDE ({render_per_column("new_@", _TYPED)}) REPLACE ({render_per_column("new_@ AS @", _TYPED)}),
    concat_ws('|', {render_per_column("if(t.@ IS NOT NULL AND new_@ IS NULL, '@', NULL)", _TYPED)})
        AS failed_columns
FROM (
    SELECT *, {day("invoicedate")} AS new_invoicedate, {day("shipdate")} AS new_shipdate,
        if(regexp_full_match({trim("pieces")}, '[+-]?\d+(\.0+)?'),
            try_cast({trim("pieces")} AS INT), NULL) AS new_pieces,
        if(regexp_full_match(loadtimestamp, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3])(:[0-5]\d){{2}}')
                AND {day("loadtimestamp[:10]")} IS NOT NULL,
            try_cast(loadtimestamp AS TIMESTAMP), NULL) AS new_loadtimestamp
    FROM invoice_facts) t"""

PUBLISH_MONTHLY_FACTS = f"""
SELECT {month("invoicedate")} AS invoice_month, childid, currency, count(*) AS fact_rows,
    count(DISTINCT controlno) AS batches, {total("chargeamount")} AS charge_total
FROM invoice_facts GROUP BY 1, 2, 3"""
