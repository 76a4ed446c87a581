"""Test each audit on a few synthetic rows against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

from tests.support import (
    FIXED_NOW,
    charges_csv,
    entry,
    fact_row,
    invoice_csv,
    parsed_file,
    staged_file,
    to_sorted_tuples,
    upload,
)


def archived(name: str, content: bytes) -> dict:
    return {"raw_name": name, "archived_at": FIXED_NOW, "content": content}


def make_facts_for_batches(*control_numbers) -> list[dict]:
    return [
        fact_row(controlno=number, childid=11, chargeamount=0.1)
        for number in control_numbers
    ]


def test_ledger_times_utc(ask):
    cases = [
        ("2024-03-10 01:59:59", "2024-03-10 06:59:59", "normal"),
        ("2024-03-10 02:00:00", "2024-03-10 07:00:00", "skipped"),
        ("2024-03-10 02:30:00", "2024-03-10 07:30:00", "skipped"),
        ("2024-03-10 03:00:00", "2024-03-10 07:00:00", "normal"),
        ("2024-11-03 01:00:00", "2024-11-03 05:00:00", "repeated"),
        ("2024-11-03 01:30:00", "2024-11-03 05:30:00", "repeated"),
        ("2024-11-03 02:00:00", "2024-11-03 07:00:00", "normal"),
        ("2025-06-01 08:00:00", "2025-06-01 12:00:00", "normal"),
    ]
    local_times = (datetime.fromisoformat(local) for local, _, _ in cases)
    ledger = [
        entry(number, "a", loadtimestamp=time)
        for number, time in enumerate(local_times)
    ]
    result_df = ask("ledger_times_utc", control_ledger=ledger)
    assert (
        to_sorted_tuples(
            result_df, "string(loadtimestamp)", "string(utc_time)", "time_kind"
        )
        == cases
    )


def test_control_number_gaps(ask):
    ledger = [entry(number, "a") for number in (-2, 0, 1, 10**15)]
    facts = make_facts_for_batches(-3, 0, 2, 2, 10**15 - 1, 10**15, 10**15 + 1, None)
    assert to_sorted_tuples(
        ask("control_number_gaps", control_ledger=ledger, invoice_facts=facts)
    ) == [
        (-1, -1, 1, 0, 0),
        (2, 10**15 - 1, 10**15 - 2, 2, 3),
    ]


def test_batch_reconciliation(ask):
    ledger = [
        entry(n, "a", recordcount=count)
        for n, count in enumerate([None, 0, 1, 1, 2, 1])
    ]
    facts = make_facts_for_batches(2, 4, 5, 5, 5, 6, None)
    result_df = ask("batch_reconciliation", control_ledger=ledger, invoice_facts=facts)
    assert to_sorted_tuples(
        result_df, "controlno", "fact_rows", "charge_total", "status"
    ) == [
        (0, 0, 0, "no_count"),
        (1, 0, 0, "matched"),
        (2, 1, Decimal("0.1"), "matched"),
        (3, 0, 0, "not_loaded"),
        (4, 1, Decimal("0.1"), "short"),
        (5, 3, Decimal("0.3"), "over"),
        (6, 1, Decimal("0.1"), "no_entry"),
        (None, 1, Decimal("0.1"), "no_entry"),
    ]


def test_file_lineage(ask):
    staged_names = [
        f"zeta_transformed_{ts}_a" for ts in ("20250101_000000", "20250102_000000", "1")
    ]
    uploads = [
        upload("Zeta", "a", b""),
        upload("zeta", "b", b""),
        upload("Acme", "a", b""),
    ]
    result_df = ask(
        "file_lineage",
        landing_files=uploads,
        raw_archive=[archived(name, b"") for name in ("zeta_a", "zeta_A", "Zeta_c")],
        staged_files=[staged_file(name, 1) for name in staged_names],
        control_ledger=[entry(7, "a"), entry(5, "a"), entry(9, "a", clientid=99)],
        invoice_facts=make_facts_for_batches(5, 7, 7, 9),
    )
    assert to_sorted_tuples(result_df) == [
        (11, "A", False, True, 0, 0, None, 0),
        (11, "a", True, True, 2, 2, 5, 3),
        (12, "a", True, False, 0, 0, None, 0),
    ]


def test_control_number_conflicts(ask):
    control_numbers = {"a": "1.0", "b": 1, "c": 3, "d": 2, "e": "x"}
    prefix = "zeta_transformed_20250101_000000_"
    staged = [
        staged_file(prefix + name, number, {})
        for name, number in control_numbers.items()
    ]
    ledger = [entry(1, "a"), entry(2, "b")]
    result_df = ask(
        "control_number_conflicts", staged_files=staged, control_ledger=ledger
    )
    assert [row[1:] for row in to_sorted_tuples(result_df)] == [
        (1, 1, "a", 2, "agrees"),
        (1, 2, "a", 2, "conflict"),
        (3, None, None, 1, "unknown_number"),
        (2, None, "b", 1, "no_entry"),
    ]


def test_foreign_rows_audit(ask):
    keys = [(1, 11), (1, 12), (1, 12), (1, 99), (1, None), (2, 12), (None, 12)]
    facts = [
        fact_row(controlno=number, childid=client, chargeamount=2.0)
        for number, client in keys
    ]
    result_df = ask(
        "foreign_rows_audit", control_ledger=[entry(1, "a")], invoice_facts=facts
    )
    assert to_sorted_tuples(result_df) == [
        (1, 12, 11, True, 2, 5, 4),
        (1, 99, 11, False, 1, 5, 2),
        (1, None, 11, False, 1, 5, 2),
    ]


def test_daily_feed_volumes(ask):
    loads = [(11, 1, 5), (11, 1, None), (11, 3, 2), (12, 8, 1), (99, 20, 1)]
    ledger = [
        entry(
            number,
            "a",
            clientid=client,
            loadtimestamp=datetime(2025, 1, day, 23),
            recordcount=n,
        )
        for number, (client, day, n) in enumerate(loads)
    ]
    expected = [
        (11, 1, 2, 5, 5, 0),
        (11, 2, 0, 0, 5, 1),
        (11, 3, 1, 2, 7, 0),
        *((11, day, 0, 0, 7, day - 3) for day in range(4, 8)),
        (11, 8, 0, 0, 2, 5),
        (12, 8, 1, 1, 1, 0),
    ]
    assert to_sorted_tuples(ask("daily_feed_volumes", control_ledger=ledger)) == [
        (client, date(2025, 1, day), *metrics) for client, day, *metrics in expected
    ]


def test_unusual_batch_sizes(ask):
    counts = [10, 1000, None, 10, 50, 2, 51, 1, 10]
    ledger = [
        entry(number, "a", recordcount=count) for number, count in enumerate(counts)
    ]
    assert to_sorted_tuples(ask("unusual_batch_sizes", control_ledger=ledger)) == [
        (6, 11, 51, 10, "high"),
        (7, 11, 1, 10, "low"),
    ]


def test_archive_integrity_audit(ask):
    valid_csv, malformed_csv = b"h\n1\n1\n", b'"h'
    digest = sha256(valid_csv).hexdigest()
    ledger = [
        entry(1, "b", filehash="other"),
        entry(2, "c"),
        entry(3, "d", recordcount=1),
        entry(4, "e", recordcount=2),
        entry(5, "f", recordcount=2, filehash=digest),
        entry(6, "f", filehash="later"),
    ]
    objects = [
        archived(f"zeta_{name}", malformed_csv if name == "c" else valid_csv)
        for name in "abcdef"
    ]
    result_df = ask(
        "archive_integrity_audit", raw_archive=objects, control_ledger=ledger
    )
    assert to_sorted_tuples(result_df, "controlno", "actual_records", "status") == [
        (1, 2, "hash_mismatch"),
        (2, None, "malformed_csv"),
        (3, 2, "count_mismatch"),
        (4, 2, "unverified"),
        (5, 2, "intact"),
        (None, 2, "no_entry"),
    ]


def test_verify_loaded_values(ask):
    duplicate_charges = charges_csv("$0.10", "0.1")
    contents = {
        "a": duplicate_charges,
        "b": invoice_csv(
            {"chargeamount": "0.1"}, {"chargeamount": "0.1", "zone": "NA"}
        ),
        "c": charges_csv("0.1", "5"),
        "d": duplicate_charges,
        "e": charges_csv("1-"),
    }
    ledger = [entry(number, name) for number, name in enumerate("abc", start=1)]
    ledger += [
        entry(4, "d", filehash="other"),
        entry(5, "e"),
        entry(6, "gone"),
        entry(7, "a"),
    ]
    ledger += [entry(8, "a", clientid=99), entry(9, "never loaded")]
    result_df = ask(
        "verify_loaded_values",
        control_ledger=ledger,
        raw_archive=[
            archived(f"zeta_{name}", content) for name, content in contents.items()
        ],
        invoice_facts=make_facts_for_batches(
            1, 1, 2, 2, 3, 4, 5, 6, 7, 7, 7, 8, 10, None
        ),
    )
    null_metrics = (None,) * 4
    assert to_sorted_tuples(result_df) == [
        (1, "verified", 2, 0, 0, 0),
        (2, "differs", 1, 1, 1, 0),
        (3, "differs", 1, 1, 0, -5),
        (4, "hash_mismatch", *null_metrics),
        (5, "rejected", *null_metrics),
        (6, "not_archived", *null_metrics),
        (7, "differs", 2, 0, 1, Decimal("0.1")),
        (8, "not_archived", *null_metrics),
    ]


def test_corrected_file_diff(ask):
    old = b"zone,pieces\n1,\n1,\n2,5\n"
    new = {
        "a": b'x,Pieces,ZONE\r\nx,5,"2"\r\nx,,1\r\nx,,3\r\nx,,3',
        "b": b"zone,zone\n",
        "c": old,
    }
    result_df = ask(
        "corrected_file_diff",
        landing_files=[upload("Other", name, content) for name, content in new.items()],
        raw_archive=[archived(f"other_{name}", old) for name in new],
    )
    assert [row[1:] for row in to_sorted_tuples(result_df)] == [
        (True, 2, 2, 1),
        (False, None, None, None),
    ]


def test_encoding_audit(ask):
    contents = [
        b"",
        b"ab",
        b"\xe9a",
        b"\xc0\x80",
        "é€a".encode(),
        "é".encode("utf-8-sig"),
    ]
    files = [upload("Zeta", str(i), content) for i, content in enumerate(contents)]
    assert [
        row[1:] for row in to_sorted_tuples(ask("encoding_audit", landing_files=files))
    ] == [
        (0, 0, "empty", 0),
        (2, 0, "ascii", 0),
        (2, 1, "latin1", 0),
        (2, 2, "latin1", 0),
        (6, 5, "utf8", 2),
        (5, 5, "utf8_bom", 1),
    ]


def test_ragged_records(ask):
    file = upload("Zeta", "a", b'a,b\n"1,\n1",2\n\n1\n1,2,\n1,"2,\n3')
    assert [
        row[1:] for row in to_sorted_tuples(ask("ragged_records", landing_files=[file]))
    ] == [
        (2, 2, 1, "too_short"),
        (3, 2, 3, "too_long"),
        (4, 2, 2, "open_quote"),
    ]


def test_read_landing_records(ask):
    contents = [
        b'\xef\xbb\xbf ZONE ,x,pieces\r007,x," ""a"",\n\xe9"\n\n,,\nNA',
        b"zone\n1,2",
    ]
    files = [upload("Zeta", str(i), content) for i, content in enumerate(contents)]
    result_df = ask("read_landing_records", landing_files=files)
    assert to_sorted_tuples(result_df, "record_no", "zone", "pieces", "currency") == [
        (1, "007", ' "a",\né', None),
        (2, None, None, None),
        (3, "NA", None, None),
    ]


def test_staged_header_report(ask):
    file = {"staged_name": "a", "content": b"ClientID, Zone,x,childid,B,x\n"}
    (report,) = ask("staged_header_report", staged_files=[file]).collect()
    assert report[1:4] == (6, "childid|zone|x|childid|b|x", "carrier|controlno")
    assert report.missing_invoice.startswith("accountnumber|autodiscamt|")
    assert report.missing_invoice.endswith("|voldiscamt|weightunit")
    assert (report.extra, report.repeated) == ("b|x", "childid|x")


def test_header_drift(ask):
    headers = [b"a,b", b' A ,"b"', b"", b"b,a", b"d,b,c,c"]
    files = [upload("Zeta", str(i), header) for i, header in enumerate(headers)]
    result_df = ask("header_drift", landing_files=[*files, upload("Acme", "9", b"z")])
    assert to_sorted_tuples(
        result_df, "file_path", "previous_file", "added", "removed"
    ) == [
        ("Zeta/uploads/3", "1", "", ""),
        ("Zeta/uploads/4", "3", "c|d", "a"),
    ]


def test_header_name_suggestions(ask):
    earlier = FIXED_NOW - timedelta(days=1)
    files = [
        upload("Zeta", "a", b"Tracking Number,tracking number,zone,,zone123"),
        upload("Zeta", "b", b"TRACKING NUMBER,peices", earlier),
    ]
    assert to_sorted_tuples(ask("header_name_suggestions", landing_files=files)) == [
        ("Zeta", "peices", 1, earlier, "pieces", 2),
        ("Zeta", "tracking number", 2, earlier, "trackingnumber", 1),
        ("Zeta", "zone123", 1, FIXED_NOW, None, None),
    ]


def test_infer_column_types(ask):
    lines = parsed_file(
        "a",
        1,
        {
            "zone": " 07",
            "pieces": "007",
            "bundleno": "01",
            "currency": "NA",
            "freightamt": ".5",
        },
        {"zone": "-0", "pieces": "N/A", "bundleno": "x", "freightamt": "1E3"},
    )
    actual = {
        row[1]: row[2:]
        for row in to_sorted_tuples(ask("infer_column_types", parsed_lines=lines))
    }
    assert [
        actual[name]
        for name in ("zone", "pieces", "bundleno", "currency", "freightamt")
    ] == [
        ("integer", 0, 1),
        ("float", 1, 1),
        ("text", 0, 0),
        ("empty", 2, 0),
        ("float", 0, 0),
    ]


def test_amount_cleaning_audit(ask):
    amounts = [
        "N/A",
        None,
        "12.50-",
        "1E3",
        "free",
        "-.5",
        "(12.50)",
        "5 CR",
        "1.234,56",
        "$1,234",
    ]
    lines = parsed_file("a", 1, *({"chargeamount": amount} for amount in amounts))
    result_df = ask("amount_cleaning_audit", parsed_lines=lines).filter(
        "column_name = 'chargeamount'"
    )
    assert to_sorted_tuples(result_df, "kind", "value_count", "files", "example") == [
        ("decimal_comma", 1, 1, "1.234,56"),
        ("decorated", 1, 1, "$1,234"),
        ("exponent", 1, 1, "1E3"),
        ("lost_sign", 2, 1, "(12.50)"),
        ("missing", 2, 1, "N/A"),
        ("no_digits", 1, 1, "free"),
        ("plain", 1, 1, "-.5"),
        ("unreadable", 1, 1, "12.50-"),
    ]


def test_fact_column_profile(ask):
    facts = [fact_row(zone=zone) for zone in ("b", "b", "NA", "NA", "ééé", None)]
    result_df = ask("fact_column_profile", invoice_facts=facts)
    assert to_sorted_tuples(result_df.filter("column_name IN ('pieces', 'zone')")) == [
        (None, "pieces", 6, 6, 0, 0, None, None, 0),
        (None, "zone", 6, 1, 2, 3, 3, "NA", 2),
    ]


def test_diagnose_uploads(ask):
    files = [
        upload("Zeta", "transformed", b"ClientID,a,A\n1,2,3,4"),
        upload("X", "b", b"a\n1"),
    ]
    result_df = ask(
        "diagnose_uploads",
        landing_files=files,
        raw_archive=[archived("zeta_transformed", b"")],
        control_ledger=[entry(4, "transformed", filehash="other")],
    )
    checks = [
        "has_skipped_prefix",
        "archived",
        "has_reserved_column",
        "repeats_name",
        "malformed",
    ]
    assert to_sorted_tuples(
        result_df, "client_id", "entry_controlno", "differs_from_entry", *checks
    ) == [
        (11, 4, *[True] * 6),
        (None, None, *[False] * 6),
    ]


def test_diagnose_staged_files_and_read_staged_csv(ask):
    record = {"clientid": 99, "carrier": " ups", "freightamt": "1-"}
    invalid_file = staged_file("ClientA", "1.0", record, columns=["freightamt"])
    files = [invalid_file, staged_file(".csv", 2, {})]
    tables = {
        "control_ledger": [entry(1, "ClientA")],
        "invoice_facts": make_facts_for_batches(1),
    }
    result_df = ask("diagnose_staged_files", staged_files=files, **tables)
    checks = [
        "NOT has_suffix",
        "has_denied_token",
        "in_ledger",
        "NOT registered",
        "loaded",
    ]
    checks += ["lacks_invoice_column", "has_bad_amount"]
    assert to_sorted_tuples(result_df, "controlno", "carrier", *checks) == [
        (1, "UPS", *[True] * 7),
        (2, "FDX", *[False] * 7),
    ]
    records_df = ask("read_staged_csv", staged_files=files)
    assert to_sorted_tuples(
        records_df, "controlno", "childid", "carrier", "freightamt"
    ) == [
        ("1.0", "99", " ups", "1-"),
        ("2", "11", "FDX", None),
    ]


def test_next_control_number(ask):
    assert to_sorted_tuples(ask("next_control_number")) == [(1000,)]
    assert to_sorted_tuples(
        ask("next_control_number", control_ledger=[entry(7, "a")])
    ) == [(8,)]
