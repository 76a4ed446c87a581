"""Check reports and previews on small synthetic datasets against hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import entry, fact_row, parsed_file, to_sorted_tuples


def make_facts(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [
        fact_row(**defaults) | dict(zip(columns.split(), row, strict=True))
        for row in rows
    ]


def test_credit_matching(ask):
    facts = make_facts(
        "chargecategory trackingnumber invoicenumber invoicedate chargeamount",
        ("FREIGHT", "T", "old", "2025-01-01", 99.0),
        ("FREIGHT", "T", "A", "2025-01-10", 5.0),
        ("FREIGHT", "T", None, "2025-01-10", 7.0),
        ("FREIGHT", "T", "C", "01/10/2025", 7.0),
        ("FREIGHT", "T", "B", "20250110", 7.0),
        ("FREIGHT", "T", "later", "2025-01-21", 50.0),
        ("FUEL", "T", "fuel", "2025-01-15", 50.0),
        ("FREIGHT", None, "untracked", "2025-01-01", 1.0),
        ("CREDIT", "T", "1", "2025-01-20", -3.0),
        ("CREDIT", "T", "2", "2025-01-10", 3.0),
        ("CREDIT", "T", "3", "2024-12-31", 3.0),
        ("CREDIT", "T", "4", "2025-02-30", 3.0),
        ("CREDIT", None, "5", "2025-01-20", 3.0),
        childid=11,
        currency="USD",
    )
    assert sorted(
        row[3:] for row in to_sorted_tuples(ask("credit_matching", invoice_facts=facts))
    ) == [
        ("1", date(2025, 1, 20), 3, "B", 7, 10),
        ("2", date(2025, 1, 10), 3, "B", 7, 0),
        ("3", date(2024, 12, 31), 3, None, None, None),
        ("4", None, 3, None, None, None),
        ("5", date(2025, 1, 20), 3, None, None, None),
    ]


def test_discount_audit(ask):
    valid_row = fact_row(
        chargecategory="FREIGHT", freightamt=200.0, billednetfreightcharge=170.0
    )
    valid_row |= {"voldiscamt": -20.0, "autodiscamt": 10.0}
    valid_row |= {"billeddiscountamt": -30.0, "billeddiscountpct": 15.0}
    overrides_by_case = {
        "at the limits": {"perfpriceamt": 0.01, "billednetfreightcharge": 170.01},
        "percent at the limit": {"billeddiscountpct": -15.01},
        "not freight": {"chargecategory": "freight", "billeddiscountpct": 1.0},
        "no price": {"freightamt": 0.0},
        "discount": {"earneddiscamt": -0.0101},
        "net": {"billednetfreightcharge": 169.9899},
        "percent": {"billeddiscountpct": 15.0101},
    }
    facts = [
        valid_row | overrides | {"invoicenumber": name}
        for name, overrides in overrides_by_case.items()
    ]
    result_df = ask("discount_audit", invoice_facts=facts)
    assert to_sorted_tuples(
        result_df, "invoicenumber", "discount_gap", "net_gap", "percent_wrong"
    ) == [
        ("discount", Decimal("-0.0101"), 0, False),
        ("net", 0, Decimal("-0.0101"), False),
        ("percent", 0, 0, True),
    ]


def test_billing_lag(ask):
    lags = [-1, *range(0, 17), 30, 31, 4000]
    ship_dates = [(str(date(2025, 3, 5) - timedelta(days=lag)),) for lag in lags] + [
        ("never",)
    ]
    facts = make_facts(
        "shipdate", *ship_dates, chargecategory="FREIGHT", invoicedate="03/05/2025"
    )
    assert to_sorted_tuples(ask("billing_lag", invoice_facts=facts)) == [
        (None, date(2025, 3, 1), 21, 9, 31, 4000, 2, 1)
    ]


def test_duplicate_billing(ask):
    facts = make_facts(
        "trackingnumber invoicenumber invoicedate chargeamount",
        ("T", "A", None, 2.5),
        ("T", "C", "2025-01-01", 2.5),
        ("T", "B", "20250101", 2.5),
        ("T", "B", "20250101", 2.5),
        ("T", "D", "2024-01-01", 2.5001),
        ("T", None, "2024-01-01", 2.5),
        ("U", "A", None, 1.0),
        ("U", "A", None, 1.0),
        ("V", "A", None, 0.0),
        ("V", "B", None, 0.0),
        chargecategory="FREIGHT",
    )
    assert to_sorted_tuples(ask("duplicate_billing", invoice_facts=facts)) == [
        (None, "T", None, 2.5, 3, 4, "B", 5)
    ]


def test_invoice_totals(ask):
    facts = make_facts(
        "currency controlno trackingnumber invoicedate chargeamount",
        ("USD", 1, "T", "2025-01-02", 0.1),
        ("USD", 1, "T", "12/31/2024", 0.2),
        ("USD", 2, None, "1899-01-01", -1.0),
        (None, None, None, None, 0.0),
    )
    assert [
        row[2:] for row in to_sorted_tuples(ask("invoice_totals", invoice_facts=facts))
    ] == [
        ("USD", date(2024, 12, 31), 3, 1, 2, Decimal("0.3"), -1, Decimal("-0.7")),
        (None, None, 1, 0, 0, 0, 0, 0),
    ]


def test_latest_invoice_lines(ask):
    keys = [("A", 1), ("A", 2), ("A", 2), ("A", None), ("B", 1), (None, 1), (None, 2)]
    facts = make_facts("invoicenumber controlno", *keys, childid=11)
    result_df = ask("latest_invoice_lines", invoice_facts=facts)
    assert to_sorted_tuples(result_df, "invoicenumber", "controlno", "versions") == [
        ("A", 2, 2),
        ("A", 2, 2),
        ("A", None, None),
        ("B", 1, 1),
        (None, 1, None),
        (None, 2, None),
    ]


def test_shipment_costs(ask):
    categories = [
        "FREIGHT",
        "FUEL",
        "ACCESSORIAL",
        "TAX",
        "ADJUSTMENT",
        "CREDIT",
        "tax",
        None,
    ]
    lines = [
        (category, float(2**i), category and category[0])
        for i, category in enumerate(categories)
    ]
    columns = "chargecategory chargeamount invoicenumber"
    facts = make_facts(columns, *lines, trackingnumber="T", shipdate="20250101") + [
        fact_row()
    ]
    assert to_sorted_tuples(ask("shipment_costs", invoice_facts=facts)) == [
        (None, "T", None, 8, 5, date(2025, 1, 1), 1, 2, 4, 8, 16, 32, 192, 255)
    ]


def test_monthly_spend_rollup(ask):
    facts = make_facts(
        "invoicedate servicetypecode trackingnumber billeddiscountamt",
        ("2025-01-31", "G", "T", -1.0),
        ("2025-01-01", None, "T", 1.0),
        ("soon", None, None, 1.0),
        chargeamount=2.0,
        freightamt=3.0,
    )
    result_df = ask("monthly_spend_rollup", invoice_facts=facts).drop(
        "currency", "childid"
    )
    january = date(2025, 1, 1)
    assert to_sorted_tuples(result_df) == [
        ("client", None, None, 3, 1, 6, 9, 3),
        ("currency", None, None, 3, 1, 6, 9, 3),
        ("month", january, None, 2, 1, 4, 6, 2),
        ("month", None, None, 1, 0, 2, 3, 1),
        ("service", january, "G", 1, 1, 2, 3, 1),
        ("service", january, None, 1, 1, 2, 3, 1),
        ("service", None, None, 1, 0, 2, 3, 1),
    ]


def test_monthly_spend_rollup_counts_distinct_shipments_per_group(ask):
    facts = make_facts(
        "currency childid invoicedate servicetypecode trackingnumber",
        ("USD", 11, "2025-01-01", "A", "T"),
        ("USD", 11, "01/02/2025", "A", "T"),
        ("USD", 11, "2025-01-03", "B", "T"),
        ("USD", 11, "2025-02-01", "A", "T"),
        ("USD", 11, "2025-02-01", "A", ""),
        ("USD", None, "2025-02-01", "A", "T"),
        (None, None, None, None, "T"),
        ("EUR", 11, "2025-01-01", "A", None),
    )
    result_df = ask("monthly_spend_rollup", invoice_facts=facts * 2)
    group_keys = (
        "grain",
        "currency",
        "childid",
        "month(invoice_month)",
        "servicetypecode",
    )
    assert to_sorted_tuples(result_df, *group_keys, "lines", "shipments") == [
        ("client", "EUR", 11, None, None, 2, 0),
        ("client", "USD", 11, None, None, 10, 2),
        ("client", "USD", None, None, None, 2, 1),
        ("client", None, None, None, None, 2, 1),
        ("currency", "EUR", None, None, None, 2, 0),
        ("currency", "USD", None, None, None, 12, 2),
        ("currency", None, None, None, None, 2, 1),
        ("month", "EUR", 11, 1, None, 2, 0),
        ("month", "USD", 11, 1, None, 6, 1),
        ("month", "USD", 11, 2, None, 4, 2),
        ("month", "USD", None, 2, None, 2, 1),
        ("month", None, None, None, None, 2, 1),
        ("service", "EUR", 11, 1, "A", 2, 0),
        ("service", "USD", 11, 1, "A", 4, 1),
        ("service", "USD", 11, 1, "B", 2, 1),
        ("service", "USD", 11, 2, "A", 4, 2),
        ("service", "USD", None, 2, "A", 2, 1),
        ("service", None, None, None, None, 2, 1),
    ]
    assert ask("monthly_spend_rollup").isEmpty()


def test_top_lanes(ask):
    lanes = [
        (" z\t", 1.0),
        ("Z", 1.0),
        (None, 2.0),
        *((state, 1.0) for state in "jihgfedcba"),
    ]
    result_df = ask(
        "top_lanes", invoice_facts=make_facts("shipperstate chargeamount", *lanes)
    )
    assert to_sorted_tuples(
        result_df, "lane_rank", "shipperstate", "lines", "charge_total"
    ) == [
        (1, "Z", 2, 2),
        (2, None, 1, 2),
        *((rank, state, 1, 1) for rank, state in enumerate("ABCDEFGH", start=3)),
    ]


def test_heavy_accounts(ask):
    accounts = [("7",)] * 1995 + [("007",)] * 4 + [("rare",), (None,), (None,)]
    result_df = ask(
        "heavy_accounts", invoice_facts=make_facts("accountnumber", *accounts)
    )
    assert to_sorted_tuples(result_df) == [("007", 4, 2000), ("7", 1995, 2000)]


def test_screen_known_shipments(ask):
    lines = parsed_file(
        "a", 1, *({"trackingnumber": number} for number in ("T", "T", "t", None))
    )
    existing_facts = [
        fact_row(trackingnumber="T"),
        fact_row(trackingnumber="T"),
        fact_row(),
    ]
    result_df = ask(
        "screen_known_shipments", parsed_lines=lines, invoice_facts=existing_facts
    )
    assert to_sorted_tuples(result_df) == [("T", 2, True), ("t", 1, False)]


def test_near_duplicate_batches(ask):
    batches = {
        1: "abcdefgh",
        2: "hhgfedcba",
        3: "abcdefgxy",
        4: "abcdz",
        None: "abcdefgh",
    }
    lines = [
        (controlno, shipment)
        for controlno, shipments in batches.items()
        for shipment in [*shipments, None]
    ]
    facts = make_facts("controlno trackingnumber", *lines)
    assert to_sorted_tuples(ask("near_duplicate_batches", invoice_facts=facts)) == [
        (1, 2, 1.0),
        (1, 3, 0.7),
        (2, 3, 0.7),
    ]


def test_linked_invoice_groups(ask):
    facts = make_facts(
        "childid invoicenumber trackingnumber",
        *[
            (11, "b", "T"),
            (11, "a", "T"),
            (11, "a", "U"),
            (11, "Z", "U"),
            (11, "Z", None),
        ],
        *[(11, "c", None), (12, "A", "T"), (11, None, "T")],
    )
    assert to_sorted_tuples(ask("linked_invoice_groups", invoice_facts=facts)) == [
        (11, "Z", "Z", 3, 2),
        (11, "a", "Z", 3, 2),
        (11, "b", "Z", 3, 2),
        (11, "c", "c", 1, 0),
        (12, "A", "A", 1, 1),
    ]


def test_resent_batch_families(ask):
    ledger = [entry(4, "a"), entry(2, "a", filehash="h"), entry(3, "b", filehash="h")]
    ledger += [entry(1, "c"), entry(5, "d"), entry(6, "a", clientid=12, filehash="h")]
    invoices = [(3, "I"), (1, "I"), (6, "I"), (4, None), (5, None), (9, "I")]
    facts = make_facts("controlno invoicenumber", *invoices)
    assert to_sorted_tuples(
        ask("resent_batch_families", control_ledger=ledger, invoice_facts=facts)
    ) == [
        *((controlno, 11, 1, 4, 4) for controlno in range(1, 5)),
        (5, 11, 5, 5, 1),
        (6, 12, 6, 6, 1),
    ]


def test_conform_parsed_lines(ask):
    mismatched_record = {
        "controlno": 9,
        "clientid": None,
        "carrier": "UPS",
        "chargeamount": "(1.00005)",
    }
    lines = [
        *parsed_file("a unreadable", 1, {}, {"freightamt": "-"}),
        *parsed_file(
            "b",
            1,
            {"carrier": " fdx", "chargeamount": "1E3", "zone": "NA"},
            mismatched_record,
        ),
        *parsed_file("c second", 1, {}),
        *parsed_file("d loaded", 2, {}),
        *parsed_file("e no carrier", 3, {"carrier": None}, {}),
        *parsed_file("f foreign", 4, {"clientid": 99}),
        *parsed_file("g no number", None, {}, {"controlno": 5}),
    ]
    result_df = ask(
        "conform_parsed_lines",
        parsed_lines=lines,
        invoice_facts=[fact_row(controlno=2)],
    )
    assert to_sorted_tuples(
        result_df, "staged_name", "controlno", "childid", "chargeamount", "zone"
    ) == [
        ("b", 1, 11, 1000.0, "NA"),
        ("b", 9, None, 1.0001, None),
    ]


def test_nullify_tokens(ask):
    record = {"zone": "", "currency": "Null", "pieces": " NA", "shippercountry": "NA"}
    result_df = ask(
        "nullify_tokens",
        parsed_lines=parsed_file("a", 1, record | {"freightamt": "NA"}),
    )
    assert to_sorted_tuples(result_df, *record, "nulled") == [
        (None, "Null", " NA", None, 2)
    ]
