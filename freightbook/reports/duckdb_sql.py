"""DuckDB reference queries that define the expected report results for the tests."""

from freightbook.functions.duckdb_sql import (
    day,
    render_per_column,
    to_money,
    month,
    total,
    trim,
)

_CATEGORIES = ("freight", "fuel", "accessorial", "tax", "adjustment", "credit")
_LANE = ("shippercountry", "shipperstate", "recipientcountry", "recipientstate")
_DISCOUNTS = ("voldiscamt", "earneddiscamt", "autodiscamt", "perfpriceamt")

INVOICE_TOTALS = f"""
SELECT childid, invoicenumber, currency, min({day("invoicedate")}) AS invoice_date,
    count(*) AS lines, count(DISTINCT trackingnumber) AS shipments,
    count(DISTINCT controlno) AS batches,
    {total("chargeamount", "chargeamount > 0")} AS debit_total,
    {total("chargeamount", "chargeamount < 0")} AS credit_total,
    {total("chargeamount")} AS charge_total
FROM invoice_facts GROUP BY 1, 2, 3"""

LATEST_INVOICE_LINES = """
SELECT *, if(childid IS NULL OR invoicenumber IS NULL OR controlno IS NULL,
    NULL, count(DISTINCT controlno) OVER invoice) AS versions
FROM invoice_facts
WINDOW invoice AS (PARTITION BY childid, invoicenumber)
QUALIFY versions IS NULL OR controlno = max(controlno) OVER invoice"""

SHIPMENT_COSTS = f"""
SELECT * EXCLUDE (charge_total), charge_total - {render_per_column("@", _CATEGORIES, " - ")} AS uncategorized,
    charge_total
FROM (
    SELECT childid, trackingnumber, currency, count(*) AS lines,
        count(DISTINCT invoicenumber) AS invoices, min({day("shipdate")}) AS ship_date,
        {render_per_column(total("chargeamount", "chargecategory = upper('@')") + " AS @", _CATEGORIES)},
        {total("chargeamount")} AS charge_total
    FROM invoice_facts WHERE trackingnumber IS NOT NULL GROUP BY 1, 2, 3)"""

MONTHLY_SPEND_ROLLUP = f"""
SELECT ['service', 'month', 'client', 'currency'][
        1 + bit_count(grouping(childid, invoice_month, servicetypecode))] AS grain,
    currency, childid, invoice_month, servicetypecode, count(*) AS lines,
    count(DISTINCT trackingnumber) AS shipments, {total("chargeamount")} AS charge_total,
    {total("freightamt")} AS list_total, {total("abs(billeddiscountamt)")} AS discount_total
FROM (SELECT *, {month("invoicedate")} AS invoice_month FROM invoice_facts)
GROUP BY currency, ROLLUP (childid, invoice_month, servicetypecode)"""

TOP_LANES = f"""
SELECT childid, currency, (row_number() OVER (
        PARTITION BY childid, currency ORDER BY charge_total DESC, {render_per_column("@ NULLS LAST", _LANE)}
    ))::INT AS lane_rank, {render_per_column("@", _LANE)}, lines, charge_total
FROM (
    SELECT childid, currency, {render_per_column(f"upper({trim('f.@')}) AS @", _LANE)}, count(*) AS lines,
        {total("chargeamount")} AS charge_total
    FROM invoice_facts f GROUP BY 1, 2, 3, 4, 5, 6)
QUALIFY lane_rank <= 10"""

DUPLICATE_BILLING = f"""
SELECT *, amount * (invoices - 1) AS overbilled
FROM (
    SELECT childid, trackingnumber, currency, {to_money("chargeamount")} AS amount,
        count(DISTINCT invoicenumber) AS invoices, count(*) AS lines,
        first(invoicenumber ORDER BY {day("invoicedate")} NULLS LAST, invoicenumber)
            AS first_invoice
    FROM invoice_facts
    WHERE chargecategory = 'FREIGHT' AND chargeamount > 0
        AND trackingnumber IS NOT NULL AND invoicenumber IS NOT NULL
    GROUP BY 1, 2, 3, 4)
WHERE invoices > 1"""

DISCOUNT_AUDIT = f"""
SELECT controlno, childid, invoicenumber, trackingnumber,
    d - {render_per_column(to_money("abs(@)"), _DISCOUNTS, " - ")} AS discount_gap,
    {to_money("billednetfreightcharge")} - f + d AS net_gap,
    abs({to_money("abs(billeddiscountpct)")} * f - 100 * d) > 0.01 * f AS percent_wrong
FROM (
    SELECT *, {to_money("abs(billeddiscountamt)")} AS d, {to_money("freightamt")} AS f
    FROM invoice_facts WHERE chargecategory = 'FREIGHT' AND freightamt > 0)
WHERE abs(discount_gap) > 0.01 OR abs(net_gap) > 0.01 OR percent_wrong"""

CREDIT_MATCHING = f"""
WITH dated AS MATERIALIZED (
    SELECT *, row_number() OVER () AS line, {day("invoicedate")} AS billed FROM invoice_facts)
SELECT c.controlno, c.childid, c.trackingnumber, c.invoicenumber, c.billed AS credit_date,
    {to_money("abs(c.chargeamount)")} AS credit_amount, f.invoicenumber AS charge_invoice,
    {to_money("f.chargeamount")} AS charge_amount, (c.billed - f.billed)::INT AS days_to_credit
FROM (FROM dated WHERE chargecategory = 'CREDIT') c
LEFT JOIN (FROM dated WHERE chargecategory = 'FREIGHT') f
    ON f.childid = c.childid AND f.trackingnumber = c.trackingnumber AND f.currency = c.currency
    AND f.billed <= c.billed
QUALIFY 1 = row_number() OVER (
    PARTITION BY c.line ORDER BY f.billed DESC, f.chargeamount DESC, f.invoicenumber NULLS LAST)"""

BILLING_LAG = f"""
SELECT childid, invoice_month, count(*) AS lines,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(95 * count(*) + 99) // 100] AS p95_days, max(days) AS max_days,
    count(*) FILTER (WHERE days > 30) AS late_lines, count(*) FILTER (WHERE days < 0) AS early_lines
FROM (
    SELECT childid, {month("invoicedate")} AS invoice_month,
        ({day("invoicedate")} - {day("shipdate")})::INT AS days
    FROM invoice_facts WHERE chargecategory = 'FREIGHT')
WHERE days IS NOT NULL GROUP BY 1, 2"""

HEAVY_ACCOUNTS = """
SELECT accountnumber, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM invoice_facts WHERE accountnumber IS NOT NULL GROUP BY accountnumber
QUALIFY estimated_lines >= 0.002 * total_lines"""

SCREEN_KNOWN_SHIPMENTS = """
SELECT trackingnumber, count(*) AS lines,
    (trackingnumber IN (SELECT trackingnumber FROM invoice_facts)) IS TRUE AS maybe_loaded
FROM parsed_lines WHERE trackingnumber IS NOT NULL GROUP BY trackingnumber"""

NEAR_DUPLICATE_BATCHES = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY controlno) AS size
    FROM (
        SELECT DISTINCT controlno, invoicenumber, trackingnumber, chargedescription, chargeamount
        FROM invoice_facts WHERE controlno IS NOT NULL AND trackingnumber IS NOT NULL))
SELECT a.controlno AS controlno_a, b.controlno AS controlno_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b
    ON a.trackingnumber = b.trackingnumber AND a.chargeamount = b.chargeamount
    AND a.invoicenumber IS NOT DISTINCT FROM b.invoicenumber
    AND a.chargedescription IS NOT DISTINCT FROM b.chargedescription AND a.controlno < b.controlno
GROUP BY a.controlno, b.controlno, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))"""

LINKED_INVOICE_GROUPS = """
WITH RECURSIVE billed AS (
    SELECT DISTINCT childid, invoicenumber, trackingnumber FROM invoice_facts
    WHERE childid IS NOT NULL AND invoicenumber IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT childid, a.invoicenumber AS reached, b.invoicenumber AS neighbour
    FROM billed a JOIN billed b USING (childid, trackingnumber)),
reach AS (
    SELECT childid, invoicenumber, invoicenumber AS reached FROM billed
    UNION SELECT childid, invoicenumber, neighbour FROM reach JOIN links USING (childid, reached))
SELECT r.childid, r.invoicenumber, min(reached) AS group_invoice,
    count(DISTINCT reached) AS group_invoices, count(DISTINCT trackingnumber) AS group_shipments
FROM reach r JOIN billed b ON b.childid = r.childid AND b.invoicenumber = reached
GROUP BY 1, 2"""

RESENT_BATCH_FAMILIES = """
WITH RECURSIVE traits AS (
    SELECT controlno, clientid, 'name ' || filename AS trait FROM control_ledger
    UNION SELECT controlno, clientid, 'hash ' || filehash FROM control_ledger
    UNION SELECT controlno, clientid, 'invoice ' || invoicenumber
    FROM control_ledger JOIN invoice_facts USING (controlno)),
links AS MATERIALIZED (
    SELECT DISTINCT a.controlno AS reached, b.controlno AS neighbour
    FROM traits a JOIN traits b USING (clientid, trait)),
reach AS (
    SELECT controlno, clientid, controlno AS reached FROM control_ledger
    UNION SELECT controlno, clientid, neighbour FROM reach JOIN links USING (reached))
SELECT controlno, clientid, min(reached) AS first_controlno, max(reached) AS last_controlno,
    count(*) AS family_size
FROM reach GROUP BY 1, 2"""
