"""Find related batches and invoices that name or hash matching alone would miss."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from freightbook.functions.sql import aliased_exprs
from freightbook.functions.text import fingerprint
from freightbook.operators.components import connected_components, build_edges_by_key
from freightbook.operators.joins import left_join_lookup, semi_join
from freightbook.operators.similarity import SIGNATURE_SIZE, find_similar_sets
from freightbook.sources.scratch import materialize
from freightbook.sources.snapshot import Snapshot

# Two charge lines are duplicates if they match on these columns.
LINE_COLUMNS = ("invoicenumber", "trackingnumber", "chargedescription", "chargeamount")


def find_similar_batches(
    facts: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    signature_size: int | None = SIGNATURE_SIZE,
) -> DataFrame:
    """Return batch pairs whose distinct lines have a Jaccard similarity of at least ``threshold``.

    The similarity is exact for batches with fewer than ``signature_size`` lines and a close
    estimate for larger ones. With ``signature_size=None`` it is always exact, but the cost grows
    with the number of lines in each pair.
    """
    batch_lines = facts.filter(
        "controlno IS NOT NULL AND trackingnumber IS NOT NULL"
    ).select(*aliased_exprs(set_id="controlno", item=fingerprint(LINE_COLUMNS)))
    pairs = find_similar_sets(batch_lines, threshold, signature_size)
    return pairs.toDF("controlno_a", "controlno_b", "similarity")


def group_invoices(facts: DataFrame) -> DataFrame:
    """Assign each invoice to a group of same-client invoices connected by shared shipments."""
    shipment_keys = ["trackingnumber", "childid"]
    billed = (
        facts.filter("childid IS NOT NULL AND invoicenumber IS NOT NULL")
        .select(*shipment_keys, "invoicenumber")
        .distinct()
    )
    billed = materialize(billed, "billed-shipments").selectExpr(
        "*", "concat(string(childid), '/', invoicenumber) AS node"
    )
    rebilled = (
        billed.groupBy(*shipment_keys)
        .count()
        .filter("count > 1 AND trackingnumber IS NOT NULL")
    )
    shared_shipments = materialize(
        semi_join(billed, rebilled.select(*shipment_keys)), "rebilled-shipments"
    )
    edges = build_edges_by_key(shared_shipments, shipment_keys)

    # A shipment on n invoices yields n - 1 edges, so distinct shipments = occurrences - edges.
    occurrences = billed.selectExpr(
        "node", "int(trackingnumber IS NOT NULL) AS shipments"
    )
    invoices = (
        occurrences.unionByName(edges.selectExpr("a AS node", "-1 AS shipments"))
        .groupBy("node")
        .agg(*aliased_exprs(shipments="sum(shipments)"))
    )
    labeled_invoices = _with_component(invoices, edges).select(
        "*",
        *aliased_exprs(
            childid="bigint(substring_index(node, '/', 1))",
            invoicenumber="substr(node, instr(node, '/') + 1)",
        ),
    )
    groups = labeled_invoices.groupBy("component").agg(
        *aliased_exprs(
            group_invoice="min(invoicenumber)",
            group_invoices="count(*)",
            group_shipments="sum(shipments)",
        )
    )
    return left_join_lookup(labeled_invoices, groups, ["component"]).drop(
        "node", "shipments", "component"
    )


def find_batch_families(ledger: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign each ledger entry to a family connected by shared file names, hashes or invoices."""
    entries = ledger.selectExpr("controlno AS node", "*")
    invoices = facts.select("controlno", "invoicenumber").dropna().distinct()
    match_keys = (
        entries.unpivot(["node", "clientid"], ["filename", "filehash"], "kind", "trait")
        .filter("trait IS NOT NULL")
        .unionByName(
            invoices.join(entries, "controlno").selectExpr(
                "node", "clientid", "'invoice' AS kind", "invoicenumber AS trait"
            )
        )
    )
    edges = build_edges_by_key(match_keys, ["trait", "kind", "clientid"])
    labeled_entries = _with_component(
        entries.select("node", "controlno", "clientid"), edges
    )
    families = labeled_entries.groupBy("component").agg(
        *aliased_exprs(
            first_controlno="min(controlno)",
            last_controlno="max(controlno)",
            family_size="count(*)",
        )
    )
    return left_join_lookup(labeled_entries, families, ["component"]).drop(
        "node", "component"
    )


def _with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each ``node``. An isolated node is its own component."""
    return left_join_lookup(df, connected_components(edges), ["node"]).selectExpr(
        *df.columns, "coalesce(component, node) AS component"
    )


def near_duplicate_batches(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report loaded batches that are near-duplicates, such as corrected re-sends."""
    return find_similar_batches(Snapshot(spark, snapshot_dir).facts)


def linked_invoice_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report invoices linked by re-bills, corrections and credits, so a dispute covers them all."""
    return group_invoices(Snapshot(spark, snapshot_dir).facts)


def resent_batch_families(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report families of renamed, re-entered and revised files, with first and latest batch."""
    snapshot = Snapshot(spark, snapshot_dir)
    return find_batch_families(snapshot.ledger, snapshot.facts)
