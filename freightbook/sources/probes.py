"""Look up a run's keys in the ledger and the fact table without reading either in full."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from freightbook.functions.sql import aliased_exprs
from freightbook.operators.joins import semi_join
from freightbook.sources.jdbc import JdbcTable
from freightbook.sources.stores import Store, Stores

MOST_RANGES = 32
# Maximum number of control number buckets collected to the driver to build the ranges.
MOST_CELLS = 4096


def lookup_ledger_entries(ledger: Store, keys: DataFrame) -> DataFrame:
    """Return the ledger entries that match ``keys``, a single column such as ``filename``."""
    if isinstance(ledger, JdbcTable):
        return ledger.rows_with(keys)
    return semi_join(ledger.read(), keys)


def highest_number(ledger: Store) -> int | None:
    """Return the ledger's maximum ``controlno``, or None if the ledger is empty."""
    if isinstance(ledger, JdbcTable):
        return ledger.highest_number()
    max_row = ledger.read().select("controlno").orderBy(desc("controlno")).first()
    return max_row.controlno if max_row else None


def lookup_loaded_control_numbers(
    stores: Stores, control_numbers: DataFrame
) -> DataFrame:
    """Return distinct control numbers that are loaded or purged and must not be loaded again.

    The result includes every such value in ``control_numbers`` and may include others. A database
    is queried for exactly those values. A Parquet table is filtered on ranges that cover them, so
    predicate pushdown skips row groups and pages whose min/max statistics do not overlap. The
    statistics cover every row, so a number that appears only in a file's later records is found.
    """
    if isinstance(stores.facts, JdbcTable):
        loaded_df = stores.facts.numbers_among(control_numbers)
    else:
        loaded_df = stores.facts.read().select("controlno")
        if len(loaded_df.inputFiles()) > 1:
            predicates = (
                f"controlno BETWEEN {low}L AND {high}L"
                for low, high in compute_covering_ranges(control_numbers)
            )
            loaded_df = loaded_df.filter(" OR ".join(predicates) or "false")
    return loaded_df.union(stores.purged.read()).distinct()


def compute_covering_ranges(
    control_numbers: DataFrame, max_ranges: int = MOST_RANGES
) -> list[tuple[int, int]]:
    """Cover every ``controlno`` with up to ``max_ranges`` closed ranges that skip the widest gaps.

    The numbers are bucketed at several granularities, and the finest one whose buckets are all
    collected is used.
    """
    buckets = (
        control_numbers.dropna()
        .select("controlno", *aliased_exprs(bits="explode(sequence(0, 60, 4))"))
        .groupBy("bits", *aliased_exprs(cell="shiftright(controlno, bits)"))
        .agg(*aliased_exprs(low="min(controlno)", high="max(controlno)"))
        .orderBy(desc("bits"))
        .take(MOST_CELLS)
    )
    if len(buckets) == MOST_CELLS:
        buckets = [bucket for bucket in buckets if bucket.bits > buckets[-1].bits]
    finest_ranges = sorted(
        (bucket.low, bucket.high)
        for bucket in buckets
        if bucket.bits == buckets[-1].bits
    )
    if not finest_ranges:
        return []
    gaps = [
        (high, low) for (_, high), (low, _) in pairwise(finest_ranges) if low > high + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        finest_ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        finest_ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))
