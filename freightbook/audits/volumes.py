"""Audits of file arrival times and record volumes, computed from the ledger."""

from pyspark.sql import DataFrame, SparkSession

from freightbook.config import DEFAULT_FEED, FeedConfig
from freightbook.functions.dates import local_to_utc, utc_to_local
from freightbook.functions.sql import first_matching_label, aliased_exprs
from freightbook.operators.ordering import with_preceding_values
from freightbook.sources.snapshot import Snapshot


def convert_ledger_times_to_utc(
    ledger: DataFrame, feed: FeedConfig = DEFAULT_FEED
) -> DataFrame:
    """Convert local ledger timestamps to UTC, flagging those a DST transition skips or repeats."""
    zone = feed.ledger_time_zone
    next_day = "(utc_time + INTERVAL 24 HOURS)"
    utc_by_next_day_offset = (
        f"loadtimestamp - ({utc_to_local(next_day, zone)} - {next_day})"
    )
    time_kind = first_matching_label(
        skipped=f"{utc_to_local('utc_time', zone)} != loadtimestamp",
        repeated=f"other_time > utc_time AND {utc_to_local('other_time', zone)} = loadtimestamp",
        otherwise="normal",
    )
    return (
        ledger.select("*", *aliased_exprs(utc_time=local_to_utc("loadtimestamp", zone)))
        .select("*", *aliased_exprs(other_time=utc_by_next_day_offset))
        .select(
            "controlno",
            "loadtimestamp",
            "utc_time",
            *aliased_exprs(time_kind=time_kind),
        )
    )


def compute_daily_volumes(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Count files and records per registered client and day, from its first day to the feed's last.

    The windows run over one row per client and day, so the date range bounds their partition size.
    """
    active_days = (
        ledger.groupBy(
            *aliased_exprs(client_id="clientid", active_day="date(loadtimestamp)")
        )
        .agg(*aliased_exprs(files="count(*)", records="coalesce(sum(recordcount), 0)"))
        .join(registry, "client_id", "left_semi")
    )
    last_day = active_days.selectExpr("max(active_day)").scalar().alias("last_day")
    next_active_day = (
        "lead(active_day, 1) OVER (PARTITION BY client_id ORDER BY active_day)"
    )
    daily_volumes = (
        active_days.select("*", last_day)
        .select(
            "*",
            *aliased_exprs(quiet_until=f"coalesce({next_active_day} - 1, last_day)"),
        )
        .selectExpr(
            "*",
            "explode(sequence(0, datediff(quiet_until, active_day))) AS silent_days",
        )
        .selectExpr(
            "client_id",
            "active_day + silent_days AS load_day",
            "if(silent_days = 0, files, 0) AS files",
            "if(silent_days = 0, records, 0) AS records",
            "silent_days",
        )
    )
    rolling_sum = (
        "sum(records) OVER (PARTITION BY client_id ORDER BY load_day ROWS 6 PRECEDING)"
    )
    return daily_volumes.select(
        "client_id",
        "load_day",
        "files",
        "records",
        *aliased_exprs(records_7d=rolling_sum),
        "silent_days",
    )


def find_record_count_outliers(
    ledger: DataFrame, window_size: int = 20, min_history: int = 3, factor: int = 5
) -> DataFrame:
    """Return entries whose record count is more than ``factor`` times above or below the baseline.

    The baseline is the lower median of the client's previous ``window_size`` entries.
    """
    record_counts = ledger.filter("recordcount IS NOT NULL").select(
        "controlno", "clientid", "loadtimestamp", "recordcount"
    )
    with_history = with_preceding_values(
        record_counts,
        "clientid",
        ["loadtimestamp", "controlno"],
        "recordcount",
        window_size,
    )
    direction = first_matching_label(
        high=f"recordcount > usual_count * {factor}BD",
        low=f"recordcount * {factor}BD < usual_count",
    )
    return (
        with_history.filter(f"size(history) >= {min_history}")
        .select(
            "*",
            *aliased_exprs(
                usual_count="get(sort_array(history), int((size(history) - 1) / 2))"
            ),
        )
        .select(
            "controlno",
            "clientid",
            "recordcount",
            "usual_count",
            *aliased_exprs(direction=direction),
        )
        .filter("direction IS NOT NULL")
    )


def ledger_times_utc(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ledger's timestamps in UTC, the time zone that the other stores use."""
    return convert_ledger_times_to_utc(Snapshot(spark, snapshot_dir).ledger)


def daily_feed_volumes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report each client's daily volume, rolling 7-day total and days since its last file."""
    snapshot = Snapshot(spark, snapshot_dir)
    return compute_daily_volumes(snapshot.ledger, snapshot.registry)


def unusual_batch_sizes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report files with outlier record counts, which suggest a duplicated or truncated export."""
    return find_record_count_outliers(Snapshot(spark, snapshot_dir).ledger)
