"""Entry points that load a data directory into a table, as an incremental batch or a streaming backfill."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.plans.staging import new_staging_path
from ledgermill.sources.tables import read_table, read_transactions
from ledgermill.streaming.compliance import ReviewAlerts, SenderRisk
from ledgermill.streaming.counters import ArmStatistics, DailyKpis, FailureRate
from ledgermill.streaming.feed import FeedIngest
from ledgermill.streaming.incremental import DailyVolumeTable, SenderLifetimeTable
from ledgermill.streaming.job import StreamJob
from ledgermill.streaming.sessions import SenderSessions
from ledgermill.streaming.settlement import PendingSettlement


def update_daily_volume(
    spark: SparkSession, data_dir: str, output_dir: str, batch_id: str
) -> DataFrame:
    """Merge the transactions in ``data_dir`` into the stored daily volume per chain as a single batch."""
    table = DailyVolumeTable(spark, output_dir)
    table.apply(read_transactions(spark, data_dir), batch_id)
    return table.read()


def update_user_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str, batch_id: str
) -> DataFrame:
    """Add the transactions in ``data_dir`` to the stored sender totals as a single batch and return the cohorts."""
    table = SenderLifetimeTable(spark, output_dir)
    table.apply(read_transactions(spark, data_dir), batch_id)
    return table.cohorts()


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into daily KPIs for the live dashboard."""
    return _backfill(DailyKpis, spark, data_dir, output_dir)


def stream_failure_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into six-hour sliding-window failure rates per chain for early incident detection."""
    return _backfill(FailureRate, spark, data_dir, output_dir)


def stream_ab_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream observations into per-arm summary statistics for A/B testing."""
    return _backfill(ArmStatistics, spark, data_dir, output_dir)


def stream_review_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions large enough to need review into the review queue, deduplicated by hash."""
    return _backfill(ReviewAlerts, spark, data_dir, output_dir)


def stream_sender_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream high-value payments into a current risk tier per sender."""
    return _backfill(SenderRisk, spark, data_dir, output_dir)


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions into per-sender sessions, which end after more than 30 minutes of inactivity."""
    return _backfill(SenderSessions, spark, data_dir, output_dir)


def stream_pending_settlement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream transactions and their change log to determine each pending transaction's outcome within 24 hours."""
    return _backfill(PendingSettlement, spark, data_dir, output_dir)


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the gateway feed into a table with the latest record per hash, quarantining invalid lines."""
    return _backfill(FeedIngest, spark, data_dir, output_dir).select(
        "transaction_hash",
        "line_id",
        "gateway",
        "from_address",
        "chain",
        "status",
        "amount_usd",
        "deliveries",
    )


def _backfill(
    job_class: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    history_dfs = (read_table(spark, data_dir, table) for table in job_class.inputs)
    return job_class(
        spark, output_dir or new_staging_path(spark, job_class.__name__)
    ).backfill(*history_dfs)
