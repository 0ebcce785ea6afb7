"""User analytics jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgermill.operators.users import activity, cohorts, concentration, sketches
from ledgermill.plans.staging import new_staging_path
from ledgermill.sources.tables import overwrite_table, read_transactions


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and volume per user, across all statuses."""
    return activity.aggregate_user_activity(read_transactions(spark, data_dir))


def user_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last payment dates, lifetime totals and number of active days."""
    return activity.build_user_lifetime_profiles(read_transactions(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact DAU, WAU, MAU and stickiness (DAU/MAU) per date."""
    return activity.count_daily_active_users(read_transactions(spark, data_dir))


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort report: new users per day and their lifetime value."""
    return cohorts.user_cohorts(read_transactions(spark, data_dir))


def cohort_retention_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative lifetime value per user for each weekly cohort."""
    return cohorts.compute_cohort_retention(read_transactions(spark, data_dir))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down changes in weekly active users into new, retained, returning and lapsed users."""
    return cohorts.compute_growth_accounting(read_transactions(spark, data_dir))


def power_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of users ranked by volume, with their cumulative share of volume."""
    return concentration.power_users(read_transactions(spark, data_dir))


def power_user_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of total volume sent by the top 10% of users."""
    return concentration.compute_power_user_share(read_transactions(spark, data_dir))


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure concentration risk per chain: the top senders' volume shares and the Gini coefficient."""
    return concentration.compute_volume_concentration(
        read_transactions(spark, data_dir)
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch of each chain's daily senders, then estimate active users per day, week and month."""
    daily_sketches = sketches.build_daily_user_sketches(
        read_transactions(spark, data_dir)
    )
    return sketches.estimate_active_users_by_period(
        overwrite_table(
            daily_sketches, output_dir or new_staging_path(spark, "user-sketches")
        )
    )


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with more than 1% of a chain's transactions, using a fixed-size frequent-items sketch."""
    return sketches.find_heavy_hitters(read_transactions(spark, data_dir))
