from datetime import date

import pytest

from ledgermill.functions.dates import (
    as_timestamp,
    month_start,
    parse_timestamp,
    utc_date,
    week_start,
)
from tests.support import at, settings, collect_tuples


@pytest.fixture(autouse=True, params=["UTC", "Pacific/Kiritimati"])
def time_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_date_week_and_month_truncation_uses_utc(spark):
    df = spark.createDataFrame(
        [(at("2024-03-31T23:59:59.999999"),), (at("1969-12-31T23:00"),)], "t timestamp"
    )
    assert collect_tuples(
        df.select(utc_date("t"), week_start("t"), month_start("t"))
    ) == [
        (date(2024, 3, 31), date(2024, 3, 25), date(2024, 3, 1)),
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)),
    ]


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark):
    expected = {
        "2024-02-29T10:00:00": at("2024-02-29T10:00"),
        "2024-02-29 10:00:00.25Z": at("2024-02-29T10:00:00.25"),
        "2024-03-01T02:00:00+05:30": at("2024-02-29T20:30"),
        "2024-02-29T23:00:00-08:00": at("2024-03-01T07:00"),
        "2024-02-29T10:00:00.1234567": None,
        "2023-02-29T10:00:00": None,
        "2024-02-29T24:00:00": None,
        "2024-02-29T10:00:60": None,
        "0000-01-01T00:00:00": None,
        "2024-02-29T10:00:00\n": None,
        "2024-02-29T10:00:00 UTC": None,
        "2024-02-29": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            collect_tuples(
                df.select("text", parse_timestamp("text", max_fraction_digits=6))
            )
        )
        == expected
    )


def test_as_timestamp_reads_all_supported_types_as_utc(spark):
    df = spark.sql(
        """SELECT TIMESTAMP '2024-01-02 00:00:00Z' AS instant, TIMESTAMP_NTZ '2024-01-02 00:00:00' AS local,
                  DATE '2024-01-02' AS day, '2024-01-02 00:00:00.000000001' AS text"""
    )
    converted_df = df.select(
        *(as_timestamp(df, name).alias(name) for name in df.columns)
    )
    assert collect_tuples(converted_df) == [(at("2024-01-02"),) * 4]
