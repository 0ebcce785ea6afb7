from ledgermill.functions.formatting import number, percent, format_short_usd, usd
from tests.support import collect_tuples


def test_number_formatting_matches_python(spark):
    values = [0.0, 0.5, 1.5, 2.5, -0.3, 0.25, 0.35, 92.45, 1234567.895, -9876.5]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    formatted = collect_tuples(
        df.select(number("x", 2), usd("x", signed=True), percent("x", 1))
    )
    assert formatted == [(f"{x:,.2f}", f"${x:+,.0f}", f"{x:.1f}%") for x in values]


def test_nulls_are_formatted_as_na(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert collect_tuples(df.select(usd("x", 2), percent("x", 1))) == [("N/A", "N/A")]


def test_format_short_usd_abbreviates_thousands():
    assert [format_short_usd(amount) for amount in (10_000.0, 2_500, 500.0)] == [
        "$10K",
        "$2.5K",
        "$500",
    ]
