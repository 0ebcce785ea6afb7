"""Tests for feed parsing. All payloads are synthetic, and many are deliberately malformed."""

from ledgermill.sources.feed import parse_feed_transactions, parse_feed
from tests.support import at, only, table, collect_tuples


def make_feed_df(spark, payloads):
    return table(
        spark,
        "txn_feed",
        [{"line_id": i, "payload": payload} for i, payload in enumerate(payloads)],
    )


def test_is_object_requires_single_complete_json_object(spark):
    valid = [
        "{}",
        ' { "chain" : "x" }\n',
        '{"a":1,"a":2}',
        '{"amount_usd":{"x":[1]}}',
        '{"_seal":"text"}',
    ]
    invalid = [
        None,
        "",
        "null",
        "17",
        "upstream timeout",
        '{"chain":"x"',
        '{"chain":"x"} junk',
        '{"chain":"x"}]',
        '{"chain":"x"}{"chain":"y"}',
        '{"chain":"x"},{"chain":"y"}',
        '{"chain":"x"},{"_seal":1}]',
        '[{"chain":"x"}]',
        "{'chain':'x'}",
        '{"chain":"x",}',
        '{"amount_usd":NaN}',
    ]
    actual = dict(
        collect_tuples(
            parse_feed(make_feed_df(spark, valid + invalid)), "payload", "is_object"
        )
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_parses_amounts_only_from_numbers_or_quoted_plain_decimals(spark):
    expected = {
        "12": 12.0,
        "-0.5": -0.5,
        "1e3": 1000.0,
        '"12.50"': 12.5,
        '"-7"': -7.0,
        "1" + "0" * 40: 1e40,
    }
    expected |= dict.fromkeys(
        [
            '"1e3"',
            '"1,250.00"',
            '"$5"',
            '" 5"',
            '"5."',
            '""',
            '"NaN"',
            "true",
            "null",
            "[1]",
        ]
    )
    parsed_df = parse_feed(
        make_feed_df(
            spark, [f'{{"amount_usd":{text},"chain":"kept"}}' for text in expected]
        )
    )
    assert collect_tuples(parsed_df.orderBy("line_id"), "amount_usd", "chain") == [
        (amount, "kept") for amount in expected.values()
    ]


def test_parses_only_top_level_fields_case_sensitively(spark):
    payload = '{"block":{"status":"sealed"},"Chain":"x","tx_type":"","timestamp":"2024-01-01T01:00:00+02:00"}'
    row = only(parse_feed_transactions(make_feed_df(spark, [payload, "cut off"])))
    assert (row["status"], row["chain"], row["tx_type"]) == (None, None, "")
    assert (row["timestamp"], row["year"], row["month"], row["day"]) == (
        at("2023-12-31T23:00"),
        2023,
        12,
        31,
    )
