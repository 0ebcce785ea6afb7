from datetime import timedelta
from random import Random

from ledgermill.plans.trailing import compute_trailing_totals
from tests.support import NAN, assert_same_rows, at, collect_tuples

WINDOW_DURATIONS = {"short": timedelta(minutes=3), "long": timedelta(minutes=40)}


def test_trailing_totals_match_brute_force_for_hot_and_regular_keys(spark):
    rng = Random(0)
    keys = ["hot"] * 150 + [None] * 50 + [f"k{i}" for i in range(200)]
    times = [at("2024-01-01") + timedelta(minutes=minute) for minute in range(60)]
    events = [
        (rng.choice(keys), rng.choice(times), rng.choice([1.0, -2.5, NAN, None]))
        for _ in range(1200)
    ]

    expected = []
    for key, end in {event[:2] for event in events}:
        row = [key, end]
        for duration in WINDOW_DURATIONS.values():
            amounts = [
                amount
                for event_key, time, amount in events
                if event_key == key and end - duration < time <= end
            ]
            row += [
                len(amounts),
                1e6 * sum(amount for amount in amounts if amount in (1.0, -2.5)),
            ]
        expected.append(tuple(row))

    df = spark.createDataFrame(events, "key string, time timestamp, amount double")
    totals = compute_trailing_totals(df, "key", "time", "amount", WINDOW_DURATIONS)
    columns = (
        "key",
        "time",
        "count_short",
        "micros_short",
        "count_long",
        "micros_long",
    )
    assert_same_rows(collect_tuples(totals, *columns), expected)


def test_extreme_amount_does_not_affect_later_windows(spark):
    start = at("2024-01-01")
    later = at("2024-01-01T00:41")
    events = []
    for outlier in (1e12, 1e15, 1e18, float("inf")):
        events += [
            (f"hot {outlier}", start - timedelta(seconds=second), 1.0)
            for second in range(300)
        ]
        for key in (f"hot {outlier}", f"ordinary {outlier}"):
            events += [(key, start, outlier), (key, later, 12.34)]
    df = spark.createDataFrame(events, "key string, time timestamp, amount double")
    totals = collect_tuples(
        compute_trailing_totals(df, "key", "time", "amount", WINDOW_DURATIONS),
        "time",
        "micros_short",
        "micros_long",
    )
    assert [row for row in totals if row[0] == later] == [
        (later, 12_340_000, 12_340_000)
    ] * 8
