"""Generate a small synthetic test dataset in which edge cases are frequent.

Values are sampled from short lists, so ties, duplicates and exact boundary values for thresholds and time limits are
common. The data is skewed: one sender accounts for over a third of the rows, and one row has many exact duplicates.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import NAN, make_arrow_table, at

START = at("2024-01-20")
ADDRESSES = (
    ["hub"] * 12
    + ["Hub", "", "é", "😀", "￮", None]
    + [f"w{number}" for number in range(16)]
)
CHAINS = ["alpha", "alpha", "alpha", "beta", "gamma", "Alpha", "beta ", None]
STATUSES = ["confirmed"] * 9 + [
    "failed",
    "failed",
    "failed",
    "pending",
    "pending",
    "Confirmed",
    None,
]
AMOUNTS = [
    0.0,
    -25.0,
    0.000001,
    100.0,
    100.0,
    9000.0,
    9999.999999,
    1e4,
    1e4,
    45000.0,
    5e4,
    123456.789012,
    NAN,
    None,
]
FEES = [0.0, 0.012345, 1.0, 7.654321, NAN, None]
ARMS = ["control"] * 6 + ["treatment"] * 6 + ["Control", None]
EXPERIMENTS = {
    "rate": "proportion",
    "untyped": None,
    "mean": "continuous",
    "flat": "continuous",
    "typo": "Proportion",
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    random = Random(seed)
    generators = {
        "chain_transactions": _generate_transactions,
        "txn_updates": _generate_updates,
        "txn_feed": _generate_feed,
        "offchain_payouts": _generate_payouts,
        "ab_experiments": _generate_experiments,
        "ab_observations": _generate_observations,
        "ab_looks": _generate_looks,
        "ab_assignments": _generate_assignments,
        "report_requests": _generate_requests,
        "address_reviews": _generate_reviews,
    }
    for name, generate_rows in generators.items():
        rows = generate_rows(random)
        random.shuffle(rows)
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")


def _random_timestamp(random: Random) -> datetime:
    """Return a timestamp on a half-hour boundary, or one microsecond off it.

    Days are clustered, with gaps that include a full week of inactivity.
    """
    day = random.choice([0, 1, 1, 2, 7, 8, 14, 15, 31, 32, 45, 46, 60])
    return START + timedelta(
        days=day,
        minutes=30 * random.randrange(4),
        microseconds=random.choice([0, 0, 0, 1, -1]),
    )


def _random_payment(random: Random) -> dict:
    return {
        "transaction_hash": f"h{int(random.paretovariate(0.3)) % 400}",
        "from_address": random.choice(ADDRESSES),
        "to_address": random.choice(ADDRESSES),
        "chain": random.choice(CHAINS),
        "token_symbol": random.choice(["USD", "usd", "", "CAFÉ", "CAFÉ", None]),
        "amount_usd": random.choice(AMOUNTS),
        "gas_fee_usd": random.choice(FEES),
        "tx_type": random.choice(["transfer", "swap", None]),
        "status": random.choice(STATUSES),
        "timestamp": _random_timestamp(random) if random.random() < 0.93 else None,
    }


def _generate_transactions(random: Random) -> list[dict]:
    rows = [
        _random_payment(random)
        | {
            "ingested_at": _random_timestamp(random),
            "year": 2024,
            "month": random.choice([1, None]),
            "day": 21,
        }
        for _ in range(900)
    ]
    hot_key_overrides = {
        "from_address": "hub",
        "to_address": "w1",
        "amount_usd": 1e4,
        "status": "confirmed",
        "timestamp": START,
    }
    single_row_chains = [
        {
            "chain": "undated",
            "timestamp": None,
            "from_address": "undated",
            "status": "confirmed",
        },
        {"chain": "anonymous", "from_address": None, "timestamp": START},
        {
            "chain": "unpriced",
            "amount_usd": NAN,
            "from_address": "unpriced",
            "status": "confirmed",
        },
    ]
    return (
        rows
        + rows[:40]
        + [rows[0] | hot_key_overrides] * 150
        + [rows[1] | overrides for overrides in single_row_chains]
    )


def _generate_updates(random: Random) -> list[dict]:
    rows = [
        _random_payment(random)
        | {
            "update_id": i,
            "updated_at": _random_timestamp(random),
            "removed": random.random() < 0.2,
        }
        for i in range(200)
    ]
    return rows + rows[:20]


def _random_timestamp_string(random: Random) -> str | None:
    naive_iso = (
        _random_timestamp(random).replace(tzinfo=None).isoformat(random.choice("T "))
    )
    offsets = ["", "", "Z", "+05:30", "-08:00"]
    return random.choice(
        [naive_iso + offset for offset in offsets]
        + ["2024-02-30T00:00:00", naive_iso[:10], "", None]
    )


def _generate_feed(random: Random) -> list[dict]:
    def random_payload() -> str | None:
        amount = random.choice(
            [
                100,
                "100.00",
                100.004999,
                100.005,
                99.996,
                1e4,
                -25,
                0,
                "1,250.00",
                "n/a",
                None,
            ]
        )
        fields = _random_payment(random) | {
            "amount_usd": amount,
            "gas_fee_usd": "0.5",
            "timestamp": _random_timestamp_string(random),
        }
        fields["block"] = {"status": "sealed"}
        if random.random() < 0.05:
            fields["transaction_hash"] = random.choice(["", None])
        text = json.dumps(
            dict(random.sample(list(fields.items()), len(fields) - random.randrange(2)))
        )
        # The last few payloads are deliberately corrupted.
        return random.choice(
            [text] * 30
            + [f" {text}\n", text[:-1], f"{text} junk", f"[{text}]", "null", "", None]
        )

    return [
        {
            "line_id": i,
            "gateway": random.choice("ab"),
            "received_at": _random_timestamp(random),
            "payload": random_payload(),
        }
        for i in range(400)
    ]


def _generate_payouts(random: Random) -> list[dict]:
    rows = [
        {
            "payout_id": i // 2,
            "provider": random.choice(["bank", "Bank", None]),
            "payer": random.choice(ADDRESSES),
            "gross_usd": random.choice(AMOUNTS),
            "paid_at": _random_timestamp_string(random),
        }
        for i in range(120)
    ]
    return [*rows, {"payout_id": 999, "provider": "blank"}]


def _generate_experiments(random: Random) -> list[dict]:
    return [
        {
            "experiment": name,
            "metric_type": metric_type,
            "alpha": random.choice([0.01, 0.5, NAN, None]),
            "power": random.choice([0.8, None]),
            "baseline_rate": 0.2,
            "mde_absolute": random.choice([0.5, 0.7, 0.0, 0.9, NAN]),
            "treatment_share": random.choice([0.3, 1.0, NAN, None]),
        }
        for name, metric_type in (
            EXPERIMENTS | {"idle": "proportion", "lopsided": "continuous"}
        ).items()
    ]


def _generate_observations(random: Random) -> list[dict]:
    values_by_experiment = {
        "mean": [-3.5, -0.0, 0.0, 1.0, 1.0, 42.123456, 1e6, NAN],
        "flat": [0.1],
    }
    rows = [
        {
            "observation_id": i,
            "experiment": (name := random.choice([*EXPERIMENTS, "unregistered"])),
            "arm": random.choice(ARMS),
            "value": random.choice(
                values_by_experiment.get(name, [0.0, 0.0, 1.0, 1.0, 2.0, NAN, None])
            ),
            "segment": random.choice(["web"] * 9 + ["ios"] * 9 + ["Web", None]),
            "observed_at": _random_timestamp(random) if random.random() < 0.9 else None,
        }
        for i in range(600)
    ]
    return [
        *rows,
        *rows[:30],
        {
            "observation_id": 999,
            "experiment": "lopsided",
            "arm": "control",
            "value": 5.0,
        },
    ]


def _generate_looks(random: Random) -> list[dict]:
    rows = [
        {
            "experiment": f"shop{shop}",
            "observation": look,
            **{
                f"conv_{arm}": random.choice([0, 0, 3, 40, 97, 97, -1, None])
                for arm in ("control", "treatment")
            },
            **{
                f"n_{arm}": random.choice([0, 97, 97, 97, 301, 301, 5 * 10**9])
                for arm in ("control", "treatment")
            },
        }
        for shop in range(60)
        for look in random.sample(range(1, 10), random.randint(1, 4))
    ]
    return rows + rows[:15]


def _generate_assignments(random: Random) -> list[dict]:
    rows = [
        {
            "experiment": random.choice(["rate", "mean", "unregistered"]),
            "from_address": random.choice([*ADDRESSES[11:], "never pays"]),
            "arm": random.choice(ARMS),
            "assigned_at": _random_timestamp(random),
        }
        for _ in range(70)
    ]
    single_arm_assignment = {
        "experiment": "lopsided",
        "from_address": "hub",
        "arm": "control",
        "assigned_at": START,
    }
    return [*rows, *rows[:10], single_arm_assignment]


def _generate_requests(random: Random) -> list[dict]:
    return [
        {
            "request_id": i,
            "title": random.choice(['Board "flash" | draft', "週次", "", None]),
            "author": random.choice(["Équipe", None]),
            "chain": random.choice([None, None, "alpha", "anonymous", "unknown"]),
            **{
                f"current_{bound}": _random_timestamp(random).date()
                for bound in ("start", "end")
            },
            **{
                f"prior_{bound}": (
                    _random_timestamp(random).date() if random.random() < 0.85 else None
                )
                for bound in ("start", "end")
            },
        }
        for i in range(25)
    ]


def _generate_reviews(random: Random) -> list[dict]:
    return [
        {
            "review_id": i,
            "address": random.choice(ADDRESSES) or "never pays",
            "reviewed_at": _random_timestamp(random),
            "outcome": random.choice(
                ["escalated", "cleared", "cleared", "withdrawn", None]
            ),
        }
        for i in range(80)
    ]
