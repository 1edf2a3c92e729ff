"""Small synthetic test tables covering edge cases: ties, boundary values, hot keys and malformed text."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random
from typing import Any

from ordermill.schema import INSERTABLE_COLUMNS, ORDER_COLUMNS, STATUSES
from tests.support import order

NAMES = (
    "Guest Checkout",
    "",
    "Zoë Test",
    "Zoe\u0308 Test",
    "zoë test",
    "Zoë Test ",
    "名前 🌿",
    "x" * 100,
)
ADDRESSES = (
    "",
    "1/2 A St Town, nsw 0800",
    "1/2 A St Town, NSW 0800  ",
    "1/2 A St Town, NSW 0800\n",
    "c/o X,\n3/4 B St City, WA 6000",
    "3/4 B St City,WA 6000",
    "3/4 B St City, ABCD 6000",
    "3/4 B St City, WA 60001",
    "3/4 B St City, WA ６０００",
)
AMOUNTS = (
    "0.00",
    "0.01",
    "10.00",
    "10.00",
    "10.01",
    "12.50",
    "99.99",
    "500.00",
    "9999999999.99",
)
WINDOWS = (
    "3 days",
    "1 day 12:00:00",
    "1 mon",
    "-1 days",
    "1 year -13 mons 2 days 99:99:99",
    "999 years",
    "00:00:00",
    "",
    " 3 days",
    "3 days ",
    "3 days\n",
    "3  days",
    "1000 days",
    "1 day 1 mon",
    "+1 day",
    "-01:00:00",
)
DOCUMENTS = (
    None,
    "{}",
    "null",
    "17",
    '"text"',
    '[{"category": "tools"}]',
    '{"category": "tools", "sku": "A", "quantity": 2, "weight_kg": 1.25, "is_fragile": true, "tags": ["gift"]}',
    '{"tags": ["eco", ["gift"], "gift"], "is_fragile" : true, "category": "tools", "sku": "é", "quantity": -7}',
    '{"category": "tools ", "sku": 5, "quantity": "3", "weight_kg": "1.50", "is_fragile": "true", "tags": ["gift"]}',
    '{"category": "", "sku": "", "quantity": 2.5, "weight_kg": "2 kg", "is_fragile": true, "tags": "gift"}',
    '{"category": null, "sku": "B", "quantity": " +4. ", "weight_kg": null, "is_fragile": 1}',
    '{"category": "null", "sku": null, "quantity": 99999999999, "weight_kg": 12345678.5, "is_fragile": false}',
    '{"category": {"b": 1, "a": [true, "x"]}, "sku": [1, 2], "quantity": true, "weight_kg": 0.0001}',
    '{"category": 17, "sku": "\\u00e9", "quantity": 12345678.5, "weight_kg": "1.0E-4", "": 1, "a.b": {}}',
    '{"parcel": {"category": "big", "quantity": 1.5, "is_fragile": true, "tags": ["gift"]}, "quantity": ".5"}',
    '{"category": "cut", "quantity": ',
    "not json",
    "",
)
PROMO_LISTS = (
    None,
    [],
    [None],
    [""],
    ["a"],
    ["A", " a ", "é"],
    ["B", None, "A"],
    ["A", "B"],
    ["B", "A"],
    ["\tA"],
)
LATITUDES = (
    None,
    0.0,
    -0.0,
    float("nan"),
    90.0,
    90.5,
    -33.5,
    -33.49,
    -33.48,
    -33.46,
    0.001,
    -0.001,
)
LONGITUDES = (
    None,
    0.0,
    -0.0,
    float("nan"),
    151.0,
    151.0,
    151.0,
    151.02,
    151.02,
    -180.0,
)
RUNS = {
    "20250101T000000Z": "finished",
    "20250201T000000Z": "stopped",
    "20250301T000000Z": "finished without rows",
    "20250302T000000Z": "finished without rows",
    "20250401T000000Z": "finished",
    "20250501T000000Z": "unlisted",
    "20251201T000000Z": "finished",
    "20260101T000000Z": "finished",
    "20260201T000000Z": "stopped",
}
FEED_START = datetime(2026, 4, 10, tzinfo=UTC)


def tables(seed: int) -> dict[str, list[dict[str, Any]]]:
    """Generate rows for all order tables, respecting their key and not-null constraints."""
    rng = Random(seed)
    order_ids = [
        -5,
        0,
        2**31,
        2**53 + 1,
        2**53 + 2,
        *rng.sample(range(1, 2_000), 1_200),
    ]
    orders = [_random_order(rng, order_id) for order_id in order_ids]
    return {
        "source_orders": orders,
        "order_snapshots": _random_snapshots(rng, orders),
        "extract_runs": _build_run_log(),
        "order_changes": _duplicate_and_shuffle(
            rng, [_random_change(rng, change_id) for change_id in range(900)]
        ),
        "staged_orders": _duplicate_and_shuffle(
            rng, [_random_staged_row(rng, stage_id) for stage_id in range(900)]
        ),
        "order_inserts": [
            _random_insert_line(rng, line_id)
            for line_id in rng.sample(range(10**12), 900)
        ],
        "change_commits": [_commit(rng, change_id) for change_id in range(850)],
    }


def _random_order(rng: Random, order_id: int) -> dict[str, Any]:
    base_time = datetime(2026, 1, 31, 23, 50, tzinfo=UTC)
    status = rng.choice(STATUSES)
    if rng.random() < 1 / 3:
        # Simulate a retry loop: many duplicates of one purchase, sharing just two timestamps.
        retried_at = base_time + timedelta(seconds=rng.choice((0, 600)))
        return order(
            order_id,
            customer_name="Retry Loop",
            order_uuid=rng.choice("ab"),
            created_at=retried_at,
        )
    step = rng.choice(
        (timedelta(0), timedelta(seconds=600, microseconds=1), timedelta(days=-7))
    )
    return order(
        order_id,
        customer_name=rng.choice((rng.choice(NAMES), f"Name {rng.randrange(300)}")),
        shipping_address=rng.choice(
            (rng.choice(ADDRESSES), *(f"{rng.randrange(900)} Road",) * 3)
        ),
        order_amount=rng.choice(
            (rng.choice(AMOUNTS), Decimal(rng.randrange(5_000)) / 100)
        ),
        customer_rating=(
            rng.choice((None, 1, 2, 3, 4, 5)) if status != "pending" else None
        ),
        is_repeat_customer=rng.random() < 0.4,
        order_date=date(2026, 3, 15) - timedelta(days=rng.randrange(0, 800, 3)),
        created_at=base_time + step * rng.randrange(4),
        delivery_window=rng.choice(WINDOWS),
        product_metadata=rng.choice(
            (*DOCUMENTS, *(f'{{"sku": "S{rng.randrange(30)}"}}',) * 4)
        ),
        promo_codes=rng.choice(PROMO_LISTS),
        order_status=status,
        delivery_lat=rng.choice(LATITUDES),
        delivery_lon=rng.choice(LONGITUDES),
    )


def _corrupt_row(
    rng: Random, row: dict[str, Any], probability: float
) -> dict[str, Any]:
    corruptions = (
        *({name: None} for name in ORDER_COLUMNS),
        *(
            {"order_status": text}
            for text in ("", "Shipped", "shipped ", "007", "a/b=c%", "s" * 21, "état")
        ),
        *(
            {"order_amount": Decimal(text)}
            for text in ("-0.01", "10000000000.00", "-99999999999999.99")
        ),
        *({"customer_rating": rating} for rating in (0, 6, -1)),
        {"customer_name": "é" * 101},
    )
    while rng.random() < probability:
        row = {**row, **rng.choice(corruptions)}
    return row


def _duplicate_and_shuffle(
    rng: Random, rows: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    with_duplicates = [*rows, *rng.choices(rows, k=100), *[rows[0]] * 200]
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_snapshots(
    rng: Random, orders: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    candidates = [
        *orders[:400],
        *(_random_order(rng, order_id) for order_id in range(5_000, 5_020)),
    ]
    rows = []
    for run in (
        run for run, status in RUNS.items() if status != "finished without rows"
    ):
        for row in rng.sample(candidates, 330):
            column = rng.choice(ORDER_COLUMNS)
            overrides = (
                {column: _random_order(rng, row["order_id"])[column]}
                if rng.random() < 0.5
                else {}
            )
            rows.append({**row, **overrides, "run": run})
    return rows


def _build_run_log() -> list[dict[str, Any]]:
    def get_finished_at(run: str) -> datetime | None:
        return (
            datetime.fromisoformat(run) + timedelta(hours=4)
            if RUNS[run] != "stopped"
            else None
        )

    return [
        {"run": run, "finished_at": get_finished_at(run)}
        for run, status in RUNS.items()
        if status != "unlisted"
    ]


def _random_change(rng: Random, change_id: int) -> dict[str, Any]:
    order_id = rng.choice((0, rng.randrange(150), rng.randrange(1_900, 2_100)))
    op = rng.choice(("insert", "insert", "update", "update", "delete", "upsert"))
    changed_at = FEED_START + timedelta(
        hours=12 * rng.randrange(20), microseconds=rng.choice((0, 0, 1, -1))
    )
    delay = timedelta(seconds=rng.choice((0, -1.5, 3_600, 3_600.000001, 90_000.5)))
    row = {} if op == "delete" else _random_order(rng, order_id)
    null_overrides = dict.fromkeys(rng.sample(ORDER_COLUMNS, rng.randrange(3)))
    timestamps = {"changed_at": changed_at, "received_at": changed_at + delay}
    return {
        "change_id": change_id,
        "op": op,
        **timestamps,
        **row,
        **null_overrides,
        "order_id": order_id,
    }


def _commit(rng: Random, change_id: int) -> dict[str, Any]:
    transaction_id = change_id // 3 + rng.choice((0, 0, 0, 1, 30))
    committed_at = FEED_START + timedelta(
        minutes=30 * transaction_id, microseconds=transaction_id % 3 - 1
    )
    ids = {
        "change_id": change_id,
        "transaction_id": transaction_id,
        "commit_position": 10 * transaction_id,
    }
    return {**ids, "committed_at": committed_at}


def _random_staged_row(rng: Random, stage_id: int) -> dict[str, Any]:
    order_id = rng.choice((0, rng.randrange(150), rng.randrange(1_900, 2_100)))
    received_at = FEED_START + timedelta(
        days=rng.randrange(300), microseconds=rng.choice((0, -1))
    )
    return {
        "stage_id": stage_id,
        "received_at": received_at,
        **_corrupt_row(rng, _random_order(rng, order_id), 0.3),
    }


def _random_insert_line(rng: Random, line_id: int) -> dict[str, Any]:
    batch_id = rng.choice((0, rng.randrange(1, 300), rng.randrange(1, 300)))
    row = _random_order(rng, 0)
    omitted = rng.sample(
        (
            "is_repeat_customer",
            "created_at",
            "delivery_window",
            "promo_codes",
            "other",
            None,
        ),
        2,
    )
    if batch_id:
        row = _corrupt_row(rng, row, 0.15)
        if rng.random() < 0.2:
            row["order_amount"] = Decimal(
                rng.choice(("-0.0049", "-0.005", "1.005", "9999999999.995"))
            )
        if rng.random() < 0.1:
            omitted.append(rng.choice(INSERTABLE_COLUMNS))
    return {
        "line_id": line_id,
        "batch_id": batch_id,
        "submitted_at": FEED_START,
        "omitted": omitted,
        **row,
    }
