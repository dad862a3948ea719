"""Generators for small edge-case tables. All data, including corrupt text, is synthetic.

Values are drawn from small pools, so ties, duplicates and collisions are frequent. Timestamps
cluster around midnight and around the daylight saving gap in the test session's time zone.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from tests.tables import make_bar, make_history_rows, payload, with_old_lineage
from wickwork.plans.settings import FEATURED_SYMBOL
from wickwork.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

SYMBOLS = [
    FEATURED_SYMBOL,
    "zqvora",
    " A",
    "A/B=%41",
    "Ø日😀",
    "007",
    "null",
    'q"\\',
    "W" * 40,
]
DST_GAP_TIME = datetime(2025, 3, 9, 2, 28)

MALFORMED_MESSAGES = [
    None,
    b"",
    b"{}",
    b"[]",
    b"null",
    b"\xff\xfe{}",
    b'{"payload":null}',
    b'{"payload":[{"record_id":1}]}',
    b'{"payload":{"record_id":"1","time":5}}',
    b'{"payload":{"record_id":1.0}}',
    b'{"payload":{"Record_id":1,"tags":[],"more":{"a":[1,"x",null]}}}',
    b'{"payload":{"record_id":1,"symbol":"\xc3"}}',
    b'{"payload":{"record_id":1}',
    b'{"payload":{"record_id":1}} and more',
    b'[{"payload":{"record_id":1}}]',
]
EDGE_CASE_LINES = [
    "",
    ",,,,,",
    "time,open,high,low,close,volume",
    "2025-02-21 09:30:00,1,2,3,4",
    "2025-02-21 09:30:00,1,2,3,4,5,",
    '2025-02-21 09:30:00,1,2,3,4,"5',
    '2025-02-21 09:30:00,1,2,3,4,"1,200"',
    '"2025-02-21 09:30:00"," 1","2.",".5","+4.00005","1.2E3"',
    " 2025-02-21 09:30:00 , 1 , 2 , 0.5 , 4.00005 , 1200 ",
    "2025-02-21 09:31:00,-0.0,0,0,0,-1.5",
    "2025-02-21 09:31:00,0,0,0,0,-1.5",
    "2025-02-30 09:30:00,1,2,3,4,5",
    "2025-02-21 24:00:00,1,2,3,4,5",
    "2025-2-21 9:30:00,1,2,3,4,5",
    "2025-02-21 09:30:00,NaN,2,3,4,5",
    "2025-02-21 09:30:00,1e999,2,3,4,5",
    "2025-02-21 09:30:00,1d,2,3,4,0x10",
    "2025-02-21 09:30:00,1\t,2,3,4,5",
]
EDGE_CASE_RESPONSES = [
    None,
    "",
    "<html>",
    '{"error":"no rows left"}',
    '{"symbol":"007","time":"2025-03-05 09:30:00"',
    '{"symbol":7,"time":"2025-03-05 09:30:00"}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    prior = [_random_bar(rng, n, nullable=False) for n in range(1, 120)]
    landing = [
        (
            row
            if rng.random() < 0.6
            else _random_bar(rng, row["record_id"], nullable=False)
        )
        for row in prior[10:]
    ] + [_random_bar(rng, n, nullable=False) for n in (-3, 120, 2**40)]
    return {
        "history_lines": _generate_history_lines(rng),
        "feed_records": _generate_feed_records(rng),
        "landing_bars": landing,
        "landing_bars_prior": prior,
        "change_messages": _generate_topic_rows(
            rng, [_random_flat_message(rng) for _ in range(1_200)]
        ),
        "change_envelopes": _generate_topic_rows(
            rng, [_random_envelope(rng) for _ in range(150)]
        ),
        "served_bars": _generate_served_bars(rng, landing),
        "bar_requests": _generate_requests(rng),
        "message_samples": _generate_samples(),
        "quality_suites": _generate_suites(),
    }


def _random_symbol(rng: Random) -> str | None:
    return rng.choice([*SYMBOLS, None, "", *[FEATURED_SYMBOL] * 6])


def _random_market_time(rng: Random) -> datetime:
    start = rng.choice([datetime(2025, 2, 21, 23, 57), DST_GAP_TIME])
    return start + timedelta(
        minutes=rng.randrange(6), seconds=rng.choice([0, 0, 0, 30])
    )


def _random_arrival_time(rng: Random) -> datetime:
    midnight = datetime(2025, 3, rng.choice([3, 6]))
    seconds = rng.choice([-900, -600, -300, -30, -15, 0, 15, 30, 330, 900])
    return midnight + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 0, 1, -500])
    )


def _random_bar(rng: Random, record_id: int, nullable: bool = True) -> dict:
    price_pool = [
        50.0,
        51.0,
        49.0,
        49.98,
        52.02,
        50.99,
        150.03125,
        1.00005,
        61.27000045776367,
        0.0,
        -2.5,
    ]
    row = make_bar(
        record_id,
        time=_random_market_time(rng),
        volume=rng.choice([0.0, 7.9, -1.5, 3e9, 1e30]),
        symbol=_random_symbol(rng),
        event_time=rng.choice(
            [None, datetime(2025, 3, 3), datetime(2025, 3, 6, 0, 0, 0, 1500)]
        ),
        **{price: rng.choice(price_pool) for price in PRICE_COLUMNS},
    )
    if nullable and rng.random() < 0.2:
        row[rng.choice(["time", *OHLCV_COLUMNS])] = None
    return row


def _random_flat_message(rng: Random) -> dict:
    record_id = rng.choice([1, 1, -3, 2**40, *rng.sample(range(2, 40), 4)])
    fields = payload(_random_bar(rng, record_id))
    name = rng.choice(list(fields))
    if rng.random() < 0.1:
        fields[name] = rng.choice(["12", True, [1], {"a": 1}, 1.5])
    elif rng.random() < 0.05:
        del fields[name]
    extra_fields = [
        {},
        {"venue": "X", "adjusted": True},
        {"venue": 7, "adjusted": "true"},
    ]
    return {"payload": fields | extra_fields[record_id % 3]}


def _random_envelope(rng: Random) -> dict:
    op = rng.choice("cruud")
    record_id = rng.randrange(60)
    before, after = (payload(_random_bar(rng, record_id)) for _ in range(2))
    row_images = {
        "before": before if op in "ud" else None,
        "after": None if op == "d" else after,
    }
    return {"payload": {**row_images, "op": op}}


def _generate_topic_rows(rng: Random, documents: list[dict]) -> list[dict]:
    values = [
        json.dumps(
            document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        .replace(
            FEATURED_SYMBOL,
            rng.choice([FEATURED_SYMBOL, "\\u005a" + FEATURED_SYMBOL[1:]]),
        )
        .encode()
        for document in documents
    ] + MALFORMED_MESSAGES
    values += rng.choices(values, k=len(values) // 8)
    rng.shuffle(values)
    rows, offsets = [], [65_500, 65_500, 0]
    for value in values:
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 30 + [2, 5, 140_000])
        position = {"topic_partition": partition, "topic_offset": offsets[partition]}
        rows.append(
            {**position, "broker_time": _random_arrival_time(rng), "value": value}
        )
    return rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 50


def _generate_served_bars(rng: Random, landing: list[dict]) -> list[dict]:
    rows = [
        {**row, **{price: round(row[price], 4) for price in PRICE_COLUMNS}}
        | {"symbol": row["symbol"] or None, "volume": rng.choice([None, 0, 7])}
        for row in landing[:80]
    ]
    rows += [{**row, "symbol": "MOVED"} for row in rows[:15]]
    trends = [[rng.gauss(0, 0.05) for _ in range(16)] for _ in range(3)]
    for index, symbol in enumerate([*SYMBOLS, None, "FLAT", "RISING"]):
        for values in _generate_bar_series(rng, symbol, trends[index % 3]):
            rows.append(
                make_bar(len(rows) * 7_919 % 100_003 + 200, symbol=symbol, **values)
            )
    days = ["20250226", "20250227", "20250228"]
    commit_times = [
        day + time for day in days for time in ("000000000", "000000001", "235959999")
    ]
    return [
        with_old_lineage(
            row, rng.choice(commit_times if row["time"] else commit_times[3:])
        )
        for row in rows
    ]


def _generate_bar_series(
    rng: Random, symbol: str | None, trend: list[float]
) -> list[dict]:
    """Generate bars around each midnight, with stale prices, spikes, duplicates and one skewed day."""
    bars, close, stale_steps = [], 100.0, 0
    for day, drift in enumerate(trend):
        n_bars = (
            900
            if symbol == FEATURED_SYMBOL and day == 5
            else rng.choice([1, 12, 16, 16])
        )
        start = datetime(2025, 2, 12, 23, 56) + timedelta(days=day)
        for step in range(n_bars):
            stale_steps = (
                rng.randrange(4, 24) if rng.random() < 0.03 else stale_steps - 1
            )
            log_return = rng.gauss(drift if step == 4 else 0, 0.002)
            if symbol != "FLAT" and stale_steps <= 0:
                close = round(
                    close
                    * math.exp(abs(log_return) if symbol == "RISING" else log_return),
                    1,
                )
            time = start + timedelta(minutes=step if step < 14 else step + 9)
            values = {
                "time": time,
                "open": 100.0,
                "high": 400.0,
                "low": 20.0,
                "close": close,
            }
            values["volume"] = rng.choice([0, 0, 5, 80, 2**32])
            values["event_time"] = time + timedelta(
                seconds=rng.choice([-0.5, 60, 60, 61.5])
            )
            bars += (
                _maybe_corrupt(rng, values)
                if symbol not in ("FLAT", "RISING")
                else [values]
            )
    return bars


def _maybe_corrupt(rng: Random, values: dict) -> list[dict]:
    unaligned_time = values["time"] + timedelta(seconds=rng.choice([0.25, 30]))
    variants = [
        [],
        [values, {**values, "close": values["close"] + 1}],
        [values, {**values, "close": 0.0}],
        [values, {**values, "time": unaligned_time}],
        [{**values, "close": round(values["close"] * rng.choice([1.1, 0.9, 10]), 4)}],
        [{**values, rng.choice(["time", "event_time", *OHLCV_COLUMNS]): None}],
        [{**values, "volume": -1}],
        [{**values, "high": 10.0}],
    ]
    return rng.choice(variants) if rng.random() < 0.15 else [values]


def _generate_history_lines(rng: Random) -> list[dict]:
    rows = []
    for file_id, symbol in enumerate(
        [*SYMBOLS, "", "😀" * 40, "W" * 41, *[FEATURED_SYMBOL] * 4]
    ):
        bars = (
            _random_bar(rng, 0, nullable=False) for _ in range(rng.choice([0, 9, 40]))
        )
        lines = [
            ",".join(str(row[name]) for name in ("time", *OHLCV_COLUMNS))
            for row in bars
        ]
        rows += make_history_rows(file_id, symbol, lines + lines[:2] + EDGE_CASE_LINES)
    rng.shuffle(rows)
    return rows


def _generate_feed_records(rng: Random) -> list[dict]:
    bodies = list(EDGE_CASE_RESPONSES)
    for _ in range(300):
        row = _random_bar(rng, 0)
        fields = {
            name: f" {row[name]}"
            for name in ("time", *OHLCV_COLUMNS)
            if row[name] is not None
        }
        fields["symbol"] = row["symbol"]
        if rng.random() < 0.1:
            fields[rng.choice(list(fields))] = rng.choice([12, None, "W" * 41])
        bodies.append(json.dumps(fields))
    return [
        {"feed_id": feed_id, "received_at": _random_arrival_time(rng), "body": body}
        for feed_id, body in enumerate(bodies + bodies[-20:])
    ]


def _generate_requests(rng: Random) -> list[dict]:
    def random_request_time() -> datetime:
        seconds = rng.choice(
            [-600, -60, -0.001, 0, 0.25, 29, 30, 45, 60, 90, 150, 43_200]
        )
        return datetime(2025, 2, 12) + timedelta(
            days=rng.randrange(20), seconds=seconds
        )

    positions = [None, -1, -9, 0, 1, 7, 14, 44, 2**63 - 1]
    return [
        {
            "request_id": n,
            "requested_at": random_request_time(),
            "symbol": _random_symbol(rng),
        }
        | {"bar_position": rng.choice(positions)}
        for n in range(1_500)
    ]


def _generate_samples() -> list[dict]:
    bodies = {
        "flat": json.dumps({"payload": payload(make_bar(1, volume=100.0))}),
        "deep": '{"a":{"b":{"c":{"d":{"e":{"f":[[1],[2.5]],"G":true}}}}},"empty":{}}',
        "arrays": '{"none":[],"mixed":[1,"x"],"gaps":[null,1],"rows":[{"n":1e2},null,{"m":null}]}',
        "list": "[1, 2]",
        "cut": '{"a":',
    }
    return [{"sample_name": name, "body": body} for name, body in bodies.items()]


def _generate_suites() -> list[dict]:
    suites = {
        "empty": [],
        "sound": [
            {"rule_type": "column_count"},
            {
                "rule_type": "column_type",
                "column_name": "symbol",
                "type_name": "string",
            },
            {"rule_type": "not_empty", "column_name": "absent"},
        ],
        "faulty": [
            {"rule_type": "unique", "column_name": "time"},
            {"rule_type": "unique", "column_name": "time"},
            {"rule_type": "not_null", "column_name": "Time"},
            {"rule_type": "NOT_NULL", "column_name": "record_id"},
            {"rule_type": "column_type", "column_name": "time"},
            {"rule_type": "column_exists"},
            {"rule_type": None},
            None,
        ],
    }
    return [{"suite_name": name, "rules": rules} for name, rules in suites.items()]
