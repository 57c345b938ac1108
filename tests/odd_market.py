"""A small synthetic market dataset with edge-case rows and deliberately malformed JSON.

The data is skewed: a third of the ticks share one symbol and timestamp. Timestamps have
microsecond precision, and numeric values fall exactly on thresholds.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

from quotemill.settings import DEFAULT_TOPICS
from tests.support import append_rows, timestamp_at, make_tick

DURATION_HOURS = 40
NUM_BATCHES = 3
TRADING_PAIRS = ["LUZEQUSDT", "TEMOJUSDT", "AAAUSDT", "ØREUSDT", "ZEDUSDT"]
EDGE_CASE_SYMBOLS = [None, "", " aaausdt ", "luzequsdt", "X" * 21, 'Q"\\😀']
EDGE_CASE_NUMBERS = [None, 0.0, -1.0, math.nan, math.inf, -math.inf]
SOURCES = [
    "alder_websocket",
    "birch_websocket",
    "cedar_websocket",
    "elm_websocket",
    "S" * 51,
]

ABSENT = object()
BASE_TIMESTAMP_MS = int(timestamp_at(hours=23).timestamp() * 1000)
# Raw JSON literals for numeric, timestamp and name fields.
JSON_NUMBER_CASES = [
    *(
        ABSENT,
        "null",
        "0",
        "-0.0",
        "-3.25",
        '"4.5"',
        '"NaN"',
        '"n/a"',
        '""',
        '"1d"',
        "true",
        "[1]",
    ),
    *(
        "0.000000005",
        "0.000000004",
        "1.000000005",
        "2.5e-8",
        "100.5",
        "1e12",
        "1e400",
        "1000000",
    ),
]
JSON_TIMESTAMP_CASES = [
    *(
        ABSENT,
        "null",
        "0",
        "-86400001",
        '"soon"',
        f'"{BASE_TIMESTAMP_MS}"',
        f"{BASE_TIMESTAMP_MS}.75",
    ),
    *(f"{BASE_TIMESTAMP_MS // 1000}.123", f"{BASE_TIMESTAMP_MS * 1000}"),
    *("1000000000000", "253402300799999", "253402300800000", "-62135596800000"),
]
JSON_NAME_CASES = [
    ABSENT,
    "null",
    '""',
    '" größe "',
    f'"{"N" * 20}"',
    f'"{"N" * 21}"',
    f'"{"N" * 51}"',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[1]",
    "12",
    "gateway down",
    '{"symbol":',
    "{'symbol':'A'}",
]


@cache
def odd_market() -> dict[str, list[dict]]:
    """Return the rows of each input table in arrival order."""
    rng = random.Random(7)
    return {
        "ticks": _generate_ticks(rng),
        "topic_messages": _messages(rng),
        "feed_frames": _generate_frames(),
        "market_polls": _generate_polls(),
        "market_snapshots": _generate_snapshots(rng),
        "indicator_inbox": _generate_readings(rng),
        "alert_inbox": _generate_alerts(rng),
        "symbol_requests": _generate_requests(rng),
        "venue_symbols": [
            {"venue": venue, "venue_symbol": venue_symbol, "symbol": symbol}
            for venue, venue_symbol, symbol in [
                ("birch", "LUZEQ-USD", "LUZEQUSDT"),
                ("cedar", "XLUZEQ/USD", "LUZEQUSDT"),
                ("cedar", "LUZEQ/USD", "LUZEQUSDT"),
                ("alder", "LUZEQUSDT", "TEMOJUSDT"),
            ]
        ],
        "feed_sources": [
            {
                "source": source,
                "venue": source[:-10],
                "priority": priority,
                "enabled": enabled,
            }
            for source, priority, enabled in zip(
                SOURCES, [1, 2, 2, 0], [True, True, True, False]
            )
        ],
    }


def write_market_batch(data_dir: Path, batch_index: int, in_event_order: bool) -> None:
    """Append one of :data:`NUM_BATCHES` batches to ``data_dir``. Config tables go in the first batch."""
    for table_name, rows in odd_market().items():
        if table_name == "ticks" and in_event_order:
            rows = sorted(rows, key=lambda row: (row["event_time"], row["tick_id"]))
        if table_name not in ("venue_symbols", "feed_sources"):
            batch_size = len(rows) // NUM_BATCHES + 1
            append_rows(
                data_dir,
                table_name,
                rows[batch_index * batch_size : (batch_index + 1) * batch_size],
            )
        elif batch_index == 0:
            append_rows(data_dir, table_name, rows)


def build_json_object(fields: dict) -> str:
    """Build a JSON object from already serialised values, omitting ``ABSENT`` fields."""
    return (
        "{"
        + ",".join(
            f'"{key}":{value}' for key, value in fields.items() if value is not ABSENT
        )
        + "}"
    )


def _maybe_inject_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp, often on a bucket boundary or one microsecond from it."""
    boundary = timestamp_at(rng.randrange(DURATION_HOURS * 12) * 300)
    offsets = [0, 0, -1e-6, 1e-6, 0.5, 20, 20.5, 30, 60, rng.uniform(0, 300)]
    return boundary + timedelta(seconds=rng.choice(offsets))


def _assign_arrival_order(
    rng: random.Random, rows: list[dict], id_column: str, time_column: str
) -> list[dict]:
    for row in rows:
        delay = _maybe_inject_edge_case(
            rng, 0.01, [-2, 0.5, 0.500001, 21, 4000, 90_000], 0.1
        )
        row["arrived_at"] = min(
            row[time_column] + timedelta(seconds=delay),
            timestamp_at(hours=DURATION_HOURS),
        )
    rows.sort(key=lambda row: row["arrived_at"])
    return [row | {id_column: 10**15 + 70_001 * i} for i, row in enumerate(rows)]


def _generate_ticks(rng: random.Random) -> list[dict]:
    def generate_tick(pair: str, event_time: datetime) -> dict:
        oscillation = math.sin(event_time.timestamp() / 3000) * (pair != "ZEDUSDT")
        price = (
            4.0
            if pair == "AAAUSDT"
            else round(50 + 9 * oscillation + rng.uniform(0, 0.4), 1)
        )
        change = rng.choice(
            [0.0, 1.5, -2.5, round(rng.gauss(0, 2), 2), round(rng.gauss(0, 2), 2)]
        )
        return make_tick(
            0,
            0,
            _maybe_inject_edge_case(rng, price, EDGE_CASE_NUMBERS),
            symbol=_maybe_inject_edge_case(rng, pair, EDGE_CASE_SYMBOLS),
            price_change=_maybe_inject_edge_case(rng, change, EDGE_CASE_NUMBERS),
            volume=_maybe_inject_edge_case(
                rng, rng.choice([2.0, 3.0, 8.0]), [*EDGE_CASE_NUMBERS, 1e12]
            ),
            high=_maybe_inject_edge_case(rng, 60.0, EDGE_CASE_NUMBERS),
            low=_maybe_inject_edge_case(rng, 40.0, EDGE_CASE_NUMBERS),
            event_time=event_time,
            source=_maybe_inject_edge_case(rng, SOURCES[0], SOURCES, 0.5),
            partition_no=len(pair) % 3,
        )

    burst_times = [timestamp_at(rng.uniform(0, 70), hours=30) for _ in range(100)]
    rows = [
        generate_tick(rng.choice(TRADING_PAIRS), _generate_timestamp(rng))
        for _ in range(1400)
    ]
    rows += [generate_tick("TEMOJUSDT", event_time) for event_time in burst_times]
    rows += [generate_tick("LUZEQUSDT", timestamp_at(hours=25)) for _ in range(800)]
    rows += [
        generate_tick("OLDUSDT", datetime(1969, 12, 31, 23, 59, second, tzinfo=UTC))
        for second in (45, 50)
    ]
    rows += [
        make_tick(0, i, price, symbol="EDGEUSDT", price_change=change)
        for i, (price, change) in enumerate(
            [(5e-9, 999_999.99995), (4.9e-9, 999_999.99994)]
        )
    ]
    rows += [dict(row) for row in rng.sample(rows, 60)]
    rows += [
        row | {"price": 51.0}
        for row in rng.sample(rows, 30)
        if row["symbol"] != "AAAUSDT"
    ]
    return _assign_arrival_order(rng, rows, "tick_id", "event_time")


def _generate_payload_variants(
    valid_fields: dict,
    numeric_keys: list[str],
    timestamp_keys: list[str],
    name_keys: list[str],
) -> list[str]:
    """Return variants of a valid payload with one edge-case field each, then malformed payloads."""
    field_cases = [
        (numeric_keys, JSON_NUMBER_CASES),
        (timestamp_keys, JSON_TIMESTAMP_CASES),
        (name_keys, JSON_NAME_CASES),
    ]
    overrides = [
        {key: literal}
        for keys, literals in field_cases
        for key in keys
        for literal in literals
    ]
    timestamped_fields = [
        valid_fields
        | {key: str(BASE_TIMESTAMP_MS + 700 * (i // 2)) for key in timestamp_keys}
        for i in range(999)
    ]
    payloads = [
        build_json_object(fields | override)
        for fields, override in zip(timestamped_fields, overrides)
    ]
    valid_json = build_json_object(timestamped_fields[0])
    return [
        *payloads,
        f" {valid_json}\n",
        valid_json.upper(),
        valid_json + "x",
        valid_json + "]",
        "{}",
        *MALFORMED_PAYLOADS,
    ]


def _messages(rng: random.Random) -> list[dict]:
    def build_payloads(
        symbol: str, numeric_fields: dict, timestamp_keys: list[str], **name_fields: str
    ) -> list[str]:
        encoded_names = {
            key: json.dumps(value)
            for key, value in {"symbol": symbol, **name_fields}.items()
        }
        return _generate_payload_variants(
            encoded_names | numeric_fields,
            list(numeric_fields),
            timestamp_keys,
            list(encoded_names),
        )

    tick_fields = {
        "price": "50.5",
        "price_change": "-2.75",
        "volume": "3",
        "high": "60",
        "low": "40",
    }
    coin_fields = {
        "current_price": "5",
        "volume_24h": "9",
        "price_change_24h": "2",
        "market_cap": "70",
    }
    indicator_fields = dict.fromkeys(
        ["sma", "ema", "rsi", "macd", "macd_signal", "bollinger_upper"], "9"
    )
    alert_fields = {"confidence": "0.9", "price_change": "3"}
    topics = DEFAULT_TOPICS
    payloads_by_topic = {
        topics.prices: build_payloads(
            "LUZEQUSDT", tick_fields, ["timestamp"], source="alder_websocket"
        ),
        topics.market_data: build_payloads(
            "luzeq", coin_fields, ["timestamp"], source="dune_api"
        ),
        topics.indicators: build_payloads(
            "LUZEQUSDT", indicator_fields, ["processed_at", "timestamp"]
        ),
        topics.anomalies: build_payloads(
            "ZEDUSDT", alert_fields, ["timestamp"], alert_type="VOLATILITY_SPIKE"
        ),
        topics.prices.upper(): ['{"symbol":"AAAUSDT","price":1}', None],
    }
    messages = [
        (topic, payload)
        for topic, payloads in payloads_by_topic.items()
        for payload in payloads
    ]
    rng.shuffle(messages)
    rows = [
        {
            "message_id": 1000 + 13 * i,
            "topic": topic,
            "partition_no": i % 3,
            "payload": payload,
            "arrived_at": timestamp_at(i * 9.000001, hours=23),
        }
        for i, (topic, payload) in enumerate(messages)
    ]
    return rows[:5] + rows + rng.sample(rows, 40) + [rows[9]] * 200


def _generate_frames() -> list[dict]:
    alder_fields = {
        "s": '"LUZEQUSDT"',
        "C": "1",
        "e": '"ticker"',
        **dict.fromkeys("cPvhl", '"3.5"'),
    }
    numeric_fields = dict.fromkeys(
        ["price", "volume_24h", "high_24h", "low_24h"], '"7.25"'
    )
    birch_fields = {
        "type": '"ticker"',
        "product_id": '"LUZEQ-USD"',
        "time": '"2025-02-28T23:00:00Z"',
    }
    timestamps = [
        "2025-02-28T23:00:00.123999Z",
        "2025-03-01T01:00:00+02:00",
        "2025-02-28T23:00:01",
    ]
    cedar_quotes = [
        *(
            {"c": ["5", "1"], "v": ["1", 2], "h": ["1", "6"], "l": ["1", "4"]},
            {"c": [5]},
        ),
        *({"c": []}, {"c": None}, {"c": ["5"], "v": ["1"]}, {"c": ["5"], "h": None}),
        *({"C": [5]}, []),
    ]
    payloads_by_venue = {
        "alder": _generate_payload_variants(alder_fields, list("cPv"), ["E"], ["s"]),
        "birch": [
            *_generate_payload_variants(
                birch_fields | numeric_fields,
                list(numeric_fields),
                [],
                list(birch_fields),
            ),
            *(
                build_json_object(
                    birch_fields | numeric_fields | {"time": f'"{timestamp}"'}
                )
                for timestamp in timestamps
            ),
            build_json_object(
                birch_fields | numeric_fields | {"product_id": '"NEW-COIN-USD"'}
            ),
            build_json_object(birch_fields | numeric_fields | {"product_id": "7"}),
        ],
        "cedar": [
            *(json.dumps([1, quote, "ticker", "XLUZEQ/USD"]) for quote in cedar_quotes),
            *(
                json.dumps([1, cedar_quotes[0], "ticker", *suffix])
                for suffix in ([], [None], ["A/B-C", 5])
            ),
            *MALFORMED_PAYLOADS,
        ],
        "Alder": [build_json_object(alder_fields | {"E": "1"})],
    }
    frames = [
        (venue, payload)
        for venue, payloads in payloads_by_venue.items()
        for payload in payloads
    ]
    return [
        {
            "frame_id": i,
            "venue": venue,
            "payload": payload,
            "received_at": timestamp_at(i * 30.0007, hours=23),
        }
        for i, (venue, payload) in enumerate(frames)
    ]


def _generate_polls() -> list[dict]:
    numeric_keys = [
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_percentage_24h",
    ]
    name_fields = {"id": '"luzeq"', "symbol": '"luzeq"', "name": '"Lu\\"z, é"'}
    coin_fields = name_fields | dict.fromkeys(numeric_keys, "12.5")
    valid_json = build_json_object(coin_fields)
    variants = _generate_payload_variants(
        coin_fields, numeric_keys[:2], [], list(name_fields)
    )
    responses = [
        (200, f"[{valid_json},{variant},{valid_json}]")
        for variant in variants
        if variant is not None
    ]
    responses += [(status, f"[{valid_json}]") for status in (None, 399, 400, 503)]
    responses += [
        (200, body)
        for body in (*MALFORMED_PAYLOADS, "[]", valid_json, f"[{valid_json}] and more")
    ]
    return [
        {
            "poll_id": i,
            "http_status": status,
            "body": body,
            "polled_at": timestamp_at(i * 30.0007, hours=23),
        }
        for i, (status, body) in enumerate(responses)
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    coin_symbols = ["LUZEQ", "luzeq", "temoj", "øre", *(f"C{i}" for i in range(12))]
    rows = [
        {
            "symbol": _maybe_inject_edge_case(
                rng, rng.choice(coin_symbols), EDGE_CASE_SYMBOLS
            ),
            "current_price": _maybe_inject_edge_case(
                rng, float(rng.randint(48, 52)), EDGE_CASE_NUMBERS
            ),
            "market_cap": _maybe_inject_edge_case(
                rng, rng.randint(1, 6) * 1e6, EDGE_CASE_NUMBERS
            ),
            "price_change_24h": _maybe_inject_edge_case(
                rng, rng.randint(-3, 3) * 60.0, EDGE_CASE_NUMBERS
            ),
            "volume_24h": _maybe_inject_edge_case(rng, 7.0, EDGE_CASE_NUMBERS),
            "event_time": _maybe_inject_edge_case(
                rng,
                _generate_timestamp(rng),
                [timestamp_at(hours=25), timestamp_at(hours=24)],
                0.3,
            ),
            "source": "dune_api",
        }
        for _ in range(600)
    ]
    return _assign_arrival_order(rng, rows, "snapshot_id", "event_time")


def _generate_readings(rng: random.Random) -> list[dict]:
    indicator_columns = ("sma", "ema", "macd", "bollinger_upper", "bollinger_lower")
    rows = [
        {
            "symbol": _maybe_inject_edge_case(
                rng,
                rng.choice([*TRADING_PAIRS[:3], *TRADING_PAIRS[:1] * 3]),
                EDGE_CASE_SYMBOLS,
            ),
            "rsi": rng.choice(
                [*EDGE_CASE_NUMBERS, 29.0, 30.0, 70.0, 71.0, 100.0, 100.5]
            ),
            "processed_at": _maybe_inject_edge_case(
                rng, _generate_timestamp(rng), [timestamp_at(hours=25)], 0.3
            ),
            **{
                column: _maybe_inject_edge_case(
                    rng, rng.uniform(-5, 5), EDGE_CASE_NUMBERS, 0.3
                )
                for column in indicator_columns
            },
        }
        for _ in range(400)
    ]
    return _assign_arrival_order(rng, rows, "reading_id", "processed_at")


def _generate_alerts(rng: random.Random) -> list[dict]:
    alert_types = [
        "VOLATILITY_SPIKE",
        "VOLATILITY_SPIKE",
        "VOLUME_SPIKE",
        "volatility_spike",
        None,
    ]
    burst_times = [
        timestamp_at(seconds, hours=24)
        for seconds in (-100, -50, 0, 59.999999, 119.999999, 3600)
    ]
    rows = [
        {
            "symbol": _maybe_inject_edge_case(
                rng, rng.choice(TRADING_PAIRS[:2]), EDGE_CASE_SYMBOLS
            ),
            "alert_type": _maybe_inject_edge_case(
                rng, rng.choice(alert_types), ["UNKNOWN"]
            ),
            "price_change": _maybe_inject_edge_case(
                rng, rng.uniform(-15, 15), EDGE_CASE_NUMBERS, 0.3
            ),
            "confidence": rng.choice([None, math.nan, 0.0, 0.8, 0.9]),
            "sent_severity": "critical",
            "event_time": _maybe_inject_edge_case(
                rng, _generate_timestamp(rng), burst_times, 0.35
            ),
        }
        for _ in range(500)
    ]
    return _assign_arrival_order(rng, rows, "alert_id", "event_time")


def _generate_requests(rng: random.Random) -> list[dict]:
    symbols = [
        *TRADING_PAIRS,
        "",
        " ",
        "\tluzequsdt ",
        "øreusdt",
        "AB",
        "B!!",
        "NOPE",
        "a') OR ('1",
    ]
    edge_case_lists = [
        None,
        "",
        " , ,",
        ",".join(["ZEDUSDT"] * 20),
        "ZEDUSDT" + "," * 20,
    ]
    return [
        {
            "request_id": i,
            "symbols": _maybe_inject_edge_case(
                rng, ",".join(rng.choices(symbols, k=i % 6 + 1)), edge_case_lists, 0.4
            ),
            "lookback_hours": rng.choice([None, -1, 0, 1, 6, 2**31 - 1]),
            "row_limit": rng.choice([None, -1, 0, 1, 3, 2**31 - 1]),
            "requested_at": _maybe_inject_edge_case(
                rng,
                _generate_timestamp(rng),
                [timestamp_at(-9), timestamp_at(900), timestamp_at(days=400)],
                0.2,
            ),
        }
        for i in range(200)
    ]
