"""Tests for topic resolution and payload validation edge cases. The messages are synthetic."""

import pytest

from quotemill.functions.payloads import with_parsed_json
from quotemill.plans import quality, stores
from quotemill.session import JSON_SETTINGS, PRICE_TOPIC_SETTING
from quotemill.settings import DEFAULT_TOPICS
from quotemill.sources.inputs import resolve_topics
from tests.support import timestamp_at, collect_column_by_key, settings, write_tables

QUOTE_PAYLOAD = '{"symbol": "AAA", "price": 1}'


@pytest.fixture
def log_of(tmp_path):
    """Return a function that writes (topic, payload) pairs to the broker log, with IDs from 0."""

    def write_messages(*messages: tuple[str, str]) -> str:
        rows = [
            {
                "message_id": i,
                "topic": topic,
                "payload": payload,
                "arrived_at": timestamp_at(),
            }
            for i, (topic, payload) in enumerate(messages)
        ]
        return write_tables(tmp_path, topic_messages=rows)

    return write_messages


def test_topics_resolve_by_suffix_and_routing_is_case_sensitive(spark, log_of):
    data_dir = log_of(
        ("ore-prices", QUOTE_PAYLOAD),
        ("Ore-prices", QUOTE_PAYLOAD),
        ("ore-market-data", QUOTE_PAYLOAD),
    )
    routed_by_topic = collect_column_by_key(
        quality.topic_progress_stream(spark, data_dir), "topic", "routed"
    )
    assert routed_by_topic == {
        "ore-prices": True,
        "Ore-prices": False,
        "ore-market-data": True,
    }


def test_ambiguous_price_topic_requires_explicit_setting(spark, log_of):
    data_dir = log_of(("ore-prices", QUOTE_PAYLOAD), ("oil-prices", QUOTE_PAYLOAD))
    with pytest.raises(ValueError, match=PRICE_TOPIC_SETTING):
        resolve_topics(spark, data_dir)
    with settings(spark, {PRICE_TOPIC_SETTING: "oil-prices"}):
        assert quality.parse_tick_messages(spark, data_dir).select(
            "message_id"
        ).collect() == [(1,)]


def test_falsy_json_values_are_rejected_as_symbols(spark, log_of):
    symbols = ["false", "0", "0.0", "[]", "{ }", '"false"', '"0"', "7"]
    messages = [
        (DEFAULT_TOPICS.prices, f'{{"symbol": {symbol}, "price": 1}}')
        for symbol in symbols
    ]
    parsed_df = quality.parse_tick_messages(spark, log_of(*messages))
    assert collect_column_by_key(parsed_df, "message_id", "symbol") == {
        5: "false",
        6: "0",
        7: "7",
    }


def test_alert_type_must_be_string(spark, log_of):
    alert_types = ["5", '{"a": 1}', "true", '"5"']
    messages = [
        (DEFAULT_TOPICS.anomalies, f'{{"symbol": "AAA", "alert_type": {alert_type}}}')
        for alert_type in alert_types
    ]
    stored_df = stores.anomalies_append(spark, log_of(*messages))
    assert collect_column_by_key(stored_df, "message_id", "alert_type") == {3: "5"}


def test_jobs_allow_duplicate_json_keys_but_transform_leaves_config_unchanged(
    spark, log_of
):
    new_session, (config_key,) = spark.newSession(), JSON_SETTINGS
    with_parsed_json(new_session.range(1).selectExpr("'{}' AS payload"))
    assert new_session.conf.get(config_key) == "false"
    data_dir = log_of(
        (DEFAULT_TOPICS.prices, '{"symbol": "AAA", "price": 1, "price": 2}')
    )
    assert quality.parse_tick_messages(new_session, data_dir).first().price == 2
