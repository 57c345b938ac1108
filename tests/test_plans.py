"""Tests comparing each plan with its reference SQL on sample, edge-case and empty datasets."""

import re
from importlib.resources import files
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from quotemill.cli import get_all_plans
from quotemill.sources.inputs import read_table
from tests.support import assert_matches_sql, get_physical_plan

pytestmark = pytest.mark.filterwarnings("ignore:.*lacks the data sets")

PLANS = get_all_plans()
PLANS_WITH_SQL = [
    name for name in PLANS if (files("quotemill.plans") / f"sql/{name}.sql").is_file()
]
# Matches cross joins, row-at-a-time Python UDFs and unpartitioned windows.
UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\(\S+ [AD]"
)


@pytest.fixture(scope="module")
def checked_writes():
    """Fail Parquet writes whose plans contain unscalable operators. Each table is checked once."""
    original_write = DataFrameWriter.parquet
    checked_tables = set()

    def check_then_write(writer: DataFrameWriter, path: str) -> None:
        table_key = (re.sub("[0-9a-f]{32}", "", path), *writer._df.columns)
        if table_key not in checked_tables:
            checked_tables.add(table_key)
            assert not re.findall(
                UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(writer._df)
            )
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_then_write)
        yield


@pytest.fixture(scope="module")
def comparisons(checked_writes, run_ahead, spark, sample_dir, odd_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def compare_with_sql(market: str, name: str) -> None:
        result_df = PLANS[name](spark, data_dirs[market])
        assert_matches_sql(result_df, name, data_dirs[market])
        assert not re.findall(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result_df))

    return run_ahead(compare_with_sql)


def test_scan_pushes_down_symbol_and_time_filters_and_prunes_columns(spark, sample_dir):
    plan = get_physical_plan(
        PLANS["price_analytics_report"](spark, sample_dir, [" luzequsdt"])
    )
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert (
        "EqualTo(symbol,LUZEQUSDT)" in pushed_filters
        and "GreaterThanOrEqual(event_time" in pushed_filters
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "tick_id",
        "symbol",
        "price",
        "volume",
        "event_time",
    ]


def test_payloads_are_parsed_once(spark, sample_dir):
    for name in ("parse_tick_messages", "message_time_repair", "venue_symbol_usage"):
        assert (
            get_physical_plan(PLANS[name](spark, sample_dir)).count("parseJson(") == 1
        )


def test_fault_report_parses_each_topic_once(spark, sample_dir):
    plan = get_physical_plan(PLANS["message_faults_by_consumer"](spark, sample_dir))
    assert (
        plan.count("parseJson(")
        == len(set(re.findall(r"PushedFilters: .*topic.*", plan)))
        == 3
    )
