"""Tests for physical plan properties that matter at scale, and for behaviour on empty inputs."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from tests.support import DataDirectory
from tickloom.cli.batch_commands import QUERIES
from tickloom.sources.tables import INPUT_TABLE_SCHEMAS


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(name: str, data: DataDirectory = sample) -> str:
        QUERIES[name](spark, data.dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("tick_bar_microstructure", 1),
        ("tick_threshold_sweep", 1),
        ("volume_bars", 1),
        ("time_bars", 1),
        ("configured_features", 1),
        ("horizon_backtest", 1),
        ("serving_features", 1),
        ("bar_shape", 0),
        ("dashboard_candles", 0),
    ],
)
def test_plan_shuffles_at_most_once_without_python_udfs_or_cross_joins(
    plan_of, name, n_shuffles
):
    operators = parse_plan_operators(plan_of(name))
    assert operators.count("Exchange") == n_shuffles
    assert not [
        operator
        for operator in operators
        if re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operator)
    ]


def test_split_series_data_is_shuffled_once(plan_of, tables, cut_series):
    plan = plan_of("return_moments", tables.add(stored_bars=made_up.bars(400)))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    assert (
        len(shuffle_inputs) > 1
        and sum("close#" in columns for columns in shuffle_inputs) == 1
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert (
        "struct<product_id:string,close:double,start_time:timestamp,end_time:timestamp>"
        in plan_of("wilder_rsi")
    )
    assert "GreaterThanOrEqual(end_time," in plan_of("labelled_bars")
    assert "GreaterThan(start_time," in plan_of("dashboard_candles")
    assert re.search(
        r"PushedFilters:.*In\(product_id.*LessThanOrEqual\(end_timestamp",
        plan_of("offline_store_read"),
    )


def test_json_is_parsed_once(plan_of):
    plan_nodes = re.split(r"^\(\d+\) ", plan_of("serving_features"), flags=re.MULTILINE)
    assert sum(node.count("parseJson") for node in plan_nodes) == 1


def test_empty_tables_return_empty_results(spark, tables):
    tables.add(**dict.fromkeys(INPUT_TABLE_SCHEMAS, ()))
    with ThreadPoolExecutor(4) as pool:
        counts = dict(
            zip(
                QUERIES,
                pool.map(
                    lambda query: len(query(spark, tables.dir).collect()),
                    QUERIES.values(),
                ),
            )
        )
    assert {name: count for name, count in counts.items() if count} == {
        "dataset_fingerprint": 1
    }
