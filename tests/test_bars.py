"""Test batch bar aggregation against a trade-by-trade reference implementation."""

from __future__ import annotations

import statistics

import pytest

from tests import by_hand, made_up
from tests.made_up import RULES, at, make_trade
from tests.support import assert_rows_equal, column, collect_rows
from tickloom.jobs.bars import IncrementalTickBars
from tickloom.plans import bars, ingest
from tickloom.plans.inputs import read_bar_rules
from tickloom.sources.tables import read_table

TRADES = made_up.trades(900)
TICK_TRADES = by_hand.filter_valid_trades(TRADES, "tick imbalance", **RULES)
BAR_SEQ_KEY = ["symbol", "bar_seq"]


def make_rule_tables(bar_type: str, threshold: float) -> dict:
    settings = [{"product_id": "LOW-USD", "bar_type": bar_type, "threshold": threshold}]
    return {"symbol_map": made_up.SYMBOL_MAP, "bar_settings": settings}


def test_tick_bars_match_hand_computed_values(spark, tables):
    trades = [
        (0, "buy", 10, 1),
        (2, "sell", 11, 2),
        (3, "buy", 12, 1),
        (5, "buy", 11.5, 0.5),
    ]
    trades += [(9, "sell", 11, 1), (10, "sell", 10.5, 4), (12, "buy", 10.5, 1)]
    tables.add(trades=[make_trade(*values) for values in trades], **RULES)
    assert [
        list(row.values())[3:]
        for row in collect_rows(bars.tick_bars(spark, tables.dir).orderBy("bar_seq"))
    ] == [
        [10, 12, 10, 11.5, 4.5, 49.75, at(0), at(5), 2, 4],
        [11, 11, 10.5, 10.5, 5, 53, at(9), at(10), -2, 2],
    ]
    microstructure = collect_rows(
        bars.tick_bar_microstructure(spark, tables.dir).orderBy("bar_seq")
    )
    assert [list(row.values())[3:] for row in microstructure] == [
        [0.5, 5, 0.8, 2, 1, 0.7395, 0],
        [-1, 1, 2, 0, 2, 0.25, 4],
    ]


@pytest.mark.parametrize("query", [bars.tick_bars, bars.tick_bar_microstructure])
def test_tick_bars_match_reference_with_skewed_symbol(spark, tables, cut_series, query):
    tables.add(trades=TRADES, **RULES)
    assert_rows_equal(
        query(spark, tables.dir), by_hand.build_tick_bars(TICK_TRADES), BAR_SEQ_KEY
    )


def test_bars_and_runs_cross_multiple_span_boundaries(spark, tables, cut_series):
    sides = (
        ["buy", "sell"] * 60
        + ["buy"] * 45
        + ["sell"] * 150
        + ["buy"] * 49
        + ["sell", "buy"] * 30
        + ["buy"] * 20
    )
    trades = [
        make_trade(seq, side, price=30_000 + seq % 7 / 100)
        for seq, side in enumerate(sides)
    ]
    rules = make_rule_tables("tick imbalance", 50)
    expected = list(
        by_hand.build_tick_bars(
            by_hand.filter_valid_trades(trades, "tick imbalance", **rules)
        )
    )
    assert [bar["max_sell_run"] for bar in expected] == [95, 50, 5]
    assert_rows_equal(
        bars.tick_bar_microstructure(spark, tables.add(trades=trades, **rules).dir),
        expected,
        BAR_SEQ_KEY,
    )


def test_consolidated_bars_use_event_time_order_across_exchanges(
    spark, tables, cut_series
):
    expected = by_hand.build_tick_bars(
        TICK_TRADES, "product_id", order=["ts", "trade_seq"]
    )
    result_df = bars.tick_bars_consolidated(
        spark, tables.add(trades=TRADES, **RULES).dir
    )
    assert_rows_equal(result_df, expected, ["product_id", "bar_seq"])


def test_assigns_every_valid_trade_to_its_bar(spark, tables, cut_series):
    expected = []
    for symbol_trades in by_hand.group_rows(TICK_TRADES, "symbol").values():
        closed_bars, open_bar_trades = by_hand.split_at_imbalance(symbol_trades)
        expected += [
            row | {"closes_bar": row is bar[-1], "bar_complete": True}
            for bar in closed_bars
            for row in bar
        ]
        expected += [
            row | {"closes_bar": False, "bar_complete": False}
            for row in open_bar_trades
        ]
    assert_rows_equal(
        bars.tick_bar_assignment(spark, tables.add(trades=TRADES, **RULES).dir),
        expected,
        ["trade_seq"],
    )


def test_open_state_resets_after_bar_closes(spark, tables):
    trades = [
        make_trade(1),
        make_trade(2),
        make_trade(3, "sell", 7, 2, symbol="HOT/USD"),
        make_trade(4, "buy", 8, 1, symbol="HOT/USD"),
    ]
    state = collect_rows(
        bars.tick_bar_open_state(spark, tables.add(trades=trades, **RULES).dir).orderBy(
            "symbol"
        )
    )
    assert [list(row.values()) for row in state] == [
        ["HOT/USD", 0, None, 2, 1, 0, 3, 22, 7, 8, 7, at(3)],
        ["LOW/USD", 1, at(2), 0, 0, 0, 0, 0, None, None, None, None],
    ]


def test_sweep_includes_thresholds_valid_only_after_scaling(spark, tables, cut_series):
    expected = []
    for factor in (0.5, 1, 2, 4):
        scaled_settings = [
            row | {"threshold": row["threshold"] * factor}
            for row in made_up.BAR_SETTINGS
        ]
        valid_trades = by_hand.filter_valid_trades(
            TRADES, "tick imbalance", made_up.SYMBOL_MAP, scaled_settings
        )
        for symbol_trades in by_hand.group_rows(valid_trades, "symbol").values():
            closed_bars, open_bar_trades = by_hand.split_at_imbalance(symbol_trades)
            durations = [
                (bar[-1]["ts"] - bar[0]["ts"]).total_seconds() for bar in closed_bars
            ]
            metrics = {
                "n_bars": len(closed_bars),
                "mean_ticks": (
                    statistics.fmean(map(len, closed_bars)) if closed_bars else None
                ),
                "max_ticks": max(map(len, closed_bars), default=None),
                "mean_seconds": statistics.fmean(durations) if closed_bars else None,
                "open_ticks": len(open_bar_trades),
            }
            expected.append(symbol_trades[0] | metrics | {"factor": factor})
    assert {row["factor"] for row in expected if row["symbol"] == "OFF/USD"} == {2, 4}
    result_df = bars.tick_threshold_sweep(spark, tables.add(trades=TRADES, **RULES).dir)
    assert_rows_equal(result_df, expected, ["symbol", "factor"])


def test_incremental_job_recovers_from_crash_and_is_idempotent(
    spark, tables, workspace, crash_before
):
    rules = read_bar_rules(spark, tables.add(trades=TRADES[:300], **RULES).dir)
    job = IncrementalTickBars(spark, workspace)
    crash_before("open_bars")
    with pytest.raises(OSError, match="made-up crash"):
        job.extend(read_table(spark, tables.dir, "trades"), rules)
    tables.add(trades=TRADES[300:])
    for _ in range(2):
        job.extend(read_table(spark, tables.dir, "trades"), rules)
    assert job.progress == TRADES[-1]["trade_seq"]
    assert_rows_equal(
        job.bars.read(), by_hand.build_tick_bars(TICK_TRADES), BAR_SEQ_KEY
    )


def test_volume_bars_match_hand_computed_values(spark, tables):
    trades = [
        make_trade(1, price=100, volume=4),
        make_trade(2, price=101, volume=6),
        make_trade(3, price=99, volume=25),
    ]
    result_df = bars.volume_bars(
        spark, tables.add(trades=trades, **make_rule_tables("volume", 10)).dir
    )
    assert [
        list(row.values())[3:] for row in collect_rows(result_df.orderBy("bar_seq"))
    ] == [
        [100, 101, 100, 101, 10, at(1), at(2)],
        [101, 101, 99, 99, 10, at(2), at(3)],
        [99, 99, 99, 99, 10, at(3), at(3)],
    ]


def test_volume_bars_match_reference_with_skewed_product(spark, tables, cut_series):
    result_df = bars.volume_bars(spark, tables.add(trades=TRADES, **RULES).dir)
    expected = by_hand.volume_bars(
        by_hand.filter_valid_trades(TRADES, "volume", **RULES)
    )
    assert_rows_equal(result_df.drop("unique_id"), expected, ["product_id", "bar_seq"])


def test_volume_bars_have_unique_ids_on_sample_data(spark, sample):
    valid_trades = by_hand.filter_valid_trades(
        sample.rows("trades"),
        "volume",
        sample.rows("symbol_map"),
        sample.rows("bar_settings"),
    )
    actual = collect_rows(bars.volume_bars(spark, sample.dir))
    assert len({row.pop("unique_id") for row in actual}) == len(actual)
    assert_rows_equal(
        actual, by_hand.volume_bars(valid_trades), ["product_id", "bar_seq"]
    )


def test_large_trades_split_across_volume_bars_without_precision_loss(spark, tables):
    trades = [
        make_trade(1, volume=1e-8),
        make_trade(2, volume=1.5e11),
        make_trade(3, volume=999_999.99999999),
    ]
    result_df = bars.volume_bars(
        spark, tables.add(trades=trades, **make_rule_tables("volume", 1e6)).dir
    )
    assert column(result_df, "bar_seq") == list(range(150_001))


def test_time_windows_are_start_inclusive_and_break_ties_by_arrival_order(
    spark, tables
):
    seconds_and_prices = [
        (59.999999, 3),
        (0, 1),
        (0, 2),
        (60, 4),
        (-at(0).timestamp() - 1, 5),
    ]
    trades = [
        make_trade(i, price=price, ts=at(seconds))
        for i, (seconds, price) in enumerate(seconds_and_prices)
    ]
    result_df = bars.time_bars(
        spark, tables.add(trades=trades, **make_rule_tables("time", 60.9)).dir
    )
    assert [
        list(row.values())[1:]
        for row in collect_rows(result_df.orderBy("window_start"))
    ] == [
        [at(-at(0).timestamp() - 60), by_hand.EPOCH, 5, 5, 5, 5, 1, 1],
        [at(0), at(60), 1, 3, 1, 3, 3, 3],
        [at(60), at(120), 4, 4, 4, 4, 1, 1],
    ]


def test_invalid_settings_are_skipped_and_reported(spark, tables, workspace):
    result_df = bars.configured_bars(
        spark, tables.add(trades=TRADES, **RULES).dir, workspace
    )
    assert "OFF-USD" not in column(result_df, "product_id")
    assert set(column(result_df.filter("product_id = 'LOW-USD'"), "bar_type")) == {
        "tick imbalance",
        "volume",
    }
    reasons = column(spark.read.parquet(f"{workspace}/unusable_settings"), "reason")
    assert reasons == ["unknown_bar_type"] + ["unusable_threshold"] * 3


def test_trade_validation_reports_first_failed_check(spark, tables):
    cases = [
        ("unknown_symbol", {"symbol": "LOW/USD ", "side": "hold"}),
        ("unknown_symbol", {"symbol": None}),
        ("bad_side", {"side": None, "price": -1.0}),
        ("bad_price", {"price": 0.0, "volume": None}),
        ("bad_volume", {"volume": None, "ts": None}),
        ("no_time", {"ts": None, "symbol": "OFF/USD"}),
        ("no_threshold", {"symbol": "OFF/USD"}),
        ("ok", {"exchange": None}),
    ]
    tables.add(
        trades=[
            make_trade(seq) | overrides for seq, (_, overrides) in enumerate(cases)
        ],
        **RULES,
    )
    assert column(
        ingest.validate_trades(spark, tables.dir), "verdict", "trade_seq"
    ) == [verdict for verdict, _ in cases]
