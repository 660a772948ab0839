"""Query tests on small inputs with hand-calculated expected results.

Bars open at 100 unless stated, so a close of 101 is a return of 1%. 2024-01-01 is a Monday.
"""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import sqrt

import pytest

from quotemill.queries import analytics, checks, funds, loading, marts
from tests.support.responses import make_payload_row, make_series_body
from tests.support.rows import (
    FETCHED_AT,
    INPUT_TABLES,
    assert_same_rows,
    make_bar,
    price,
    to_tuples,
    make_fund_version,
    write_inputs,
)

USABLE = make_series_body([])
LIMITED = '{"Note": "wait"}'


def day(number: int) -> date:
    """Return the `number`th day of 2024."""
    return date(2023, 12, 31) + timedelta(number)


def fetched_at_minute(number: int) -> datetime:
    return make_payload_row("", 0, "", number, None)[3]


def make_bars_from_closes(
    symbol: str, *closes: float | None, first: int = 1
) -> list[tuple]:
    """Build bars on consecutive days starting at day `first`; a None close skips that day."""
    return [
        make_bar(symbol, day(n), close)
        for n, close in enumerate(closes, first)
        if close is not None
    ]


def make_flat_bar(symbol: str, number: int, price_level: float) -> tuple:
    return make_bar(symbol, day(number), price_level, price_level)


def make_zero_open_bar(symbol: str, number: int) -> tuple:
    return make_bar(symbol, day(number), 5, open_=0)


def make_raw_price_row(
    symbol: str | None, price_date: date | None, *ohlc: float | None, volume=1
) -> tuple:
    return (
        symbol,
        price_date,
        *(v if v is None else price(v) for v in ohlc),
        volume,
        FETCHED_AT,
    )


def make_scd2_row(
    key: int,
    symbol: str,
    start_day: int,
    end_day: int | None,
    is_current,
    category="Equity",
) -> tuple:
    return (
        *make_fund_version(key, symbol, category)[:6],
        day(start_day),
        end_day and day(end_day),
        is_current,
    )


def make_fund_list(*symbols: str) -> list[tuple]:
    return [make_fund_version(0, symbol)[1:6] for symbol in symbols]


def make_current_versions(*symbols: str) -> list[tuple]:
    return [make_fund_version(key, symbol) for key, symbol in enumerate(symbols, 1)]


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Return a query runner that takes input rows by table name; omitted tables are empty."""

    def run_query(query: Callable, **rows_by_table: list[tuple]) -> list[tuple]:
        inputs = {table: rows_by_table.get(table.name, []) for table in INPUT_TABLES}
        return to_tuples(query(spark, write_inputs(tmp_path, inputs)))

    return run_query


def test_calendar_coverage(run):
    sunday = date(2021, 1, 3)
    bars = [
        make_bar("A", sunday, 1),
        make_bar("?", sunday, 1),
        make_bar("A", date(2031, 1, 1), 1),
    ]
    actual = sorted(run(marts.calendar_coverage, etf_prices=bars))
    assert (len(actual), actual[0][0], actual[-1][0]) == (4018, 20200101, 20301231)
    assert [row for row in actual if row[-1]] == [
        (
            20210103,
            sunday,
            2021,
            1,
            1,
            "January  ",
            53,
            3,
            0,
            "Sunday   ",
            True,
            True,
            2,
        )
    ]


def test_closing_prices(run):
    bars = [
        *make_bars_from_closes("A", 0, None, 7),
        *make_bars_from_closes("a", 1),
        *make_bars_from_closes("B", 2),
    ]
    bars += [make_bar("A", date(2019, 12, 31), 3)]
    dimension = [*make_current_versions("A", "A"), make_scd2_row(3, "B", 1, None, None)]
    actual = run(marts.closing_prices, etf_prices=bars[::-1], dim_etf=dimension)
    assert actual == [(day(1), "A", 0), (day(3), "A", 7)]


def test_latest_bars(run):
    bars = [
        *make_bars_from_closes("a", *[1] * 10),
        *make_bars_from_closes("B", *[1] * 10),
        make_bar("?", date(2040, 1, 1), 1),
    ]
    actual = [row[:2] for row in run(marts.latest_bars, etf_prices=bars)]
    assert actual[:3] == [("?", date(2040, 1, 1)), ("B", day(10)), ("a", day(10))]
    assert actual[18:] == [("a", day(2)), ("B", day(1))]


def test_correlation_summary(run):
    bars = [
        *make_bars_from_closes("SPY", 101, 102, 103),
        *make_bars_from_closes("SAME", 102, 104, 106),
        *make_bars_from_closes("FLAT", 1, 1, 1),
    ]
    bars += [
        *make_bars_from_closes("HALF", 101, 103, 102),
        *make_bars_from_closes("ZERO", 101, 105, 101),
        make_flat_bar("APART", 9, 5),
    ]
    dimension = make_current_versions("SPY", "SAME", "FLAT", "HALF", "ZERO", "APART")
    assert run(marts.correlation_summary, etf_prices=bars, dim_etf=dimension) == [
        ("FLAT", None, "Ujemna"),
        ("SAME", 1, "Bardzo wysoka"),
        ("HALF", price(0.5), "Niska"),
        ("ZERO", 0, "Ujemna"),
    ]


def test_best_fund_per_day(run):
    bars = [
        *make_bars_from_closes("A", 102, 99),
        *make_bars_from_closes("B", 102),
        *make_bars_from_closes("?", 150),
    ]
    bars += [make_zero_open_bar("B", 2), make_zero_open_bar("A", 3)]
    assert sorted(
        run(
            marts.best_fund_per_day,
            etf_prices=bars,
            dim_etf=make_current_versions("A", "B"),
        )
    ) == [
        (day(1), "A", "A Fund", "Equity", 2),
        (day(1), "B", "B Fund", "Equity", 2),
        (day(2), "A", "A Fund", "Equity", -1),
    ]


def test_volatility_by_quarter(run):
    """Day 91 is March 31, the last day of Q1."""
    bars = [
        *make_bars_from_closes("A", 101, 103, 105, first=90),
        make_zero_open_bar("A", 1),
        make_zero_open_bar("A", 200),
    ]
    assert sorted(
        run(
            marts.volatility_by_quarter,
            etf_prices=bars,
            dim_etf=make_current_versions("A", "A"),
        )
    ) == [
        ("A", 2024, 1, 3, 2, price(1.4142)),
        ("A", 2024, 2, 1, 5, None),
        ("A", 2024, 3, 1, None, None),
    ]


def test_adhoc_weekday_profile(run):
    markets = [
        (key, code, *"xxxxxx")
        for key, code in [(1, "LSE"), (2, "Nyse-Arca"), (3, "NYSE")]
    ]
    bars = [
        make_bar("A", day(1), 101),
        make_bar("A", day(8), 101),
        make_bar("B", day(1), 100),
        make_zero_open_bar("B", 7),
    ]
    dimension = [make_fund_version(0, "A", "Old"), *make_current_versions("A", "B")]
    actual = run(
        marts.adhoc_weekday_profile,
        etf_prices=bars,
        dim_etf=dimension,
        dim_market=markets,
    )
    assert sorted(actual) == [
        ("Equity", 0, "Nyse-Arca", 1, 1, 1000, None),
        ("Equity", 1, "Nyse-Arca", 3, 2, 3000, price(0.6667)),
    ]


def test_run_outcomes(run):
    requests = [make_payload_row("fine", 1, "A", 0, USABLE)] * 2
    requests += [
        make_payload_row("slow", 2, "A", 5, USABLE),
        make_payload_row("slow", 7, "B", 3, LIMITED),
    ]
    requests += [
        make_payload_row("slow", 9, "C", 6, None, 500),
        make_payload_row("bad", 1, "A", 8, "{"),
    ]
    assert sorted(run(loading.run_outcomes, api_payloads=requests)) == [
        ("bad", fetched_at_minute(8), "failed", 1, 0, 0, 1, "A", "invalid"),
        ("fine", fetched_at_minute(0), "complete", 1, 1, 0, None, None, None),
        ("slow", fetched_at_minute(3), "stopped", 3, 1, 1, 7, "B", "rate_limited"),
    ]


def test_refetch_list(run):
    requests = [
        make_payload_row("a", 1, "LAPSED", 0, USABLE),
        make_payload_row("a", 2, "MADE_UP", 1, LIMITED),
    ]
    requests += [
        make_payload_row("a", 3, "LAPSED", 2, USABLE),
        *[make_payload_row("a", 4, "SKIPPED", 3, USABLE)] * 2,
    ]
    requests += [
        make_payload_row("b", 1, "MADE_UP", 1, USABLE),
        make_payload_row("b", 2, "UNLISTED", 4, LIMITED),
    ]
    actual = run(
        loading.refetch_list,
        api_payloads=requests,
        etf_metadata=make_fund_list("LAPSED", "MADE_UP", "SKIPPED", "NEVER"),
        etl_watermark=[("LAPSED", day(4), None)],
    )
    assert sorted(actual) == [
        ("LAPSED", fetched_at_minute(0), 1, day(4)),
        ("NEVER", None, 0, None),
        ("SKIPPED", None, 1, None),
    ]


def test_load_failure_report(run, cluster_like):
    malformed_body = make_series_body(
        map(day, range(1, 6)), bad=[day(1), day(3), day(5)]
    )
    requests = [
        make_payload_row("a", 1, "A", 0, make_series_body([day(2)])),
        make_payload_row("a", 2, "A", 1, malformed_body),
    ]
    requests += [
        make_payload_row("a", 3, "A", 2, USABLE),
        *[make_payload_row("b", 1, "B", 3, LIMITED)] * 2,
    ]
    requests += [
        make_payload_row("c", 1, "B", 3, USABLE),
        make_payload_row("c", 2, "A", 7, USABLE),
    ]
    requests += [
        make_payload_row("d", 1, "B", 3, '{"Time Series (Daily)": {"2024-13-01": {}}}')
    ]
    requests += [
        make_payload_row("e", 1, "A", 8, USABLE),
        make_payload_row("e", 2, "A", 9, LIMITED, 503),
    ]
    assert sorted(run(loading.load_failure_report, api_payloads=requests)) == [
        (
            "a",
            2,
            "A",
            fetched_at_minute(1),
            200,
            "bad_field",
            None,
            day(3),
            True,
            1,
            fetched_at_minute(7),
        ),
        (
            "b",
            1,
            "B",
            fetched_at_minute(3),
            200,
            "rate_limited",
            "wait",
            None,
            False,
            0,
            fetched_at_minute(3),
        ),
        ("d", 1, "B", fetched_at_minute(3), 200, "bad_date", None, None, True, 0, None),
        (
            "e",
            2,
            "A",
            fetched_at_minute(9),
            503,
            "http_error",
            None,
            None,
            True,
            0,
            None,
        ),
    ]


def test_filter_new_bars(run):
    new_rows = [
        (1, 1, *make_bar("A", day(3), 1)),
        (2, 1, *make_raw_price_row("A", day(3), None, 1e9, 1, 1)),
    ]
    new_rows += [(3, 1, *make_bar("a", day(1), 1))]
    excluded_rows = [
        (4, 1, *make_bar("A", day(2), 1)),
        (5, 1, *make_bar(None, day(9), 1)),
        (6, 1, *make_bar("B", None, 1)),
    ]
    feed = [*new_rows, *excluded_rows, new_rows[0]]
    watermarks = [("A", day(2), None)]
    assert (
        sorted(run(loading.filter_new_bars, price_feed=feed, etl_watermark=watermarks))
        == new_rows
    )


def test_upsert_audit(run):
    feed = [
        (1, 2, *make_raw_price_row("A", day(2), None, 1, 1, 1)),
        (2, 9, *make_bar("A", day(2), 1)),
    ]
    feed += [
        (3, 2, *make_bar("A", day(2), 1)),
        *[(4, 2, *make_bar("A", day(1), 1))] * 2,
    ]
    actual = run(
        loading.upsert_audit, price_feed=feed, etf_prices=make_bars_from_closes("A", 1)
    )
    assert sorted(actual) == [(2, "A", 0, 2, day(2)), (9, "A", 1, 0, day(2))]


def test_ignored_corrections(run):
    feed_bars = [
        make_bar("A", day(1), 9),
        make_bar("A", day(1), 1),
        make_bar("A", day(2), 2, volume=7),
    ]
    feed_bars += [
        make_bar("A", day(3), 3),
        make_bar("A", day(4), 4),
        make_bar("B", day(1), 5),
    ]
    actual = run(
        loading.ignored_corrections,
        price_feed=[(feed_id, 1, *row) for feed_id, row in enumerate(feed_bars, 1)],
        etf_prices=make_bars_from_closes("A", 1, 2),
        etl_watermark=[("A", day(3), None)],
    )
    assert sorted(actual) == [
        ("A", day(2), "changed", 3, 2, 2, 1000, 7),
        ("A", day(3), "missing", 4, None, 3, None, 1000),
    ]


def test_bar_revisions(run):
    feed = [
        (n, 1, *make_bar("A", day(1), close))
        for n, close in enumerate([5, 1e8, 5, 6, 5], 1)
    ]
    assert sorted(run(loading.bar_revisions, price_feed=[*feed, feed[0]][::-1])) == [
        ("A", day(1), 1, 1, 100, 101, 4, 5, 1000, FETCHED_AT, 2, False),
        ("A", day(1), 2, 4, 100, 101, 5, 6, 1000, FETCHED_AT, 1, False),
        ("A", day(1), 3, 5, 100, 101, 4, 5, 1000, FETCHED_AT, 1, True),
    ]


def test_diff_fund_dimension(run):
    dimension = [
        make_fund_version(0, "A", "Old"),
        *make_current_versions("A", "B", "GONE"),
        make_scd2_row(9, "C", 1, None, None),
    ]
    fund_list = [
        *make_fund_list("A", "C"),
        ("B", "B fund", "Equity", "An index", "USD"),
    ]
    assert sorted(
        run(funds.diff_fund_dimension, dim_etf=dimension, etf_metadata=fund_list)
    ) == [
        ("A", "UNCHANGED", 1, None),
        ("B", "UPDATED", 2, "etf_name,index_tracked"),
        ("C", "NEW", None, None),
    ]


INCONSISTENT_VERSIONS = [
    make_scd2_row(1, "A", 1, None, True),
    make_scd2_row(2, "A", 5, 6, False),
    make_scd2_row(3, "A", 8, None, True),
    make_scd2_row(4, "B", 5, 2, None),
    make_scd2_row(5, "C", 3, 3, False),
    make_scd2_row(6, "C", 3, None, True),
]


def test_check_version_history(run):
    assert sorted(run(checks.check_version_history, dim_etf=INCONSISTENT_VERSIONS)) == [
        (1, "A", "extra_current"),
        (1, "A", "overlap"),
        (2, "A", "gap"),
        (4, "B", "backwards"),
        (4, "B", "bad_flag"),
        (4, "B", "no_current"),
    ]


def test_repair_fund_dimension(run):
    assert sorted(run(funds.repair_fund_dimension, dim_etf=INCONSISTENT_VERSIONS)) == [
        (*make_scd2_row(1, "A", 1, 5, False), True),
        (*make_scd2_row(2, "A", 5, 8, False), True),
        (*INCONSISTENT_VERSIONS[2], False),
        (*make_scd2_row(4, "B", 5, 5, False), True),
        (*INCONSISTENT_VERSIONS[4], False),
        (*INCONSISTENT_VERSIONS[5], False),
    ]


def test_check_columns(run):
    feed = [
        (1, 1, *make_raw_price_row("é" * 10, day(1), 99_999_999.9999, 1, 1, 1)),
        (2, 1, *make_bar("", day(1), 1)),
    ]
    feed += [(3, 1, *make_raw_price_row("ELEVEN_LONG", None, 1, 1, -1e8, 1))] * 2
    change_log = [(7, "A", FETCHED_AT, "n" * 100, "c" * 51, None, None)]
    assert sorted(
        run(checks.check_columns, price_feed=feed, etf_metadata_log=change_log)
    ) == [
        ("etf_metadata_log", 7, "category", "too_long"),
        ("price_feed", 3, "low", "overflow"),
        ("price_feed", 3, "price_date", "missing"),
        ("price_feed", 3, "symbol", "too_long"),
    ]


def test_check_unique_keys(run):
    incomplete_row = make_raw_price_row("A", day(1), None, 1, 1, 1)
    complete_row = make_raw_price_row("A", day(1), 1, 1, 1, 1)
    feed = [
        (1, 1, *incomplete_row),
        (1, 1, *incomplete_row),
        (2, 1, *incomplete_row),
        (3, 1, *complete_row),
    ]
    feed += [
        (4, 1, *make_bar("a", day(1), 1)),
        *[(5, 1, *make_bar(None, day(1), 1))] * 2,
    ]
    assert run(checks.check_unique_keys, price_feed=feed) == [("A", day(1), 4, 3, 2)]


def test_check_accepted_symbols(run):
    bar_keys = [
        ("A", day(1)),
        (None, day(1)),
        ("A ", None),
        ("a", day(2)),
        ("a", day(5)),
        ("a", None),
    ]
    feed = [
        (n, 1, *make_bar(symbol, price_date, 1))
        for n, (symbol, price_date) in enumerate(bar_keys)
    ]
    feed += feed[3:4]
    actual = run(
        checks.check_accepted_symbols, price_feed=feed, etf_metadata=make_fund_list("A")
    )
    assert sorted(actual) == [("A ", 1, None, None), ("a", 4, day(2), day(5))]


def test_check_references(run):
    calendar_end = date(2030, 12, 31)
    out_of_range_date = date(2031, 1, 1)
    bars = [
        make_bar("A", calendar_end, 1),
        make_bar("a", out_of_range_date, 1),
        make_bar("B", day(1), 1),
    ]
    dimension = [
        make_fund_version(1, "A"),
        make_scd2_row(2, "B", 1, 2, False),
        make_scd2_row(3, "B", 2, None, None),
    ]
    assert sorted(run(checks.check_references, etf_prices=bars, dim_etf=dimension)) == [
        ("B", day(1), "no_current_version"),
        ("a", out_of_range_date, "no_calendar_day"),
        ("a", out_of_range_date, "no_fund"),
    ]


def test_check_bar_consistency(run):
    bars = [
        make_raw_price_row("A", day(5), 2, 2, 1, 1, volume=0),
        make_raw_price_row("B", day(6), 1, 1, 0, 1, volume=-1),
    ]
    actual = run(
        checks.check_bar_consistency,
        etf_prices=[*bars, make_raw_price_row("C", day(1), 2, 1, 3, 2)],
    )
    assert sorted((symbol, violation) for symbol, _, violation in actual) == [
        ("B", "negative_volume"),
        ("B", "price_not_positive"),
        ("B", "weekend"),
        ("C", "close_outside_range"),
        ("C", "high_below_low"),
        ("C", "open_outside_range"),
    ]


def test_detects_copied_bars_when_third_fund_partially_overlaps(run):
    bars = [
        *make_bars_from_closes("A", *range(15)),
        *make_bars_from_closes("B", *range(30)),
        *make_bars_from_closes("C", *range(30)),
    ]
    bars += [
        *make_bars_from_closes("D", *range(50, 70)),
        *make_bars_from_closes("E", *range(50, 70)),
    ]
    bars += [
        make_raw_price_row(symbol, day(n), 1, 1, 1, 1)
        for symbol in ("IDLE", "STILL")
        for n in range(1, 30)
    ]
    assert sorted(run(checks.check_copied_bars, etf_prices=bars)) == [
        ("B", "A", 30, day(1), day(30)),
        ("C", "A", 30, day(1), day(30)),
        ("D", "E", 20, day(1), day(20)),
        ("E", "D", 20, day(1), day(20)),
    ]


def test_suspected_splits_require_plausible_ratios_and_adjacent_sessions(run):
    post_jump_prices = {
        "TWO": 50.5,
        "5_FOR_4": 80,
        "4_FOR_3": 75.2,
        "REVERSE": 1000,
        "CRASH": 13.7,
        "DIP": 82,
    }
    bars = [
        make_flat_bar(s, n, price_level)
        for s, new_price in post_jump_prices.items()
        for n, price_level in [(5, 100), (9, new_price)]
    ]
    bars += [make_flat_bar("PAUSED", 5, 100), make_flat_bar("PAUSED", 1100, 150)]
    bars += [make_bar("BAD_TICK", day(5), 1000), make_flat_bar("BAD_TICK", 8, 100)]
    actual = run(checks.suspected_splits, etf_prices=bars)
    assert sorted((row[0], *row[4:6]) for row in actual) == [
        ("4_FOR_3", 4, 3),
        ("5_FOR_4", 5, 4),
        ("REVERSE", 1, 10),
        ("TWO", 2, 1),
    ]


def test_reconcile_watermarks(run):
    bars = [row for symbol in "ABCD" for row in make_bars_from_closes(symbol, 1, 1)]
    watermarks = [
        (symbol, day(n), None) for symbol, n in zip("BCDE", [1, 2, 3, 1], strict=True)
    ]
    assert sorted(
        run(checks.reconcile_watermarks, etf_prices=bars, etl_watermark=watermarks)
    ) == [
        ("A", None, day(2), "no_cursor", 2),
        ("B", day(1), day(2), "behind", 1),
        ("C", day(2), day(2), "in_step", 0),
        ("D", day(3), day(2), "ahead", 0),
        ("E", day(1), None, "no_bars", 0),
    ]


def test_missing_sessions(run):
    """Day 4 is not a trading session: a bar on it does not split a gap, but can start a fund's history."""
    bars = make_bars_from_closes("SPY", 1, 1, 1, None, 1, 1, 1, 1, 1)
    bars += [
        *make_bars_from_closes("A", None, 1, None, 1, None, 1, None, 1),
        *make_bars_from_closes("B", 1, None, 1, first=4),
    ]
    assert sorted(run(checks.missing_sessions, etf_prices=bars)) == [
        ("A", day(3), day(5), 2),
        ("A", day(7), day(7), 1),
        ("B", day(5), day(5), 1),
    ]


def test_adjusted_price_history(run):
    bars = [
        make_flat_bar("A", 1, 60),
        make_raw_price_row("A", day(2), 30, 30, 30, 30, volume=-1),
        make_flat_bar("A", 3, 10),
    ]
    bars += [
        make_raw_price_row("A", day(4), 10, 10, 0, 10),
        make_raw_price_row("A", day(5), 10, 10, 9, 11),
    ]
    assert_same_rows(
        run(analytics.adjusted_price_history, etf_prices=bars),
        [
            ("A", day(1), 60, 6.0, 10.0, 61 / 6, 59 / 6, 10.0, 6000.0),
            ("A", day(2), 30, 3.0, 10.0, 10.0, 10.0, 10.0, None),
            ("A", day(3), 10, 1.0, 10.0, 11.0, 9.0, 10.0, 1000.0),
        ],
    )


def test_stability_backtest(run):
    """In January A and GONE tie as the least volatile of three funds; in February only SPY is ranked."""
    bars = [
        *make_bars_from_closes("A", 99, 100),
        *make_bars_from_closes("GONE", 99, 100),
        *make_bars_from_closes("SPY", 90, 100),
    ]
    bars += [
        make_bar("A", day(40), 102),
        *make_bars_from_closes("SPY", 101, 110, first=40),
        make_bar("SPY", day(70), 121),
    ]
    assert_same_rows(
        run(analytics.stability_backtest, etf_prices=bars),
        [
            (date(2024, 2, 1), 1, 1, 1, 1.02, 1.02, 1.1),
            (date(2024, 2, 1), 4, 1, 0, 1.1, 1.1, 1.1),
            (date(2024, 3, 1), 1, 1, 0, 1.1, 1.122, 1.1),
        ],
    )


def test_period_bars(run):
    """Days 31 and 32 fall in the same week and quarter but in different months."""
    bars = [
        make_raw_price_row("A", day(31), 1, 9, 2, 4, volume=3),
        make_raw_price_row("A", day(32), 5, 6, -1, 0, volume=4),
    ]
    assert sorted(run(analytics.period_bars, etf_prices=bars)) == [
        ("A", "month", day(1), 1, 9, 2, 4, 3, 1, 0),
        ("A", "month", day(32), 5, 6, -1, 0, 4, 1, None),
        ("A", "quarter", day(1), 1, 9, -1, 0, 7, 2, -100),
        ("A", "week", day(29), 1, 9, -1, 0, 7, 2, -100),
    ]


def test_moving_average_trend(run):
    actual = run(
        analytics.moving_average_trend,
        etf_prices=make_bars_from_closes("A", *[10] * 50, 20, 10, -11),
    )
    metrics = [row[3:] for row in sorted(actual)]
    assert metrics[18:20] == [(None, None, None, False), (10, None, None, False)]
    assert metrics[49:] == [
        (10, 10, "flat", False),
        (price(10.5), price(10.2), "up", True),
        (price(10.5), price(10.2), "up", False),
        (price(9.45), price(9.78), "down", True),
    ]


def test_max_drawdown(run):
    bars = [
        *make_bars_from_closes("A", 10, 10, 0, 5, 10, 20, 10),
        *make_bars_from_closes("B", 1, 2),
        *make_bars_from_closes("C", 3, 1),
    ]
    assert sorted(
        run(analytics.max_drawdown, etf_prices=[*bars, *make_bars_from_closes("D", 0)])
    ) == [
        ("A", 50, day(2), day(4), day(5)),
        ("B", 0, day(1), day(1), day(2)),
        ("C", price(66.6667), day(1), day(2), None),
    ]


def test_filled_closing_prices(run):
    bars = [
        *make_bars_from_closes("SPY", 0, None, 1, 1, 1),
        *make_bars_from_closes("A", None, 4, None, 5),
    ]
    actual = run(analytics.filled_closing_prices, etf_prices=bars)
    assert sorted(row for row in actual if row[0] == "A") == [
        ("A", day(3), day(2), 4, True, 100.0),
        ("A", day(4), day(4), 5, False, 125.0),
    ]
    assert [row[-1] for row in actual if row[0] == "SPY"] == [None] * 4


def test_rolling_volatility(run):
    bars = [
        *make_bars_from_closes("A", 100),
        *make_bars_from_closes("A", 102, 102, first=31),
        make_zero_open_bar("A", 99),
    ]
    assert_same_rows(
        run(analytics.rolling_volatility, etf_prices=bars),
        [
            ("A", day(1), 1, None, 0),
            ("A", day(31), 2, sqrt(2), 2),
            ("A", day(32), 2, 0.0, 0),
            ("A", day(99), 0, None, 0),
        ],
    )


def test_monthly_stability_ranks(run):
    bars = [
        *make_bars_from_closes("A", 100.1, 100.3),
        *make_bars_from_closes("B", 107.5, 107.7),
        *make_bars_from_closes("C", 100, 102),
    ]
    bars += [
        *make_bars_from_closes("C", 1, 1, first=32),
        *make_bars_from_closes("A", 1, first=32),
        *make_bars_from_closes("A", 1, 1, first=61),
    ]
    assert_same_rows(
        run(analytics.monthly_stability_ranks, etf_prices=bars),
        [
            ("A", day(1), 2, sqrt(0.02), 1, None),
            ("B", day(1), 2, sqrt(0.02), 1, None),
            ("C", day(1), 2, sqrt(2), 3, None),
            ("C", day(32), 2, 0.0, 1, 2),
            ("A", day(61), 2, 0.0, 1, None),
        ],
    )


def test_rolling_correlation(run):
    """Day 1 is inside the lookback window for day 91 but outside it for day 92."""
    bars = [
        *make_bars_from_closes("SPY", 101, 102),
        *make_bars_from_closes("SPY", 103, 104, first=91),
        *make_bars_from_closes("A", 101, 103, 9),
    ]
    bars += [make_bar("A", day(91), 102), make_zero_open_bar("A", 92)]
    assert_same_rows(
        run(analytics.rolling_correlation, etf_prices=bars),
        [
            ("A", day(1), 1, None),
            ("A", day(2), 2, 1.0),
            ("A", day(91), 3, 0.5),
            ("A", day(92), 2, -1.0),
        ],
    )


def test_benchmark_beta(run):
    bars = [
        *make_bars_from_closes("SPY", 105, 101, 101, 104, first=0),
        *make_bars_from_closes("A", 1, 103, 103, 109, first=0),
    ]
    assert_same_rows(
        run(
            analytics.benchmark_beta,
            etf_prices=[*bars, *make_bars_from_closes("B", 101, 103)],
        ),
        [
            ("A", 2023, 1, None, None, None, None),
            ("A", 2024, 3, 2.0, 1.0, 2.0, sqrt(3)),
            ("B", 2024, 2, None, None, None, sqrt(2)),
        ],
    )


def test_outperformance_streaks(run):
    bars = [*make_bars_from_closes("SPY", *[100] * 6), *make_bars_from_closes("B", 99)]
    bars += make_bars_from_closes("A", 101, None, 101, 100, 101, 101)
    assert sorted(run(analytics.outperformance_streaks, etf_prices=bars)) == [
        ("A", 5, 4, 2, day(1), day(3)),
        ("B", 1, 0, 0, None, None),
    ]


def test_category_daily_summary(run):
    bars = [
        *make_bars_from_closes("a", 100.0001),
        *make_bars_from_closes("B", 100.0001),
        *make_bars_from_closes("C", 100),
        *make_bars_from_closes("D", 90),
    ]
    bars += [make_zero_open_bar("E", 1), make_zero_open_bar("E", 2)]
    actual = run(
        analytics.category_daily_summary,
        etf_prices=bars,
        dim_etf=make_current_versions(*"aBCDE"),
    )
    assert sorted(actual) == [
        ("Equity", day(1), 5, 2, 1, 5000, Decimal("0.00005"), "B"),
        ("Equity", day(2), 1, 0, 0, 1000, None, None),
    ]


def test_category_correlation_matrix(run):
    categories = {"A": "bond", "B": "bond", "C": "Gold", "D": "Cash", "E": "Later"}
    dimension = [
        make_fund_version(key, *fund) for key, fund in enumerate(categories.items())
    ]
    bars = [
        *make_bars_from_closes("A", 100, 104, 103),
        *make_bars_from_closes("B", 102, 100),
        *make_bars_from_closes("C", 101, 103, 102),
    ]
    bars += [
        *make_bars_from_closes("D", 100, 100),
        *make_bars_from_closes("E", 1, first=9),
    ]
    assert_same_rows(
        run(analytics.category_correlation_matrix, etf_prices=bars, dim_etf=dimension),
        [
            ("Cash", "Gold", 2, None),
            ("Cash", "bond", 2, None),
            ("Gold", "bond", 3, 0.5),
        ],
    )


RECATEGORISED = {
    "dim_etf": [
        make_scd2_row(1, "A", 2, 3, False, "Old"),
        make_scd2_row(2, "A", 4, None, True, "New"),
        make_scd2_row(3, "B", 1, 9, False, "Old"),
    ],
    "etf_prices": [
        *make_bars_from_closes("A", 101, 102, 150, 104),
        make_zero_open_bar("B", 1),
    ],
}


def test_category_history_report(run):
    assert sorted(run(analytics.category_history_report, **RECATEGORISED)) == [
        ("New", 2024, 1, 1, 1, 1000, 4, 0),
        ("Old", 2024, 1, 3, 2, 3000, price(1.5), 2),
    ]


def test_price_cube_point_in_time(run):
    cube = run(marts.price_cube_point_in_time, **RECATEGORISED)
    finest_grain_rows = sorted(
        (*row[:2], row[8]) for row in cube if row[4:8] == (0, 0, 0, 0)
    )
    assert finest_grain_rows == [("A", "New", 1), ("A", "Old", 2), ("B", "Old", 1)]
    assert sum(row[8] for row in cube) == 16 * 4
