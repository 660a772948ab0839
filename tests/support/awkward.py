"""Generators for small synthetic tables that cover edge cases.

Values have low cardinality so that ties are common, and each input is skewed towards one key. Fund
histories, watermarks and API responses contain every kind of bad data that the schemas allow.
"""

import random
from datetime import date, datetime, timedelta

from quotemill.sources import tables
from tests.support.responses import make_payload_row, make_series_body
from tests.support.rows import FETCHED_AT, make_bar, price, get_weekdays

# The last two sort differently in code point order and in UTF-16 order.
SYMBOLS = [
    "SPY",
    "spy",
    "SPY ",
    "",
    "(wszystkie)",
    "TWIN",
    "FLAT",
    "HUGE",
    "É",
    "Ａ",
    "\U0001d400",
]
SYMBOLS += [f"F{i}" for i in range(14)]
CATEGORIES = ["Equity", "Equity", "Equity", "equity", "(wszystkie)", ""]
DAYS = get_weekdays(date(2024, 2, 16), 130)
EDGE_CASE_DAYS = [
    date(1970, 1, 1),
    date(2019, 12, 31),
    date(2020, 1, 1),
    date(2024, 1, 6),
]
EDGE_CASE_DAYS += [date(2024, 1, 7), date(2030, 12, 31), date(2031, 1, 1)]


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list[tuple]]:
    rng = random.Random(seed)
    prices = _generate_prices(rng)
    return {
        tables.ETF_PRICES: prices,
        tables.WATERMARKS: [
            (symbol, rng.choice(DAYS[-12:]), rng.choice([FETCHED_AT, None]))
            for symbol in rng.sample([*SYMBOLS, "NO BARS"], 18)
        ],
        tables.DIM_ETF: _generate_versions(rng),
        tables.ETF_METADATA: [
            (symbol, *_generate_attributes(rng))
            for symbol in [*rng.sample(SYMBOLS, 20), "NEW", "NEWER"]
        ],
        tables.ETF_METADATA_LOG: _with_duplicates(rng, _generate_observations(rng)),
        tables.MARKETS: [
            (key, code, "Exchange", "Nowhere", "Etc/UTC", "09:00:00", "17:00:00", "USD")
            for key, code in [(9, "NYSE"), (4, "aNySe"), (2, "NY SE")]
        ],
        tables.PRICE_FEED: _with_duplicates(rng, _generate_price_feed(rng, prices)),
        tables.API_PAYLOADS: _with_duplicates(rng, generate_requests(rng, runs=40)),
    }


def generate_requests(rng: random.Random, runs: int) -> list[tuple]:
    """Generate overlapping runs over a few symbols. Many bad fields matter only for some watermarks."""
    error_bodies = [
        '{"Note": "wait"}',
        '{"Information": null}',
        '{"Error Message": "no"}',
        "{",
        None,
    ]
    error_bodies += [
        '{"Time Series (Daily)": {"2024-02-30": {}}}',
        '{"Time Series (Daily)": {}}',
    ]
    days = get_weekdays(date(2024, 3, 8), 26)
    requests = []
    for run in range(runs):
        minute = rng.randrange(200)
        for request_seq in sorted(rng.sample(range(12), rng.randint(1, 7))):
            minute += rng.choice([0, 0, 1, 9])
            end_index = min(len(days), minute // 12 + rng.randint(4, 9))
            series_days = days[max(0, end_index - 8) : end_index]
            invalid_days = rng.sample(series_days, rng.choice([0, 0, 1]))
            body = make_series_body(
                series_days, invalid_days, close=f"{run}.{request_seq}"
            )
            body = rng.choice(error_bodies) if rng.random() < 0.06 else body
            symbol = rng.choice(["SPY", "SPY", "spy", "F1", "F2", "NEW"])
            status = 503 if rng.random() < 0.02 else 200
            requests.append(
                make_payload_row(
                    f"run-{run}", request_seq, symbol, minute, body, status
                )
            )
    return requests


def _generate_prices(rng: random.Random) -> list[tuple]:
    market_returns = {
        day: rng.choice([-2, -1, 0, 1, 2]) for day in DAYS + EDGE_CASE_DAYS
    }
    rows = []
    for symbol in SYMBOLS:
        has_full_history = symbol in ("SPY", "TWIN", "FLAT", "HUGE", "F1", "F2", "F3")
        date_range = (
            DAYS if has_full_history else DAYS[rng.choice([0, 0, 60, 95, 128, 129]) :]
        )
        coverage, noise = (
            1 if has_full_history else rng.choice([1, 0.9, 0.6])
        ), rng.choice([0.5, 3])
        days = [day for day in date_range if rng.random() < coverage]
        if symbol == "SPY":
            days = [day for day in days if day not in (DAYS[0], DAYS[100], DAYS[101])]
        for day in days + (
            EDGE_CASE_DAYS[1::2] if has_full_history else rng.sample(EDGE_CASE_DAYS, 2)
        ):
            close = 100 + market_returns[day] + noise * rng.choice([-1, 0, 0, 1])
            if symbol in ("SPY", "TWIN"):
                rows.append(
                    make_bar(
                        symbol,
                        day,
                        100 + market_returns[day],
                        0 if day == DAYS[120] else 100,
                    )
                )
            elif symbol in ("FLAT", "HUGE"):
                rows.append(
                    make_bar(
                        symbol, day, "100.1" if symbol == "FLAT" else "7777777.7777", 3
                    )
                )
            elif rng.random() < 0.04:
                open_, close = rng.choice(
                    [(0, 5), (5, 0), (-4, 3), (1, 200), (50, 99999998)]
                )
                rows.append(
                    make_bar(symbol, day, close, open_, rng.choice([-1, 0, 2**63 - 1]))
                )
            elif rng.random() < 0.01:
                rows.append((symbol, day, *map(price, (100, 98, 99, 101)), 1, None))
            else:
                rows.append(make_bar(symbol, day, close, volume=rng.choice([1, 2])))
    return rows


def _generate_attributes(rng: random.Random) -> tuple:
    return (
        rng.choice(["Fund"] * 9 + ["基金" * 51]),
        rng.choice(CATEGORIES),
        rng.choice(["Index", "Index", "Index", "Index ", None]),
        rng.choice(["USD"] * 8 + [None, "\U0001d400" * 10]),
    )


def _generate_versions(rng: random.Random) -> list[tuple]:
    keys = iter(rng.sample(range(-20, 400), 200))
    boundary_dates = DAYS[::25]
    rows = []
    for symbol in SYMBOLS[:-1]:
        for _ in range(40 if symbol == "SPY" else rng.randint(0, 3)):
            validity = rng.choice(boundary_dates), rng.choice([*boundary_dates, None])
            is_current = rng.choice([True, False, False, None])
            rows.append(
                (next(keys), symbol, *_generate_attributes(rng), *validity, is_current)
            )
        if symbol == "SPY" or rng.random() < 0.85:
            key = next(keys)
            attributes = _generate_attributes(rng)
            rows.append(
                (key, symbol, *attributes, rng.choice(boundary_dates), None, True)
            )
    return rows


def _generate_observations(rng: random.Random) -> list[tuple]:
    timestamps = [
        datetime(2024, 3, 9, 23, 30) + timedelta(hours=3 * step) for step in range(12)
    ]
    return [
        (
            entry_id,
            rng.choice(["SPY", rng.choice([*SYMBOLS, "NEW"])]),
            rng.choice([timestamps[1], rng.choice(timestamps)]),
            *_generate_attributes(rng),
        )
        for entry_id in rng.sample(range(1000), 300)
    ]


def _generate_price_feed(rng: random.Random, prices: list[tuple]) -> list[tuple]:
    rows = []
    for id_offset in rng.sample(range(5000), 900):
        key = rng.choice([*SYMBOLS, "NEW"]), rng.choice(DAYS[-4:] + EDGE_CASE_DAYS)
        key = ("SPY", DAYS[-1]) if rng.random() < 0.35 else key
        close = rng.choice([100, 101, 150])
        open_ = rng.choice([100] * 9 + [0])
        values = list(make_bar(*key, close, open_)[:-1])
        if rng.random() < 0.1:
            values = list(rng.choice(prices)[:-1])
        if rng.random() < 0.1:
            values[rng.randrange(7)] = None
        if rng.random() < 0.05:
            extreme_price = rng.choice([10**8, -(10**8), "99999999.9999"])
            values[rng.randrange(2, 6)] = price(extreme_price)
        fetched_at = datetime(2024, 3, 10, 2, 30) - timedelta(days=rng.randrange(4))
        rows.append((2**62 + id_offset, rng.randrange(4), *values, fetched_at))
    return rows


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows
