"""Builders for synthetic quote API responses."""

import json
from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta

VALID_BAR_FIELDS = {
    "1. open": "10.0000",
    "2. high": "12.0000",
    "3. low": "9.0000",
    "4. close": "11.0000",
    "5. volume": "500",
}


def make_series_body(
    days: Iterable[date], bad: Collection[date] = (), close: str = "11.0000"
) -> str:
    """Build a response body with one bar per day. Days in `bad` get an unparseable open price."""
    series = {
        day.isoformat(): VALID_BAR_FIELDS
        | {"1. open": "n/a" if day in bad else "10", "4. close": close}
        for day in sorted(days, reverse=True)
    }
    return json.dumps({"Meta Data": {"Note": "nested"}, "Time Series (Daily)": series})


def make_payload_row(
    run_id: str,
    request_seq: int,
    symbol: str,
    minute_offset: int,
    body: str | None,
    status: int = 200,
):
    fetched_at = datetime(2024, 2, 16, 22) + timedelta(minutes=minute_offset)
    return (run_id, request_seq, symbol, fetched_at, status, body)
