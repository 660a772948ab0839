"""Row-by-row reference implementations of the order-dependent jobs, in plain Python."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from typing import NamedTuple


class _JsonObjectPairs(list):
    """The ordered key-value pairs of a JSON object, including duplicate keys."""


class _JsonNumberLiteral(str):
    """The source text of a JSON number."""


class ParsedResponse(NamedTuple):
    status: str
    message: str | None = None
    bars: dict[date, tuple] | None = None
    has_bad_date: bool = False


class LoadResult(NamedTuple):
    prices: list[tuple]
    cursors: dict[str, date]
    audit: list[tuple]


def parse_response(http_status: int, body: str | None) -> ParsedResponse:
    if 400 <= http_status <= 599:
        return ParsedResponse("http_error")
    try:
        document = json.loads(
            body or "",
            object_pairs_hook=_JsonObjectPairs,
            parse_float=_JsonNumberLiteral,
            parse_int=_JsonNumberLiteral,
            parse_constant=int,
        )
    except ValueError:
        return ParsedResponse("invalid")
    members = dict(document) if isinstance(document, _JsonObjectPairs) else {}
    for key in ("Note", "Information", "Error Message"):
        if key in members:
            status = "api_error" if key == "Error Message" else "rate_limited"
            return ParsedResponse(
                status, members[key] if type(members[key]) is str else None
            )
    series = members.get("Time Series (Daily)")
    if not isinstance(series, _JsonObjectPairs):
        return ParsedResponse("invalid")
    bars = {_parse_date(text): _values(fields) for text, fields in series}
    has_bad_date = bars.pop(None, None) is not None
    return ParsedResponse("ok", None, bars, has_bad_date)


def load(
    payloads: list[tuple], prices: list[tuple], watermark_rows: list[tuple]
) -> LoadResult:
    prices_by_key = {row[:2]: row for row in prices}
    watermarks = {symbol: day for symbol, day, _ in watermark_rows}
    audit, aborted_runs = [], set()
    for run_id, request_seq, symbol, fetched_at, http_status, body in sorted(
        set(payloads), key=lambda row: (row[3], row[0], row[1])
    ):
        response = (
            ParsedResponse("skipped")
            if run_id in aborted_runs
            else parse_response(http_status, body)
        )
        status, inserted, updated = response.status, 0, 0
        if status == "ok":
            watermark = watermarks.get(symbol)
            new_bars = {
                day: bar
                for day, bar in response.bars.items()
                if not watermark or day > watermark
            }
            if response.has_bad_date or any(
                None in values for values in new_bars.values()
            ):
                status, new_bars = "invalid", {}
            for day, values in sorted(new_bars.items()):
                updated += (symbol, day) in prices_by_key
                inserted += (symbol, day) not in prices_by_key
                prices_by_key[symbol, day], watermarks[symbol] = (
                    symbol,
                    day,
                    *values,
                    fetched_at,
                ), day
        if status != "ok":
            aborted_runs.add(run_id)
        audit.append(
            (
                run_id,
                request_seq,
                symbol,
                status,
                inserted,
                updated,
                watermarks.get(symbol),
            )
        )
    return LoadResult(list(prices_by_key.values()), watermarks, audit)


def apply_scd2_changes(dimension: list[tuple], changes: list[tuple]) -> list[tuple]:
    """Apply (symbol, date, attributes, entry_id) in order. New versions get a None surrogate key."""
    rows = [[*row, None] for row in sorted(dimension)]
    current_by_symbol = {row[1]: row for row in rows if row[8]}
    for symbol, day, attributes, entry_id in changes:
        current_version = current_by_symbol.get(symbol)
        if current_version and tuple(current_version[2:6]) == attributes:
            continue
        if current_version:
            current_version[7:9] = day, False
        current_by_symbol[symbol] = [
            None,
            symbol,
            *attributes,
            day,
            None,
            True,
            entry_id,
        ]
        rows.append(current_by_symbol[symbol])
    return [tuple(row) for row in rows]


def apply_fund_snapshot(
    dimension: list[tuple], snapshot: list[tuple], effective_date: date
) -> list[tuple]:
    changes = [(row[0], effective_date, row[1:], None) for row in snapshot]
    return [row[:-1] for row in apply_scd2_changes(dimension, changes)]


def replay_change_log(dimension: list[tuple], change_log: list[tuple]) -> list[tuple]:
    entries = sorted(set(change_log), key=lambda row: (row[2], row[0]))
    return apply_scd2_changes(
        dimension, [(row[1], row[2].date(), row[3:], row[0]) for row in entries]
    )


def check_and_mask_new_keys(
    versions: list[tuple], dimension: list[tuple]
) -> list[tuple]:
    """Assert that keys are unique and new keys exceed existing ones, then set new keys to None."""
    existing_keys = {row[0] for row in dimension}
    keys = [row[0] for row in versions]
    assert len(set(keys)) == len(keys)
    assert all(key in existing_keys or key > max([0, *existing_keys]) for key in keys)
    return [row if row[0] in existing_keys else (None, *row[1:]) for row in versions]


def _parse_date(text: str) -> date | None:
    parts = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text, re.ASCII)
    try:
        return date(*map(int, parts.groups())) if parts else None
    except ValueError:
        return None


def _values(fields) -> tuple:
    fields = dict(fields) if isinstance(fields, _JsonObjectPairs) else {}
    *prices, volume = (
        fields[key].strip() if isinstance(fields.get(key), str) else ""
        for key in ("1. open", "2. high", "3. low", "4. close", "5. volume")
    )
    is_int64 = (
        re.fullmatch(r"[+-]?\d+", volume, re.ASCII) and -(2**63) <= int(volume) < 2**63
    )
    return (*map(_parse_price, prices), int(volume) if is_int64 else None)


def _parse_price(text: str) -> Decimal | None:
    try:
        value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return value if abs(value) < 10**8 else None
    except InvalidOperation:
        return None
