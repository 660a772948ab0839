"""Test quote response parsing. All bodies are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import date
from decimal import Decimal

from quotemill.operators import responses
from quotemill.sources.tables import API_PAYLOADS
from tests.support.one_by_one import parse_response
from tests.support.responses import VALID_BAR_FIELDS, make_payload_row, make_series_body
from tests.support.rows import assert_same_rows, make_dataframe

SERIES = '"Time Series (Daily)"'

CLASSIFICATION_CASES = [
    (f"{{{SERIES}: {{}}}}", "ok", None),
    (f" \n{{ {SERIES}\t:\r\n{{ }} }}\n", "ok", None),
    (
        f'{{"Meta Data": {{"Note": "x"}}, "note": 1, {SERIES}: {{"junk": 3}}}}',
        "ok",
        None,
    ),
    (f"{{{SERIES}: [], {SERIES}: {{}}}}", "ok", None),
    (f"{{{SERIES}: {{}}, {SERIES}: []}}", "invalid", None),
    (f"{{{SERIES}: null}}", "invalid", None),
    (f'{{{SERIES}: "{{}}"}}', "invalid", None),
    (f'{{{SERIES}: "\\u007b}}"}}', "invalid", None),
    (f"{{{SERIES}: {{}}}} trailing", "invalid", None),
    (f"{{{SERIES}: {{}}}}, {{}}", "invalid", None),
    (f"{{{SERIES}: {{}}}}]}}", "invalid", None),
    (f"{{{SERIES}:{{}}}},null]}} junk", "invalid", None),
    (f'{{"a":1}}],"parts":[{{{SERIES}:{{}}}}', "invalid", None),
    (f'{{"a":1}}],"parts":[{{}},{{{SERIES}:{{}}}}', "invalid", None),
    (f'{{{SERIES}: {{"a": 01.5}}}}', "invalid", None),
    (f'{{{SERIES}: {{"a": 1.e2}}}}', "invalid", None),
    (f'{{"a": "b\\":1.5,", "c": [":2.5"], {SERIES}: {{}}}}', "ok", None),
    (f"{{{SERIES}: {{}},}}", "invalid", None),
    (f'{{{SERIES}: {{"a": NaN}}}}', "invalid", None),
    (f"[{{{SERIES}: {{}}}}]", "invalid", None),
    ("{'Note': 'x'}", "invalid", None),
    ('{"Note": "cut', "invalid", None),
    ("null", "invalid", None),
    ("", "invalid", None),
    (None, "invalid", None),
    (f'{{{SERIES}: {{}}, "Note": null}}', "rate_limited", None),
    ('{"Error Message": "e", "Information": "i", "Note": "n"}', "rate_limited", "n"),
    ('{"Note": 5, "Information": "i"}', "rate_limited", None),
    ('{"Note": {"a": 1, "a": 2}}', "rate_limited", None),
    ('{"Note": "first", "Note": "{\\"last\\"}"}', "rate_limited", '{"last"}'),
    ('{"\\u004eote": "5"}', "rate_limited", "5"),
    ('{"Information": ""}', "rate_limited", ""),
    ('{"Error Message": "żle"}', "api_error", "żle"),
]


def make_payloads_df(spark, bodies, status=200):
    rows = [
        make_payload_row("run", seq, "SPY", 0, body, status)
        for seq, body in enumerate(bodies)
    ]
    return make_dataframe(spark, API_PAYLOADS, rows)


def test_status_and_message_for_edge_case_bodies(spark):
    classified_df = responses.classify_payloads(
        make_payloads_df(spark, [body for body, _, _ in CLASSIFICATION_CASES])
    )
    actual = [
        (CLASSIFICATION_CASES[r.request_seq][0], r.status, r.message)
        for r in sorted(classified_df.collect())
    ]
    assert actual == CLASSIFICATION_CASES


def test_http_errors_take_precedence(spark):
    rows = [
        make_payload_row("run", code, "SPY", 0, '{"Note": "n"}', code)
        for code in (399, 400, 599, 600)
    ]
    classified_df = responses.classify_payloads(
        make_dataframe(spark, API_PAYLOADS, rows)
    )
    rate_limited = ("rate_limited", "n")
    http_error = ("http_error", None)
    assert [row[-2:] for row in sorted(classified_df.collect())] == [
        rate_limited,
        http_error,
        http_error,
        rate_limited,
    ]


def test_duplicate_dates_keep_last_entry_and_prices_round_half_away_from_zero(spark):
    fields = VALID_BAR_FIELDS | {
        "1. open": " -1.00005 ",
        "2. high": 41.20005,
        "5. volume": 7,
    }
    body = json.dumps(
        {"Time Series (Daily)": {"2024-02-09": VALID_BAR_FIELDS, "2024-2-9": fields}}
    )
    (bar,) = responses.explode_daily_bars(
        responses.parse_series(make_payloads_df(spark, [body]))
    ).collect()
    assert bar.price_date == date(2024, 2, 9)
    assert (bar.open, bar.high, bar.volume) == (
        Decimal("-1.0001"),
        Decimal("41.2001"),
        7,
    )


def test_high_precision_numbers_parse_identically_quoted_or_unquoted(spark):
    quoted = make_series_body([date(2024, 2, 9)], close="41.20004999999999999")
    unquoted = quoted.replace('"41.20004999999999999"', "41.20004999999999999")
    bars_df = responses.explode_daily_bars(
        responses.parse_series(make_payloads_df(spark, [quoted, unquoted]))
    )
    assert [row.close for row in bars_df.collect()] == [Decimal("41.2000")] * 2


def generate_random_body(rng: random.Random) -> str:
    dates = [
        "2024-02-09",
        "2024-2-9",
        "2024-02-29",
        "2023-02-29",
        "0001-01-01",
        "0000-01-01",
    ]
    dates += [
        "24-02-09",
        "2024-02-09 ",
        "2024-02-09\\n",
        "2024-02",
        "2024-002-09",
        "٢٠٢٤-02-09",
    ]
    numbers = [
        "1",
        "-0",
        "1.5",
        "1.0",
        "2e2",
        "99999999.99994",
        "99999999.99995",
        "0.00005",
    ]
    numbers += ["9223372036854775807", "9223372036854775808", "12345678.12345", "1e-7"]
    numbers += ["41.20004999999999999", "1e0002", "1e-99999", "0e9999", "1e9999"]
    strings = [
        "NaN",
        "Infinity",
        "",
        " 7 ",
        "+7",
        ".5",
        "5.",
        "1,5",
        "0x10",
        "1d",
        "1 2",
        "007",
    ]
    values = (
        numbers
        + [f'"{text}"' for text in numbers + strings]
        + ["null", "true", "[1]", "{}"]
    )

    def generate_entry() -> str:
        keys = rng.choices([*VALID_BAR_FIELDS, "Note"], k=9)
        fields = "{" + ",".join(f'"{key}":{rng.choice(values)}' for key in keys) + "}"
        non_objects = [json.dumps(fields), f"[{fields}]", "null", "3"]
        return f'"{rng.choice(dates)}":{rng.choice([fields] * 12 + non_objects)}'

    body = f"{{{SERIES}:{{{','.join(generate_entry() for _ in range(rng.randrange(5)))}}}}}"
    if rng.random() < 0.3:
        position = rng.randrange(len(body))
        return (
            body[:position]
            + rng.choice(["", "}", "]", ",", '"', ":"])
            + body[position + 1 :]
        )
    return body


def test_fuzzed_bodies_match_strict_reference_parser(spark):
    rng = random.Random(5)
    bodies = [generate_random_body(rng) for _ in range(3000)]
    expected = [parse_response(200, body) for body in bodies]

    statuses_df = responses.classify_payloads(make_payloads_df(spark, bodies)).select(
        "request_seq", "status"
    )
    assert_same_rows(
        statuses_df, [(seq, response.status) for seq, response in enumerate(expected)]
    )

    series_df = responses.parse_series(make_payloads_df(spark, bodies))
    assert_same_rows(
        responses.explode_daily_bars(series_df).drop("run_id", "symbol", "fetched_at"),
        [
            (seq, day, *values, None not in values)
            for seq, response in enumerate(expected)
            for day, values in (response.bars or {}).items()
        ],
    )
    assert_same_rows(
        responses.explode_invalid_dates(series_df).select("request_seq").distinct(),
        [(seq,) for seq, response in enumerate(expected) if response.has_bad_date],
    )
