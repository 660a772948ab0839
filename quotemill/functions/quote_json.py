"""Strict parsing of quote API responses with Spark's built-in JSON parser.

Objects are parsed one level at a time into strings, so a value of an unexpected type does not
invalidate the rest of the response. Quoted and unquoted numbers are parsed without precision loss.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.functions.decimals import PRICE_TYPE

# JSON keys used in quote API responses.
SERIES_KEY = "Time Series (Daily)"
RATE_LIMIT_KEYS = ("Note", "Information")
ERROR_KEY = "Error Message"
BAR_KEYS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_KEY = secrets.token_hex(16)
_DATE_PATTERN = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_MANTISSA_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)"

# Match a key's closing quote followed by an unquoted number with a fraction or an exponent.
_KEY_END_PATTERN = r'"(?<=[^\\\s,:\[{]")\s*:\s*'
_UNQUOTED_FLOAT_PATTERN = (
    rf"({_KEY_END_PATTERN})(-?(?:0|[1-9]\d*)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?)"
)
# A much cheaper precheck: every match of the pattern above contains a match of this one.
_UNQUOTED_FLOAT_PRECHECK_PATTERN = r":\s*+-?\d++[.eE]"


def parse_json_object(body: Column) -> Column:
    """Parse `body` into a string map, or return null unless it is a single valid JSON object."""
    # Quote floats to preserve precision; Spark would convert them to strings via a double.
    quoted = F.regexp_replace(body, _UNQUOTED_FLOAT_PATTERN, '$1"$2"')
    body = F.when(body.rlike(_UNQUOTED_FLOAT_PRECHECK_PATTERN), quoted).otherwise(body)
    # Prepend a space to strings that start with a brace, so they are not mistaken for nested
    # objects after parsing.
    for prefix in ("{", r"\u007"):
        body = F.replace(body, F.lit(f'"{prefix}'), F.lit(f'" {prefix}'))
    # Spark stops after the first value, so wrap the body in an array to detect trailing content.
    # A body that closes the array early loses one of the random sentinels, which it cannot forge.
    sentinel = f'{{"{_SENTINEL_KEY}":null}}'
    wrapped = F.concat(F.lit(f'{{"parts":[{sentinel},'), body, F.lit(f",{sentinel}]}}"))
    parsed = F.from_json(
        wrapped, "parts array<map<string,string>>, corrupt string", _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda variable so the JSON is parsed once instead of per reference.
    return F.transform(F.array(parsed), _extract_between_sentinels)[0]


def _extract_between_sentinels(parsed: Column) -> Column:
    parts = parsed["parts"]
    has_start_sentinel, has_end_sentinel = (
        F.map_contains_key(F.get(parts, index), _SENTINEL_KEY) for index in (0, 2)
    )
    return F.when(
        parsed["corrupt"].isNull()
        & (F.size(parts) == 3)
        & has_start_sentinel
        & has_end_sentinel,
        parts[1],
    )


def get_last_value(json_map: Column, key: str) -> Column:
    """Return the value for `key`, using the last occurrence if the key is duplicated."""
    matches = F.filter(F.map_entries(json_map), lambda entry: entry["key"] == key)
    return F.try_element_at(matches, F.lit(-1))["value"]


def is_json_object(text: Column) -> Column:
    """Check whether a value extracted by `parse_json_object` is a JSON object."""
    return text.startswith("{")


def get_string_value(body: Column, key: str) -> Column:
    """Return the value of a top-level key, or null if it is not a JSON string."""
    value = F.from_json(body, f"`{key}` variant")[key]
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def parse_series_entries(series: Column) -> Column:
    """Parse a time series object into entries sorted by date (null if invalid), then position."""

    def parse_entry(entry: Column, index: Column) -> Column:
        date_text = entry["key"]
        return F.struct(
            F.when(date_text.rlike(_DATE_PATTERN), date_text.try_cast("date")).alias(
                "price_date"
            ),
            index.alias("place"),
            date_text.alias("date_text"),
            entry["value"].alias("fields"),
        )

    entries = F.map_entries(F.from_json(series, "map<string,string>"))
    return F.sort_array(F.transform(entries, parse_entry))


def last_entry_per_date(entries: Column) -> Column:
    """Deduplicate the output of `parse_series_entries`, keeping the last entry per valid date."""
    return F.filter(
        entries,
        lambda entry, index: entry["price_date"].isNotNull()
        & ~entry["price_date"].eqNullSafe(F.get(entries, index + 1)["price_date"]),
    )


def parse_bars(entries: Column) -> Column:
    """Parse series entries into typed OHLCV bars. Invalid or missing fields become null."""
    schema = ", ".join(f"`{key}`: string" for key in BAR_KEYS.values())
    objects = F.transform(
        entries["fields"], lambda text: F.when(is_json_object(text), text)
    )
    json_array = F.concat(F.lit("["), F.array_join(objects, ",", "{}"), F.lit("]"))

    def parse_bar(price_date: Column, fields: Column) -> Column:
        raw_values = {name: fields[key] for name, key in BAR_KEYS.items()}
        volume = raw_values.pop("volume").try_cast("bigint").alias("volume")
        prices = [_parse_price(text).alias(name) for name, text in raw_values.items()]
        return F.struct(price_date.alias("price_date"), *prices, volume)

    fields = F.from_json(json_array, f"array<struct<{schema}>>")
    return F.zip_with(entries["price_date"], fields, parse_bar)


def _parse_price(text: Column) -> Column:
    """Parse a price, range-checking scientific notation first because the exponent may be huge."""
    magnitude = F.abs(text.try_cast("double"))
    bounded_price = F.when(magnitude < 1e-9, F.lit(0).cast(PRICE_TYPE)).when(
        magnitude < 1e9, text.try_cast(PRICE_TYPE)
    )
    return F.when(
        text.rlike(rf"{_MANTISSA_PATTERN}\s*\z"), text.try_cast(PRICE_TYPE)
    ).when(text.rlike(rf"{_MANTISSA_PATTERN}[eE][+-]?\d+\s*\z"), bounded_price)


def has_bad_field(bar: Column) -> Column:
    """Check whether a bar from `parse_bars` has a missing or unparseable price or volume."""
    return F.greatest(*[bar[name].isNull() for name in BAR_KEYS])
