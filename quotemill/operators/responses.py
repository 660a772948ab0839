"""Parse raw quote service responses into request statuses, bars and run outcomes.

Rows with the same run ID and request sequence number are duplicates and count as one request.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions import quote_json
from quotemill.functions.quote_json import ERROR_KEY, RATE_LIMIT_KEYS, SERIES_KEY
from quotemill.operators.skew import Salting
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import REQUEST_KEY

OK = "ok"
RATE_LIMITED = "rate_limited"
API_ERROR = "api_error"
HTTP_ERROR = "http_error"
INVALID = "invalid"

REQUEST_COLUMNS = [*REQUEST_KEY, "symbol", "fetched_at"]


def request_order() -> Column:
    """Return the sort key for requests: fetch time, then run ID, then sequence number."""
    return F.struct("fetched_at", "run_id", "request_seq")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is computed exactly once per row.

    Spark inlines a plain column's expression into every downstream filter; a generator prevents it.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Return each request's `status` and any rejection `message`. Bars are not validated."""
    classified = with_status(payloads).withColumn("message", service_message())
    return classified.select(*REQUEST_COLUMNS, "status", "message").distinct()


def service_message() -> Column:
    """Return the service's rate limit or API error message, or null. Use after `with_status`."""
    message = F.lit(None)
    for key in reversed((*RATE_LIMIT_KEYS, ERROR_KEY)):
        text = quote_json.get_string_value(F.col("body"), key)
        message = F.when(_has_member(key), text).otherwise(message)
    return F.when(F.col("status").isin(RATE_LIMITED, API_ERROR), message)


def get_request_statuses(payloads: DataFrame) -> DataFrame:
    """Return one row per request with its `status`."""
    return (
        with_status(payloads)
        .select(*REQUEST_COLUMNS, "status")
        .dropDuplicates(REQUEST_KEY)
    )


def with_status(payloads: DataFrame) -> DataFrame:
    """Add the JSON body's top-level `members` and the first matching `status`."""
    members = F.col("members")
    status = (
        F.when(F.col("http_status").between(400, 599), HTTP_ERROR)
        .when(F.greatest(*map(_has_member, RATE_LIMIT_KEYS)), RATE_LIMITED)
        .when(_has_member(ERROR_KEY), API_ERROR)
        .when(
            quote_json.is_json_object(quote_json.get_last_value(members, SERIES_KEY)),
            OK,
        )
        .otherwise(INVALID)
    )
    parsed = with_column_evaluated_once(
        payloads, "members", quote_json.parse_json_object(F.col("body"))
    )
    return parsed.withColumn("status", status)


def with_entries(payloads: DataFrame) -> DataFrame:
    """Add `status` and, for successful responses, the time series `entries`."""
    series = F.when(
        F.col("status") == OK, quote_json.get_last_value(F.col("members"), SERIES_KEY)
    )
    return with_column_evaluated_once(
        with_status(payloads), "entries", quote_json.parse_series_entries(series)
    )


def parse_series(payloads: DataFrame) -> DataFrame:
    """Return one row per successful request, with typed `bars` and unparseable `bad_dates`."""
    entries = F.col("entries")
    invalid_date_entries = F.filter(entries, lambda entry: entry["price_date"].isNull())
    return (
        with_entries(payloads.dropDuplicates(REQUEST_KEY))
        .filter(entries.isNotNull())
        .select(
            *REQUEST_COLUMNS,
            quote_json.parse_bars(quote_json.last_entry_per_date(entries)).alias(
                "bars"
            ),
            invalid_date_entries["date_text"].alias("bad_dates"),
        )
    )


def explode_daily_bars(series: DataFrame) -> DataFrame:
    """Explode `parse_series` output to a row per request and date; `is_valid` if no field is bad."""
    # A plain explode would make Spark add an empty-array filter, which parses the bars again.
    bars = series.withColumn("bar", F.explode_outer("bars")).filter("bar IS NOT NULL")
    return bars.select(
        *REQUEST_KEY,
        "symbol",
        "bar.*",
        "fetched_at",
        (~quote_json.has_bad_field(F.col("bar"))).alias("is_valid"),
    )


def explode_invalid_dates(series: DataFrame) -> DataFrame:
    """Explode `parse_series` output to a row per request and invalid year-month-day string."""
    return series.select(
        *REQUEST_COLUMNS, F.explode(F.array_distinct("bad_dates")).alias("date_text")
    )


def get_run_outcomes(payloads: DataFrame) -> DataFrame:
    """Return each run's cutoff and outcome: complete, stopped by a rate limit, or failed."""
    outcome = (
        F.when(F.col("stop_seq").isNull(), "complete")
        .when(F.col("stop_status") == RATE_LIMITED, "stopped")
        .otherwise("failed")
    )
    return (
        _with_run_cutoffs(materialize(get_request_statuses(payloads)))
        .groupBy("run_id", "stop_seq", "stop_symbol", "stop_status")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.count("*").alias("requests"),
            F.count_if("is_accepted").alias("accepted"),
            F.count_if(F.col("request_seq") > F.col("stop_seq")).alias("skipped"),
        )
        .select(
            "run_id",
            "started_at",
            outcome.alias("outcome"),
            "requests",
            "accepted",
            "skipped",
            "stop_seq",
            "stop_symbol",
            "stop_status",
        )
    )


def find_funds_to_refetch(
    payloads: DataFrame, fund_list: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Find listed funds that were never requested, or whose latest request was not accepted."""
    statuses = materialize(get_request_statuses(payloads))
    requests = _with_run_cutoffs(statuses).withColumn("place", request_order())
    last_accepted = (
        requests.filter("is_accepted")
        .groupBy("symbol")
        .agg(F.max("place").alias("accepted"))
    )
    was_missed = F.col("accepted").isNull() | (F.col("place") > F.col("accepted"))
    history = (
        Salting.measure(statuses, ["symbol"], REQUEST_KEY)
        .join(requests, last_accepted, "left")
        .groupBy("symbol", F.col("accepted.fetched_at").alias("last_accepted_at"))
        .agg(F.count_if(was_missed).alias("missed"))
    )
    return (
        fund_list.join(history, "symbol", "left")
        .filter("missed IS NULL OR missed > 0")
        .join(cursors, "symbol", "left")
        .select(
            "symbol",
            "last_accepted_at",
            F.coalesce("missed", F.lit(0)).alias("missed_requests"),
            "last_loaded_date",
        )
    )


def _has_member(key: str) -> Column:
    return F.map_contains_key("members", key)


def _with_run_cutoffs(requests: DataFrame) -> DataFrame:
    """Add each run's cutoff (its first unsuccessful request) and mark earlier requests accepted."""
    cutoff = F.struct(
        F.col("request_seq").alias("stop_seq"),
        F.col("symbol").alias("stop_symbol"),
        F.col("status").alias("stop_status"),
    )
    cutoffs = (
        requests.filter(F.col("status") != OK)
        .groupBy("run_id")
        .agg(F.min(cutoff).alias("stop"))
    )
    salting = Salting.measure(requests, ["run_id"], REQUEST_KEY)
    return salting.join(
        requests, cutoffs.select("run_id", "stop.*"), "left"
    ).withColumn("is_accepted", F.expr("stop_seq IS NULL OR request_seq < stop_seq"))
