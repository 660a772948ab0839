"""Plan an incremental load for all requests at once.

The rules are defined sequentially, in order of time, run and sequence number. A request loads its
bars dated after its symbol's cursor and advances the cursor. It fails if it is unusable, has an
invalid date, or has an invalid field in a bar it would load. A failure skips the rest of its run.

Only invalid fields create dependencies between requests: whether they matter depends on the cursor,
and so on whether other runs were aborted. Such requests are initially assumed to fail, and are
cleared once an accepted request is known to have advanced the cursor past their invalid bars.
Clearing is monotonic, so iterating to a fixed point gives the same result as sequential processing.
Each iteration revisits only the runs extended by the previous one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions import quote_json
from quotemill.operators.responses import (
    INVALID,
    OK,
    REQUEST_COLUMNS,
    request_order,
    service_message,
    with_column_evaluated_once,
    with_entries,
)
from quotemill.operators.skew import Salting
from quotemill.sources.scratch import materialize, materialize_columns
from quotemill.sources.tables import BAR_KEY, LOAD_AUDIT, REQUEST_KEY

SKIPPED = "skipped"
BAD_DATE, BAD_FIELD = "bad_date", "bad_field"

# Audit columns describing a request's outcome; the rest hold timing and failure details.
OUTCOME_COLUMNS = [
    *REQUEST_KEY,
    "symbol",
    "status",
    "inserted",
    "updated",
    "last_loaded_date",
]


@dataclass(frozen=True)
class LoadPlan:
    """The `requests` with their final status and resulting cursor, and the `bars` to load."""

    requests: DataFrame
    bars: DataFrame

    def audit(self, marked_bars: DataFrame) -> DataFrame:
        """Build the audit, counting inserts and updates per request from `mark_stored` output."""
        counts = marked_bars.groupBy(*REQUEST_KEY).agg(
            F.count_if(~F.col("is_stored")).alias("inserted"),
            F.count_if("is_stored").alias("updated"),
        )
        with_counts = self.requests.join(counts, REQUEST_KEY, "left")
        return LOAD_AUDIT.conform(with_counts.fillna(0, ["inserted", "updated"]))


def mark_stored(bars: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Add an `is_stored` flag for bars whose symbol and date already exist in `stored_prices`."""
    stored_keys = stored_prices.select(*BAR_KEY, F.lit(True).alias("is_stored"))
    return bars.join(stored_keys, BAR_KEY, "left").fillna(False, ["is_stored"])


def is_run_cutoff() -> Column:
    """Check whether an audit row is the failure or rate limit that aborted its run."""
    return ~F.col("status").isin(OK, SKIPPED)


def plan_load(
    payloads: DataFrame,
    cursors: DataFrame,
    previous_audit: DataFrame | None = None,
    previous_failures: DataFrame | None = None,
    keep: Callable[[DataFrame], DataFrame] = materialize_columns,
) -> LoadPlan:
    """Plan the load of `payloads`, starting from the stored `cursors`.

    Requests in `previous_audit` are excluded as already processed. Those in `previous_failures`
    still abort their runs. `keep` materializes the parsed requests for the lifetime of the plan.
    """
    run_salting = Salting.measure(payloads, ["run_id"], REQUEST_KEY)
    symbol_salting = Salting.measure(payloads, ["symbol"], REQUEST_KEY)
    requests = keep(
        _parse_requests(
            _get_pending_requests(payloads, cursors, previous_audit, symbol_salting)
        )
    )
    load = _ParsedLoad(
        requests.withColumn("place", request_order()), run_salting, symbol_salting
    )

    failures = load.requests.filter(F.col("status") != OK).select("run_id", "place")
    if previous_failures is not None:
        failures = failures.union(previous_failures.select("run_id", request_order()))
    cutoffs = _get_run_cutoffs(
        failures.union(load.failing_fields(_get_run_cutoffs(failures)))
    )
    cursor_moves = materialize(load.cursor_moves(cutoffs))
    return LoadPlan(load.verdicts(cutoffs, cursor_moves), load.bars(cursor_moves))


def _get_run_cutoffs(failures: DataFrame) -> DataFrame:
    return failures.groupBy("run_id").agg(F.min("place").alias("cut_off"))


def _get_pending_requests(
    payloads: DataFrame,
    cursors: DataFrame,
    previous_audit: DataFrame | None,
    symbol_salting: Salting,
) -> DataFrame:
    """Return distinct unprocessed requests, each with its symbol's `stored_cursor`."""
    # The lookups use only the keys, so the large response bodies are shuffled only once.
    pending = payloads.select(REQUEST_COLUMNS).distinct()
    if previous_audit is not None:
        pending = pending.join(previous_audit, REQUEST_KEY, "left_anti")
        # This lets the scan skip old files when the landing folder retains its history.
        payloads = payloads.filter(
            F.col("fetched_at") >= pending.agg(F.min("fetched_at")).scalar()
        )
    pending = symbol_salting.join(pending, cursors, "left").select(
        *REQUEST_KEY, F.col("last_loaded_date").alias("stored_cursor")
    )
    # Force a sort-merge join: bodies compress so well that Spark may treat them as the small side.
    return payloads.dropDuplicates(REQUEST_KEY).join(pending.hint("merge"), REQUEST_KEY)


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse each request once, casting only the bars dated after the stored cursor."""
    entries = F.col("entries")
    cursor = F.col("stored_cursor")
    bars = F.col("bars")
    new_entries = F.filter(
        quote_json.last_entry_per_date(entries),
        lambda entry: cursor.isNull() | (entry["price_date"] > cursor),
    )
    has_bad_date = F.exists(entries, lambda entry: entry["price_date"].isNull())
    return with_column_evaluated_once(
        with_entries(requests), "bars", quote_json.parse_bars(new_entries)
    ).select(
        *REQUEST_COLUMNS,
        F.when(has_bad_date, INVALID).otherwise(F.col("status")).alias("status"),
        "http_status",
        F.when(has_bad_date, BAD_DATE).otherwise(F.col("status")).alias("reason"),
        service_message().alias("message"),
        cursor,
        F.array_max(bars["price_date"]).alias("latest_date"),
        F.filter(bars, quote_json.has_bad_field)["price_date"].alias("bad_dates"),
        bars,
    )


@dataclass(frozen=True)
class _ParsedLoad:
    """Parsed requests, each with its position in the load order in the `place` column."""

    requests: DataFrame
    by_run: Salting
    by_symbol: Salting

    def failing_fields(self, known_cutoffs: DataFrame) -> DataFrame:
        """Return the `run_id` and `place` of requests that fail on an invalid field.

        These have invalid bars that no earlier accepted request advances the cursor past.
        """
        requests = self.requests.filter("latest_date IS NOT NULL").selectExpr(
            *REQUEST_KEY,
            "symbol",
            "place",
            "latest_date",
            "array_max(bad_dates) AS last_bad_date",
        )
        affected_symbols = (
            requests.filter("last_bad_date IS NOT NULL").select("symbol").distinct()
        )
        before_cutoff = self.by_run.join(
            requests, known_cutoffs, "left_anti", "place >= cut_off"
        )
        candidates = materialize(
            self.by_symbol.join(before_cutoff, affected_symbols, "left_semi")
        )

        failing = candidates.filter("last_bad_date IS NOT NULL")
        to_check = candidates
        while True:
            candidate_moves = (
                self.by_run.join(
                    to_check, _get_run_cutoffs(failing), "left_anti", "place >= cut_off"
                )
                .groupBy("symbol", F.col("latest_date").alias("moved_to"))
                .agg(F.min("place").alias("moved_at"))
            )
            is_cleared = "moved_at < place AND moved_to >= last_bad_date"
            still_failing = materialize(
                self.by_symbol.join(failing, candidate_moves, "left_anti", is_cleared)
            )
            extended_runs = failing.join(
                still_failing, REQUEST_KEY, "left_anti"
            ).select("run_id")
            if extended_runs.isEmpty():
                return failing.select("run_id", "place")
            to_check = self.by_run.join(
                candidates, extended_runs.distinct(), "left_semi"
            )
            failing = still_failing

    def cursor_moves(self, cutoffs: DataFrame) -> DataFrame:
        """Return the accepted requests that advance a cursor, with their position in `moved_at`.

        Only the first request with a given latest date can advance the cursor to it. Keeping just
        those leaves one row per symbol and date, regardless of how often the symbol is requested.
        """
        candidates = self.requests.filter(F.col("latest_date").isNotNull())
        symbol_window = Window.partitionBy("symbol").orderBy("moved_at")
        preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            self.by_run.join(candidates, cutoffs, "left_anti", "place >= cut_off")
            .groupBy("symbol", F.col("latest_date").alias("moved_to"))
            .agg(F.min("place").alias("moved_at"))
            .withColumn("moved_from", F.max("moved_to").over(preceding_window))
            .filter("moved_from IS NULL OR moved_to > moved_from")
            .withColumn("next_move_at", F.lead("moved_at").over(symbol_window))
        )

    def verdicts(self, cutoffs: DataFrame, cursor_moves: DataFrame) -> DataFrame:
        """Return each request's final status, failure reason and resulting cursor."""
        position = F.col("place")
        cutoff = F.col("cut_off")
        status = F.col("status")
        has_bad_field = (position == cutoff) & (status == OK)
        final_status = (
            F.when(position > cutoff, SKIPPED)
            .when(has_bad_field, INVALID)
            .otherwise(status)
        )
        with_cutoff = self.by_run.join(self.requests, cutoffs, "left")
        is_latest_move = (
            "moved_at <= place AND (next_move_at IS NULL OR place < next_move_at)"
        )
        cursor = F.coalesce("moved_to", "stored_cursor")
        new_bad_dates = F.filter(
            "bad_dates", lambda day: cursor.isNull() | (day > cursor)
        )
        reason = F.when(has_bad_field, BAD_FIELD).when(
            position == cutoff, F.col("reason")
        )
        return self.by_symbol.join(
            with_cutoff, cursor_moves, "left", is_latest_move
        ).select(
            *REQUEST_COLUMNS,
            final_status.alias("status"),
            cursor.alias("last_loaded_date"),
            "http_status",
            reason.alias("reason"),
            F.when(position == cutoff, F.col("message")).alias("message"),
            F.when(has_bad_field, F.array_min(new_bad_dates)).alias("bad_bar_date"),
        )

    def bars(self, cursor_moves: DataFrame) -> DataFrame:
        """Return the bars in each cursor move's date range, with their source request."""
        advancing_requests = cursor_moves.select(
            "moved_at.run_id", "moved_at.request_seq", "moved_from"
        )
        return (
            self.requests.join(advancing_requests, REQUEST_KEY)
            .select(*REQUEST_COLUMNS, "moved_from", F.inline("bars"))
            .filter("moved_from IS NULL OR price_date > moved_from")
            .drop("moved_from")
        )
