"""The registry of dashboards served from warehouse tables, and the job that exports them.

`latest_bars` reflects the current raw prices. All others reflect the most recent mart build.
"""

from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators import dashboards as views
from quotemill.operators.cube import cube_slice
from quotemill.operators.star import StarSchema
from quotemill.plans.marts import read_stored_star
from quotemill.session import run_concurrently
from quotemill.sources.tables import (
    BENCHMARK_CORRELATION,
    DAILY_PERFORMANCE,
    PRICE_CUBE,
    PRICES,
    VOLATILITY_RANKING,
    Table,
)
from quotemill.sources.warehouse import Warehouse


class Dashboard(NamedTuple):
    """A dashboard's query (`serve`) and the column summed as a control total to reconcile exports."""

    serve: Callable[[Warehouse], DataFrame]
    control_column: str
    is_ordered: bool = True


def _view_from_tables(
    view: Callable[..., DataFrame], *tables: Table
) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: view(*map(warehouse.read, tables))


def _view_from_star(
    view: Callable[[StarSchema], DataFrame],
) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: view(read_stored_star(warehouse))


def dashboards(
    keep: Collection[str] = ("year",), collapse: Collection[str] = ()
) -> dict[str, Dashboard]:
    """Return all dashboards by name. `cube_slice` shows the `keep` dimensions and rolls up `collapse`."""
    volatility_col = "volatility_stddev"
    correlation_col = "correlation_vs_spy"
    risk_correlation_view = _view_from_tables(
        views.risk_vs_correlation, VOLATILITY_RANKING, BENCHMARK_CORRELATION
    )

    def build_cube_dashboard(view: Callable[[DataFrame], DataFrame]) -> Dashboard:
        return Dashboard(
            _view_from_tables(view, PRICE_CUBE), "avg_return_pct", is_ordered=False
        )

    return {
        "latest_bars": Dashboard(_view_from_tables(views.latest_bars, PRICES), "close"),
        "closing_prices": Dashboard(_view_from_star(views.closing_prices), "close"),
        "leaderboard": Dashboard(
            _view_from_tables(views.leaderboard, DAILY_PERFORMANCE), "close"
        ),
        "best_fund_per_day": Dashboard(
            _view_from_star(views.best_fund_per_day),
            "daily_change_pct",
            is_ordered=False,
        ),
        "volatility_ranking": Dashboard(
            _view_from_tables(views.steadiest_first, VOLATILITY_RANKING), volatility_col
        ),
        "volatility_summary": Dashboard(
            _view_from_tables(views.volatility_summary, VOLATILITY_RANKING),
            volatility_col,
        ),
        "benchmark_correlation": Dashboard(
            _view_from_tables(views.most_correlated_first, BENCHMARK_CORRELATION),
            correlation_col,
        ),
        "correlation_summary": Dashboard(
            _view_from_tables(views.correlation_summary, BENCHMARK_CORRELATION),
            correlation_col,
        ),
        "risk_vs_correlation": Dashboard(risk_correlation_view, "risk"),
        "cube_slice": build_cube_dashboard(
            partial(cube_slice, keep=keep, collapse=collapse)
        ),
        "best_fund_per_quarter": build_cube_dashboard(views.best_fund_per_quarter),
        "volatility_by_quarter": build_cube_dashboard(views.volatility_by_quarter),
    }


def export_dashboards(
    warehouse: Warehouse, selected: Mapping[str, Dashboard]
) -> DataFrame:
    """Overwrite each dashboard's export at `<root>/exports/<name>` and return a summary.

    Reading an export's files in filename order preserves its row order. The summary has each
    export's `row_count` and `control_total` and, if it is ordered, its first and last symbol.
    """
    export_tasks = [
        partial(_export_dashboard, warehouse, name, dashboard)
        for name, dashboard in selected.items()
    ]
    return reduce(
        lambda left, right: left.union(right),
        run_concurrently(warehouse.spark, *export_tasks),
    )


def _export_dashboard(
    warehouse: Warehouse, name: str, dashboard: Dashboard
) -> DataFrame:
    df = dashboard.serve(warehouse)
    table = Table("exports", name, dict(df.dtypes), key=[])
    warehouse.replace(table, df)

    row_position = F.struct("_metadata.file_name", "_metadata.row_index")
    symbol = F.when(F.lit(dashboard.is_ordered), F.col("symbol"))
    return warehouse.read(table).agg(
        F.lit(name).alias("dashboard"),
        F.count("*").alias("row_count"),
        F.zeroifnull(F.sum(dashboard.control_column))
        .cast("decimal(38,4)")
        .alias("control_total"),
        F.min_by(symbol, row_position).alias("first_symbol"),
        F.max_by(symbol, row_position).alias("last_symbol"),
    )
