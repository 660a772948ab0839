"""Helpers that load daily returns into pandas for brute-force comparisons."""

import pandas as pd

from quotemill.queries.statements import get_statement_sql
from tests.support.rows import run_sql


def read_all_returns(folder: str) -> pd.DataFrame:
    """Read all daily returns as `symbol`, `day` and `value`, sorted by symbol and day."""
    returns_sql = f"""
        SELECT symbol, price_date::TIMESTAMP AS day, daily_change_pct::DOUBLE AS value
        FROM ({get_statement_sql("bars")}) WHERE ret IS NOT NULL ORDER BY symbol, day
    """
    return run_sql(folder, returns_sql).to_pandas()


def read_recent_returns_panel(folder: str) -> pd.DataFrame:
    """Read the last 90 days of returns, pivoted to one row per date and one column per symbol."""
    returns = read_all_returns(folder)
    recent_returns = returns[returns.day.between("2023-11-17", "2024-02-15")]
    return recent_returns.pivot(index="day", columns="symbol", values="value")
