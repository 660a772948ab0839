"""Default fund and market seed data for a new warehouse."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.tables import ETF_METADATA, MARKETS

# Tracked funds: symbol, name, category, index, currency.
_FUNDS = [
    ("SPY", "SPDR S&P 500 ETF Trust", "Broad Market", "S&P 500", "USD"),
    ("QQQ", "Invesco QQQ Trust", "Technology", "NASDAQ-100", "USD"),
    ("VOO", "Vanguard S&P 500 ETF", "Broad Market", "S&P 500", "USD"),
    ("IVV", "iShares Core S&P 500 ETF", "Broad Market", "S&P 500", "USD"),
    ("GLD", "SPDR Gold Shares", "Commodity", "Gold Spot", "USD"),
]

# Exchanges: key, code, name, country, time zone, opening and closing time, currency.
_MARKETS = [
    (
        1,
        "NYSE",
        "New York Stock Exchange",
        "United States",
        "America/New_York",
        "09:30:00",
        "16:00:00",
        "USD",
    ),
    (
        2,
        "NASDAQ",
        "NASDAQ Stock Market",
        "United States",
        "America/New_York",
        "09:30:00",
        "16:00:00",
        "USD",
    ),
]


def default_funds(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(_FUNDS, ETF_METADATA.ddl)


def default_markets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(_MARKETS, MARKETS.ddl)
