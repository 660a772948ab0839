"""Per-fund volatility models: GARCH(1,1) and calm/stressed regime detection.

A single shuffle packs each fund's history into one row, whose size is bounded by the number of
trading days. Each task then fits funds in vectorised batches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.decimals import TICKS_PER_UNIT
from quotemill.kernels.garch import FIT_COLUMNS, fit_garch_batch
from quotemill.kernels.regimes import detect_regimes_batch
from quotemill.operators.series import pack_series
from quotemill.operators.staging import compute_daily_returns
from quotemill.session import get_shuffle_parallelism


def garch_volatility(prices: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return each fund's GARCH(1,1) parameters, log-likelihood and next-session volatility.

    The variance is initialised to the mean squared return. Funds with all-zero returns are excluded.
    """
    fit_udf = F.pandas_udf(
        lambda ticks: fit_garch_batch(ticks / TICKS_PER_UNIT),
        ", ".join(f"{name} double" for name in FIT_COLUMNS),
    )
    return (
        _histories(prices)
        .where(
            (F.size("ticks") >= min_returns)
            & F.exists("ticks", lambda value: value != 0)
        )
        .withColumns(
            {"observations": F.size("ticks").cast("long"), "fit": fit_udf("ticks")}
        )
        .select("symbol", "observations", "fit.*")
    )


def volatility_regimes(
    prices: DataFrame, min_spell_length: int = 10, min_ratio: float = 1.5
) -> DataFrame:
    """Segment each fund's history into numbered spells of alternating `calm` and `stressed` regimes.

    Returns are assigned to one of two variances by maximum likelihood, with a penalty per switch.
    A spell spans at least `min_spell_length` returns, and stressed volatility must be at least
    `min_ratio` times calm volatility, so a fund with stable volatility has a single calm spell.

    `volatility` is the standard deviation of a spell's returns. `capped_volatility` is their
    winsorised root mean square, which segmentation uses so that a bad tick cannot start a spell.
    """
    detect_regimes_udf = F.pandas_udf(
        lambda ticks: detect_regimes_batch(ticks, min_spell_length, min_ratio),
        "array<struct<first int, last int, is_stressed boolean, deviation double,"
        " capped_size double>>",
    )
    spell = F.col("found")
    return (
        _histories(prices)
        .select(
            "symbol",
            "days",
            F.posexplode(detect_regimes_udf("ticks")).alias("place", "found"),
        )
        .select(
            "symbol",
            (F.col("place") + 1).alias("spell"),
            F.when(spell["is_stressed"], "stressed").otherwise("calm").alias("regime"),
            F.date_from_unix_date(F.get("days", spell["first"])).alias("start_date"),
            F.date_from_unix_date(F.get("days", spell["last"])).alias("end_date"),
            (spell["last"] - spell["first"] + 1).cast("long").alias("observations"),
            (spell["deviation"] / TICKS_PER_UNIT).alias("volatility"),
            (spell["capped_size"] / TICKS_PER_UNIT).alias("capped_volatility"),
        )
    )


def _histories(prices: DataFrame) -> DataFrame:
    # Fitting is CPU-heavy relative to the data size, so Spark must not coalesce these partitions.
    num_partitions = get_shuffle_parallelism(prices.sparkSession)
    return pack_series(
        compute_daily_returns(prices).repartition(num_partitions, "symbol")
    )
