"""Common factors in fund returns, from principal component analysis of the correlation matrix.

That matrix is quadratic in the number of funds, but shares its eigenvalues with the date-by-date
Gram matrix, a sum of one outer product per fund. Only this smaller matrix is built and collected.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.kernels.correlation import unpack_series
from quotemill.operators.benchmark import BENCHMARK
from quotemill.operators.series import pack_series, is_non_constant
from quotemill.operators.staging import compute_daily_returns, filter_recent_bars
from quotemill.sources.scratch import materialize

# Factors that explain less than this share of the variance are treated as rounding noise.
_MIN_VARIANCE_SHARE = 1e-6


def return_factors(
    prices: DataFrame,
    as_of: date,
    days: int = 90,
    num_factors: int = 3,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute each fund's `loading` on the leading factors, i.e. its return correlation with them.

    Only funds with a return on every benchmark date are included. Each factor's sign is chosen so
    that the sum of its loadings is non-negative.
    """
    returns = compute_daily_returns(filter_recent_bars(prices, as_of, days))
    epoch_day = F.unix_date("price_date")
    benchmark_days = returns.filter(F.col("symbol") == benchmark).select(epoch_day)
    sessions = sorted(row[0] for row in benchmark_days.collect())
    series = pack_series(returns.filter(epoch_day.isin(sessions)))
    series = materialize(
        series.filter((F.size("days") == len(sessions)) & is_non_constant())
    )

    gram_matrix = _sum_outer_products(series, np.array(sessions))
    fund_count = gram_matrix[-1, -1]
    vector_sum = gram_matrix[-1, :-1]
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix[:-1, :-1])
    variance_shares = eigenvalues / max(fund_count, 1)
    top_indices = np.flatnonzero(variance_shares >= _MIN_VARIANCE_SHARE)[::-1][
        :num_factors
    ]
    eigenvectors = eigenvectors[:, top_indices] * np.where(
        vector_sum @ eigenvectors[:, top_indices] < 0, -1, 1
    )
    return _compute_loadings(
        series, np.array(sessions), eigenvectors, variance_shares[top_indices]
    )


def _sum_outer_products(series: DataFrame, sessions: np.ndarray) -> np.ndarray:
    """Sum outer(v, v) over funds, where v is a fund's normalised returns with a 1 appended."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_sum = np.zeros((len(sessions) + 1,) * 2)
        for batch in batches:
            vectors = np.c_[
                unpack_series(batch, sessions).directions(), np.ones(batch.num_rows)
            ]
            partition_sum += vectors.T @ vectors
        yield pa.record_batch(
            {"cell": np.arange(partition_sum.size), "product": partition_sum.ravel()}
        )

    gram_matrix = np.zeros((len(sessions) + 1,) * 2)
    partial_sums = series.mapInArrow(sum_partition, "cell bigint, product double")
    for cell, product in partial_sums.groupBy("cell").sum("product").collect():
        gram_matrix.flat[cell] = product
    return gram_matrix


def _compute_loadings(
    series: DataFrame,
    sessions: np.ndarray,
    eigenvectors: np.ndarray,
    variance_shares: np.ndarray,
) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fund_indices, factor_indices = np.indices(
                (batch.num_rows, len(variance_shares)), np.int32
            ).reshape(2, -1)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(fund_indices),
                    "factor": factor_indices + 1,
                    "loading": (
                        unpack_series(batch, sessions).directions() @ eigenvectors
                    ).ravel(),
                    "variance_share": variance_shares[factor_indices],
                }
            )

    return series.mapInArrow(
        project, "symbol string, factor int, loading double, variance_share double"
    )
