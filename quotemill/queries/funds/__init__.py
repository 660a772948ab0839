"""SCD Type 2 maintenance of the fund dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.operators.funds import diff_fund_list
from quotemill.plans.funds import (
    maintain_funds,
    repair_funds,
    replay_observations,
    seed_funds,
)
from quotemill.queries.context import NEXT_DAY, read, create_scratch_warehouse
from quotemill.sources.tables import (
    DIM_ETF,
    ETF_METADATA,
    ETF_METADATA_LOG,
    FORMER_VERSIONS,
    FUND_ATTRIBUTES,
    FUNDS,
)


def diff_fund_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Preview dimension changes by classifying each listed fund as new, updated or unchanged."""
    return diff_fund_list(*read(spark, folder, DIM_ETF, ETF_METADATA)).drop(
        *FUND_ATTRIBUTES
    )


def maintain_fund_dimension(
    spark: SparkSession, folder: str, effective_date: date = NEXT_DAY
) -> DataFrame:
    """Apply the fund list as an SCD Type 2 update and return the dimension."""
    warehouse = create_scratch_warehouse(spark, folder, FUNDS)
    maintain_funds(warehouse, *read(spark, folder, ETF_METADATA), effective_date)
    return DIM_ETF.conform(warehouse.read(FUNDS))


def seed_missing_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Insert listed funds with no existing version and return the dimension with `is_added`."""
    warehouse = create_scratch_warehouse(spark, folder, FUNDS)
    existing, fund_list = read(spark, folder, DIM_ETF, ETF_METADATA)
    seed_funds(warehouse, fund_list)
    is_added = F.coalesce(
        F.col("etf_key") > existing.agg(F.max("etf_key")).scalar(), F.lit(True)
    )
    return DIM_ETF.conform(warehouse.read(FUNDS)).withColumn("is_added", is_added)


def repair_fund_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Make each fund's version history contiguous and return the dimension with `is_repaired`."""
    warehouse = create_scratch_warehouse(spark, folder, FUNDS)
    repair_funds(warehouse)
    repaired = warehouse.read(FORMER_VERSIONS).select(
        "etf_key", F.lit(True).alias("is_repaired")
    )
    dimension = DIM_ETF.conform(warehouse.read(FUNDS))
    return dimension.join(repaired, "etf_key", "left").fillna(False, ["is_repaired"])


def replay_fund_history(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the metadata log, creating one version per change, and return the dimension."""
    warehouse = create_scratch_warehouse(spark, folder, FUNDS)
    replay_observations(warehouse, *read(spark, folder, ETF_METADATA_LOG))
    return warehouse.read(FUNDS)
