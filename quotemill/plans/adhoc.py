"""Ad hoc SQL queries over the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.marts import register_staging_view
from quotemill.sources.tables import PRICES, PUBLISHED_TABLES, Table
from quotemill.sources.warehouse import Warehouse


def query_tables(
    spark: SparkSession, query: str, table_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Register the tables as temp views, plus staging if prices are given, and run a SQL query."""
    for table, df in table_dfs.items():
        df.createOrReplaceTempView(table.name)
    if PRICES in table_dfs:
        register_staging_view(table_dfs[PRICES])
    return spark.sql(query)


def query_warehouse(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a SQL query over the staging view and every raw and mart table in the warehouse.

    Partition columns are exposed for pruning, so `WHERE price_month = 202402` reads only that month.
    """
    existing_tables = filter(warehouse.holds, PUBLISHED_TABLES)
    table_dfs = {
        table: warehouse.read_with_partitions(table) for table in existing_tables
    }
    return query_tables(warehouse.spark, query, table_dfs)
