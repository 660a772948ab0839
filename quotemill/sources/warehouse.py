"""A warehouse of plain Parquet tables with idempotent writes.

Large tables are partitioned by period, by a hash bucket of the fund, or by both. Changes read and
rewrite whole partitions (*units* in this API), so their cost scales with the partitions affected.

Each table supports one writer at a time. Any Parquet reader can read the tables between jobs.
"""

import secrets
import sys
from collections.abc import Callable, Collection, Container
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.session import fits_broadcast
from quotemill.sources.folders import Folder
from quotemill.sources.redo import RedoLog
from quotemill.sources.scratch import materialize
from quotemill.sources.tables import BUCKET, PARQUET_OPTIONS, Table

BUCKETS_SETTING = "spark.quotemill.buckets"

# The values of a table's partition columns.
PartitionKey = tuple[int, ...]

_CORES_PER_BUCKET = 8

# Without a shuffle, each task writes one file per bucket. Above this limit, files get too small.
_BUCKETS_PER_TASK = 8


class Warehouse:
    """Reads and writes the tables under `root`, each at `<root>/<layer>/<name>`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.notes = Folder(spark, f"{self.root}/_notes")
        self._buckets, self._deciding_buckets = 0, Lock()

    @property
    def buckets(self) -> int:
        """The bucket count, fixed on first use: `BUCKETS_SETTING` or one per eight cores."""
        with self._deciding_buckets:
            self._buckets = self._buckets or int(self.notes.read_text("buckets") or 0)
            if not self._buckets:
                default = (
                    self.spark.sparkContext.defaultParallelism // _CORES_PER_BUCKET
                )
                self._buckets = max(
                    int(self.spark.conf.get(BUCKETS_SETTING, str(default))), 1
                )
                self.notes.write_text("buckets", str(self._buckets))
            return self._buckets

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(set(self._folder(table).names()) - {"_temporary"})

    def require(self, *tables: Table) -> None:
        """Raise if any table is missing, e.g. because the root is uninitialized or mistyped."""
        if missing := [table.name for table in tables if not self.holds(table)]:
            raise FileNotFoundError(
                f"{self.root} lacks {missing}; set the warehouse up first"
            )

    def read(self, table: Table) -> DataFrame:
        return self.read_with_partitions(table).drop(*table.partition_columns)

    def read_with_partitions(self, table: Table) -> DataFrame:
        """Read the table with its partition columns so that filters can prune partitions."""
        return self.spark.read.schema(table.stored_ddl).parquet(self.path(table))

    def read_periods(self, table: Table, periods: Container[int]) -> DataFrame:
        """Read the given periods, such as months (yyyymm), without listing files in the others."""
        paths = _list_partition_paths(self._folder(table))
        return self._read_paths(
            table, [path for value, path in paths.items() if value in periods]
        )

    def read_since(self, table: Table, start_date: date) -> DataFrame:
        """Read a month-partitioned table from the month containing `start_date` onwards."""
        return self.read_periods(
            table, range(start_date.year * 100 + start_date.month, sys.maxsize)
        )

    def read_units(self, table: Table, units: Collection[PartitionKey]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        paths = {(): self.path(table)} if units else {}
        for depth in range(1, len(table.partition_columns) + 1):
            target_prefixes = {partition[:depth] for partition in units}
            paths = {
                (*prefix, value): path
                for prefix, parent_path in paths.items()
                for value, path in _list_partition_paths(
                    Folder(self.spark, parent_path)
                ).items()
                if (*prefix, value) in target_prefixes
            }
        return self._read_paths(table, list(paths.values()))

    def units_of(self, table: Table, df: DataFrame) -> list[PartitionKey]:
        """Return the distinct partition keys for `df`, at most one per period and bucket."""
        if not table.partition_columns:
            return [()]
        if not table.period and self.buckets == 1:
            return [(0,)]
        partitions_df = self._placed(table, df).select(*table.partition_columns)
        return [tuple(row) for row in partitions_df.distinct().collect()]

    def bucket_of(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.buckets)).cast("int")

    def prepare(self, *tables: Table) -> None:
        """Recover interrupted rewrites and create missing table directories before a job."""
        for table in tables:
            self._rewrites(table).resume()
            self._folder(table).create()

    def create(self, table: Table) -> None:
        """Write a schema-only Parquet file unless the table has already been written."""
        if not self.holds(table):
            path = "/".join(
                [self.path(table), *(f"{name}=0" for name in table.partition_columns)]
            )
            self._no_rows(table).write.mode("append").parquet(path)

    def replace(self, table: Table, df: DataFrame, by_period: bool = False) -> None:
        """Overwrite the whole table. If computing `df` fails, the existing table is unchanged.

        Set `by_period` if `df` is already clustered by period, which can avoid a shuffle.
        """
        self._rewrites(table).resume()
        output_df = self._laid_out(table, df, by_period)
        if self.holds(table):
            self._save_and_publish(table, output_df, "static")
        else:
            self._write(table, output_df, "append")

    def rewrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which may be derived from the table itself."""
        self._save_and_publish(table, self._laid_out(table, df), "dynamic")

    def replace_groups(
        self, table: Table, group_keys_df: DataFrame, df: DataFrame
    ) -> None:
        """Replace all rows matching `group_keys_df` with `df`. Must not leave a partition empty."""
        existing_df = self.read_units(table, self.units_of(table, group_keys_df))
        unchanged_df = existing_df.join(
            group_keys_df, group_keys_df.columns, "left_anti"
        )
        self.rewrite(table, unchanged_df.unionByName(table.conform(df)))

    def append(self, table: Table, df: DataFrame) -> None:
        self._write(table, self._laid_out(table, df), "append")

    def insert_absent(self, table: Table, df: DataFrame) -> None:
        """Append rows whose key is not yet in their partition. Keys in `df` must be unique."""
        if self.holds(table):
            existing_df = self.read_units(table, self.units_of(table, df))
            df = df.join(existing_df, table.key, "left_anti")
        self.append(table, df)

    def merge(
        self, table: Table, df: DataFrame, update_condition: Column | None = None
    ) -> None:
        """Upsert `df` into a partitioned table. `df` must have unique keys and is evaluated twice.

        `update_condition` compares `new.<column>` with `old.<column>` to select the rows to update.
        """
        df = table.conform(df)
        existing_df = self.read_units(table, self.units_of(table, df)).withColumn(
            "found", F.lit(True)
        )
        changes_df = df.alias("new").join(existing_df.alias("old"), table.key, "left")
        if update_condition is not None:
            changes_df = changes_df.filter(F.isnull("found") | update_condition)
        changes_df = changes_df.select("new.*", F.isnotnull("found").alias("is_stored"))
        self.apply_changes(table, materialize(changes_df))

    def overlay(
        self,
        table: Table,
        df: DataFrame,
        update_condition: Column,
        report_condition: Column,
    ) -> DataFrame:
        """Upsert like `merge`, but optimized for bulk updates: values are shuffled only once.

        Return all inserts and the updates that satisfy `report_condition`, flagged by `is_stored`.
        """
        df = table.conform(df)
        partitions = self.units_of(table, df)
        matched_df = df.alias("new").join(
            self.read_units(table, partitions).alias("old"), table.key
        )
        updated_partitions = self.units_of(
            table, matched_df.filter(update_condition).select("new.*")
        )
        append_partitions, needs_rewrite = set(partitions) - set(
            updated_partitions
        ), _in_partitions(table, updated_partitions)

        df = self._placed(table, df)
        inserts_df = df.filter(~needs_rewrite).join(
            self.read_units(table, append_partitions), table.key, "left_anti"
        )
        inserts_df = changes_df = materialize(
            table.conform(inserts_df).withColumn("is_stored", F.lit(False))
        )

        def capture_changes(staged_df: DataFrame) -> None:
            nonlocal changes_df
            changes_df = inserts_df.union(
                materialize(staged_df.dropna(subset="is_stored")[inserts_df.columns])
            )

        if updated_partitions:
            existing_df, incoming_df = self.read_units(
                table, updated_partitions
            ), df.filter(needs_rewrite)
            merged_df = self._overlaid(
                table, existing_df, incoming_df, update_condition, report_condition
            )
            self._save_and_publish(table, merged_df, "dynamic", capture_changes)
        if append_partitions or not updated_partitions:
            self.append(table, inserts_df)
        return changes_df

    def apply_changes(self, table: Table, changes_df: DataFrame) -> None:
        """Upsert rows whose `is_stored` flag indicates whether their key already exists.

        Only partitions with updates are rewritten, without a shuffle if the updated keys can be
        broadcast. Inserts are appended, so a normal daily load writes only that day's data.
        """
        changes_df = self._placed(table, changes_df)
        change_counts = (
            changes_df.groupBy(*table.partition_columns, "is_stored").count().collect()
        )
        update_counts = {
            row[:-2]: row["count"] for row in change_counts if row.is_stored
        }
        if update_counts:
            existing_df = self.read_units(table, update_counts)
            updates_df = changes_df.filter("is_stored")
            if fits_broadcast(self.spark, sum(update_counts.values())):
                unchanged_df = existing_df.join(
                    F.broadcast(updates_df[table.key]), table.key, "left_anti"
                )
                merged_df = self._placed(table, unchanged_df).unionByName(
                    self._laid_out(table, updates_df)
                )
            else:
                merged_df = self._overlaid(
                    table, existing_df, updates_df, F.lit(True), F.lit(False)
                )
            self._save_and_publish(table, merged_df, "dynamic")
        if len(update_counts) < len(change_counts) or not update_counts:
            self.append(table, changes_df.filter("NOT is_stored"))

    def mark_in_step(self, name: str, *tables: Table) -> None:
        """Mark the tables as in sync under `name`. Writing to any of them invalidates the mark."""
        for table in tables:
            if not self._version(table):
                self._renew_version(table)
        self.notes.write_text(f"{name}.in_step", " ".join(map(self._version, tables)))

    def is_in_step(self, name: str, *tables: Table) -> bool:
        versions = [self._version(table) for table in tables]
        return all(versions) and self.notes.read_text(f"{name}.in_step") == " ".join(
            versions
        )

    def redo_folder(self, name: str) -> Folder:
        """Return the redo log directory where changes of type `name` are staged."""
        return Folder(self.spark, f"{self.root}/_redo/{name}")

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/_streams/{name}"

    def _folder(self, table: Table) -> Folder:
        return Folder(self.spark, self.path(table))

    def _version(self, table: Table) -> str:
        return self.notes.read_text(f"{table.name}.version")

    def _renew_version(self, table: Table) -> None:
        self.notes.write_text(f"{table.name}.version", secrets.token_hex(16))

    def _read_paths(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return self._no_rows(table)
        return self.spark.read.schema(table.ddl).parquet(
            *paths, recursiveFileLookup=True
        )

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = [f"NULL AS `{name}`" for name in table.columns]
        return table.conform(self.spark.range(0).selectExpr(*null_exprs))

    def _placed(self, table: Table, df: DataFrame) -> DataFrame:
        period_cols = (
            {table.period.column: F.expr(table.period.sql)} if table.period else {}
        )
        bucket_cols = (
            {BUCKET: self.bucket_of(table.bucket_by)} if table.bucket_by else {}
        )
        return df.withColumns(period_cols | bucket_cols)

    def _laid_out(
        self, table: Table, df: DataFrame, by_period: bool = False
    ) -> DataFrame:
        """Conform `df` for writing. For partitioned tables, also rebalance as needed and sort."""
        df = table.conform(df)
        partition_cols = table.partition_columns
        if not partition_cols:
            return df
        df = self._placed(table, df)
        if by_period and not table.bucket_by:
            return df.sortWithinPartitions(*partition_cols)
        if not by_period or self.buckets > _BUCKETS_PER_TASK:
            df = df.hint("rebalance", *partition_cols)
        return df.sortWithinPartitions(*partition_cols, *table.key)

    def _overlaid(
        self,
        table: Table,
        existing_df: DataFrame,
        incoming_df: DataFrame,
        update_condition: Column,
        report_condition: Column,
    ) -> DataFrame:
        """Merge incoming and existing rows by key and cluster them for writing in one shuffle.

        `is_stored` is false for inserts, true for reported updates, and null otherwise.
        """
        partition_cols = table.partition_columns
        age = F.col("_age")
        old_row = F.col("old")
        incoming_df = table.conform(incoming_df).withColumn("_age", F.lit(0))
        key_window = Window.partitionBy(*partition_cols, *table.key).orderBy(age)
        next_row = F.struct(
            *[F.lead(name).over(key_window).alias(name) for name in table.columns]
        )
        is_match = (age == 0) & F.col("_has_older")
        keep_existing = is_match & ~update_condition.eqNullSafe(True)
        is_stored = F.when(
            is_match, F.when(update_condition & report_condition, True)
        ).when(age == 0, False)
        merged_cols = {
            name: F.when(keep_existing, old_row[name]).otherwise(F.col(name))
            for name in table.columns
            if name not in table.key
        }
        comparison_cols = {
            "new": F.struct(*table.columns),
            "old": next_row,
            "_has_older": F.lead(age).over(key_window).isNotNull(),
            "_has_newer": F.lag(age).over(key_window).isNotNull(),
        }
        return (
            self._placed(
                table, existing_df.withColumn("_age", F.lit(1)).union(incoming_df)
            )
            .repartitionByRange(*partition_cols, table.key[0])
            .withColumns(comparison_cols)
            .filter("NOT _has_newer")
            .withColumns({**merged_cols, "is_stored": is_stored})
            .select(*table.columns, *partition_cols, "is_stored")
        )

    def _write(
        self, table: Table, df: DataFrame, mode: str, overwrite_mode: str = "static"
    ) -> None:
        if self._version(table):
            self._renew_version(table)
        writer = df.write.mode(mode).options(
            partitionOverwriteMode=overwrite_mode, **PARQUET_OPTIONS
        )
        # Writes with the same attempt ID share a temporary directory. Randomize the ID to avoid
        # committing task output left behind by a killed write.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        writer.parquet(self.path(table), partitionBy=table.partition_columns or None)

    def _save_and_publish(
        self,
        table: Table,
        output_df: DataFrame,
        overwrite_mode: str,
        on_staged: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Stage `output_df`, then overwrite the table (static) or affected partitions (dynamic).

        The write is crash-safe: either the table is untouched, or the next `prepare` completes it
        from the staged copy. `on_staged` is called with that copy before it is deleted.
        """

        def stage(folder: str) -> None:
            output_df.write.options(**PARQUET_OPTIONS).parquet(
                f"{folder}/{overwrite_mode}"
            )
            if on_staged:
                on_staged(
                    self.spark.read.schema(output_df.schema).parquet(
                        f"{folder}/{overwrite_mode}"
                    )
                )

        self._rewrites(table).run(stage)

    def _rewrites(self, table: Table) -> RedoLog:
        def publish(staging_path: str) -> None:
            (overwrite_mode,) = {"static", "dynamic"}.intersection(
                Folder(self.spark, staging_path).names()
            )
            staged_df = self.spark.read.schema(table.stored_ddl).parquet(
                f"{staging_path}/{overwrite_mode}"
            )
            self._write(table, staged_df, "overwrite", overwrite_mode)

        return RedoLog(self.redo_folder(table.name), publish)


def _in_partitions(table: Table, units: Collection[PartitionKey]) -> Column:
    """Build a predicate on the partition columns that matches the partitions in `units`."""
    partition_ids = ["/".join(map(str, partition)) for partition in units]
    return F.concat_ws("/", *table.partition_columns).isin(partition_ids)


def _list_partition_paths(folder: Folder) -> dict[int, str]:
    """Map partition values to paths for the partition directories directly under `folder`."""
    dir_names = [name for name in folder.names() if "=" in name]
    return {int(name.partition("=")[2]): f"{folder.path}/{name}" for name in dir_names}
