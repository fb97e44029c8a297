"""Plain Parquet tables whose writes are safe to retry after a failure.

A table supports one writer at a time and can be read by any Parquet reader.
"""

import random
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    date_format,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from pagetide.files import Location, ManagedDirectory
from pagetide.session import configure
from pagetide.workspace import cached

TARGET_FILE_BYTES = 256 * 1024**2

_BUCKET_PREFIX = "bucket_of_"

Transform = Callable[[DataFrame], DataFrame]
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class TimePartitioning:
    """Time partitioning on the ``source`` column, into ``<column>=<period start>`` directories."""

    column: str
    data_type: str
    period: timedelta
    source: str

    def value(self) -> Column:
        return col(self.source).cast(self.data_type)


@dataclass(frozen=True)
class KeyLayout:
    """Hash partitioning on the ``key`` columns, into ``bucket_of_<buckets>=<bucket>`` directories.

    If an ``hour`` column is given, each hour is bucketed separately.
    """

    key: Sequence[str]
    buckets: int
    hour: str | None = None

    data_type = "string"

    @classmethod
    def of(
        cls,
        table_dir: Location,
        key: Sequence[str],
        buckets: int,
        hour: str | None = None,
    ) -> "KeyLayout":
        """Infer the layout from ``table_dir``. ``buckets`` applies only if the table is empty."""
        partition_dir = table_dir.any_name(f"{_BUCKET_PREFIX}*=*")
        if partition_dir:
            buckets = int(partition_dir.removeprefix(_BUCKET_PREFIX).partition("=")[0])
        return cls(key, buckets, hour)

    @property
    def column(self) -> str:
        return f"{_BUCKET_PREFIX}{self.buckets}"

    def value(self) -> Column:
        # Cast to string so a key hashes to the same bucket regardless of its numeric type.
        bucket = pmod(
            xxhash64(*(col(key).cast("string") for key in self.key)), self.buckets
        )
        hour_prefix = [date_format(self.hour, "yyyy-MM-dd-HH")] if self.hour else []
        return concat_ws("_", *hour_prefix, bucket.cast("string"))


EVENT_HOUR_PARTITIONING = TimePartitioning(
    "event_hour", "timestamp", timedelta(hours=1), "event_hour"
)


def daily_partitioning(time_column: str) -> TimePartitioning:
    return TimePartitioning("day", "date", timedelta(days=1), time_column)


def parse_period_start(period: str) -> datetime:
    """Parse a partition value into the partition's UTC start time."""
    return datetime.fromisoformat(period).replace(tzinfo=timezone.utc)


class ParquetTable:
    """A table whose rows are identified by ``key``, optionally partitioned by time or key hash.

    In both layouts, "period" refers to a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        layout: TimePartitioning | KeyLayout | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.folder = Location(spark, path)
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self.layout = layout
        self._partition_by = [layout.column] if layout else []
        self._sort_by = [*self._partition_by, *sort_by]
        is_derived = layout and layout.column not in self.columns
        self._schema = (
            f"{schema}, {layout.column} {layout.data_type}" if is_derived else schema
        )
        self._staging = Location(spark, f"{self.folder.path}.staging")
        self._pending = self._staging / "pending"

    def create(self) -> "ParquetTable":
        """Create the table directory so the table is readable even when empty."""
        self.folder.make_folder()
        return self

    def periods(self) -> dict[str, str]:
        """Map each existing partition value, as a string, to its directory name."""
        dir_names = self.folder.names(f"{self.layout.column}=*")
        return {unquote(name.partition("=")[2]): name for name in dir_names}

    def read(self) -> DataFrame:
        return self._read(None)

    def read_between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read the partitions that overlap ``[start, end]``, where None means unbounded.

        Other partitions are pruned before file listing.
        """

        def overlaps(period: str) -> bool:
            period_start = parse_period_start(period)
            is_before_range = (
                start is not None and start - period_start >= self.layout.period
            )
            return not is_before_range and (end is None or period_start <= end)

        return self._read(overlaps)

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to, pruning the rest before file listing."""
        return self._read_periods(self._periods_of(rows) if self.layout else None)

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, unless a write has already been committed."""
        if not ((self.folder / "_SUCCESS").exists() or self._pending.exists()):
            self.append_missing(rows)

    def append(self, rows: DataFrame) -> None:
        self._finish_rewrite()
        self._write(self._balanced(self._conform(rows)), "append")

    def append_missing(self, rows: DataFrame, key: Sequence[str] | None = None) -> None:
        """Append rows whose key is not in the table, reading only the partitions they map to.

        ``key`` overrides the table's key as the join key and need not be unique in the table.
        """
        self._finish_rewrite()
        if self.has_rows():
            existing_df = self.read_matching(rows)
            existing_keys = (
                existing_df.select(*key).distinct()
                if key
                else existing_df.select(self.key)
            )
            rows = rows.join(existing_keys, existing_keys.columns, "left_anti")
        self.append(rows)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: MergeFunction,
        affected_keys: DataFrame | None = None,
    ) -> None:
        """Upsert using ``merge_fn(existing, rows)``, which must only affect keys in ``rows``.

        If given, ``affected_keys`` identifies the affected rows instead and may use any columns.
        Only partitions with a matching existing row are rewritten; elsewhere the new rows are
        appended. ``rows`` is evaluated several times, so it should be cheap to compute or cached.
        """
        self._finish_rewrite()
        probe_df, join_keys = (
            (rows, self.key)
            if affected_keys is None
            else (affected_keys, affected_keys.columns)
        )
        matched_periods = self._clashing_periods(probe_df, join_keys)
        needs_rewrite = self._in_periods(matched_periods)
        if matched_periods:
            self.rewrite(
                lambda existing_df: merge_fn(existing_df, rows.filter(needs_rewrite)),
                matched_periods,
            )
        self.append(
            merge_fn(self._read_periods(()).limit(0), rows.filter(~needs_rewrite))
        )

    def replace(
        self, rows: DataFrame, column: str, values_df: DataFrame | None = None
    ) -> None:
        """Replace existing rows whose ``column`` value appears in ``rows``, keeping the rest.

        Pass ``values_df`` to list the values to replace if some of them may have no new rows.
        """
        if not self.has_rows():
            self.append(rows)
            return
        with cached(rows.select(self.columns)) as replacement_df:
            affected_keys = (
                (replacement_df if values_df is None else values_df)
                .select(column)
                .distinct()
            )

            def replace_matching(
                existing_df: DataFrame, updates_df: DataFrame
            ) -> DataFrame:
                return existing_df.join(affected_keys, column, "left_anti").unionByName(
                    updates_df
                )

            self.merge(replacement_df, replace_matching, affected_keys)

    def rewrite(
        self,
        transform: Transform,
        periods: Collection[str] | None = None,
        repartition_fn: Transform | None = None,
    ) -> None:
        """Overwrite the table, or the given partitions, with a transform of the existing rows.

        Overwrites are not atomic, so the result is first written to a staging directory and marked
        as pending. If the job fails mid-overwrite, reads use the staged rows and the next write
        completes the rewrite.
        """
        self._finish_rewrite()
        self._require_own_files()
        staging_dir = ManagedDirectory(self._staging, "rows-")
        self._conform(transform(self._read_periods(periods))).write.parquet(
            staging_dir.path, "append"
        )
        self._pending.write_text("\n".join([staging_dir.name, *(periods or ())]))
        self._finish_rewrite(repartition_fn)
        staging_dir.remove()

    def compact(
        self,
        target_file_bytes: int = TARGET_FILE_BYTES,
        transform: Transform = lambda rows: rows,
    ) -> list[str]:
        """Compact partitions with too many files for their size and return their values."""
        self._finish_rewrite()
        if not self.has_rows():
            return []
        period = col(self.layout.column).cast(self.layout.data_type)
        files_df = self.spark.read.format("binaryFile").load(self.folder.path)
        # One row per partition, so the partition count bounds the collect and broadcast size.
        compaction_plan = (
            files_df.groupBy(period.alias(self.layout.column))
            .agg(
                count("*").alias("files"),
                ceil(F.sum("length") / target_file_bytes).alias("wanted"),
            )
            .filter(col("files") > col("wanted"))
            .withColumn("period", period.cast("string"))
            .toArrow()
        )

        def repartition_to_target_files(rows: DataFrame) -> DataFrame:
            joined_df = rows.join(
                broadcast(self.spark.createDataFrame(compaction_plan)),
                self.layout.column,
            )
            file_number = pmod(xxhash64(*self.key), "wanted")
            return joined_df.repartition(self.layout.column, file_number).select(
                rows.columns
            )

        periods = sorted(compaction_plan["period"].to_pylist())
        if periods:
            self.rewrite(transform, set(periods), repartition_to_target_files)
        return periods

    def has_rows(self) -> bool:
        pattern = f"{self.layout.column}=*" if self.layout else "*.parquet"
        return self.folder.holds(pattern) or bool(self._pending.read_text())

    def _read_periods(self, periods: Collection[str] | None) -> DataFrame:
        return self._read(None if periods is None else periods.__contains__)

    def _read(self, partition_filter: Callable[[str], bool] | None) -> DataFrame:
        staged_df = self._pending_rows()
        if staged_df is None:
            return self._scan(partition_filter).select(self.columns)
        if not self.layout:
            return staged_df.select(self.columns)
        partition_filter = partition_filter or (lambda period: True)
        replaced_periods = self._periods_of(staged_df) | self._pending_periods()
        unchanged_df = self._scan(
            lambda period: partition_filter(period) and period not in replaced_periods
        )
        staged_df = staged_df.filter(
            self._in_periods(list(filter(partition_filter, replaced_periods)))
        )
        return unchanged_df.unionByName(staged_df).select(self.columns)

    def _scan(self, partition_filter: Callable[[str], bool] | None) -> DataFrame:
        root = self.folder.path
        reader = self.spark.read.schema(self._schema)
        if partition_filter is None:
            return reader.parquet(root)
        paths = [
            f"{root}/{name}"
            for period, name in self.periods().items()
            if partition_filter(period)
        ]
        return (
            reader.option("basePath", root).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _pending_rows(self) -> DataFrame | None:
        dir_name = self._pending.read_text().partition("\n")[0]
        if not dir_name:
            return None
        reader = self.spark.read.schema(self._schema)
        return self._conform(reader.parquet((self._staging / dir_name).path))

    def _pending_periods(self) -> set[str]:
        return set(self._pending.read_text().splitlines()[1:])

    def _finish_rewrite(self, repartition_fn: Transform | None = None) -> None:
        staged_df = self._pending_rows()
        if staged_df is None:
            return
        self._write((repartition_fn or self._balanced)(staged_df), "overwrite")
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        replaced_periods = self._pending_periods()
        empty_periods = replaced_periods and replaced_periods - self._periods_of(
            staged_df
        )
        for period, name in self.periods().items() if empty_periods else ():
            if period in empty_periods:
                (self.folder / name).require_only(["part-*.parquet"])
                empty_df = staged_df.drop(self.layout.column).limit(0)
                empty_df.write.parquet((self.folder / name).path, "overwrite")
        self._pending.write_text("")

    def _require_own_files(self) -> None:
        self.folder.require_only(
            [f"{self.layout.column}=*" if self.layout else "part-*.parquet"]
        )

    def _clashing_periods(self, rows: DataFrame, join_keys: list[str]) -> set[str]:
        existing_periods = set(self.periods())
        common_periods = existing_periods and existing_periods & self._periods_of(rows)
        if not common_periods:
            return set()
        # Join on key hashes to keep rows narrow. A collision only causes an unnecessary rewrite.
        key_hash = xxhash64(*join_keys).alias("key_hash")
        incoming_hashes = (
            rows.filter(self._in_periods(common_periods)).select(key_hash).distinct()
        )
        existing_df = self._read_periods(common_periods).withColumn(
            "key_hash", key_hash
        )
        existing_hashes = existing_df.select(
            self.layout.value().alias("period"), "key_hash"
        )
        return _distinct_periods(
            existing_hashes.join(incoming_hashes, "key_hash", "left_semi")
        )

    def _periods_of(self, rows: DataFrame) -> set[str]:
        return _distinct_periods(rows.select(self.layout.value().alias("period")))

    def _in_periods(self, periods: Collection[str]) -> Column:
        values = [lit(period).cast(self.layout.data_type) for period in periods]
        return self.layout.value().isin(values)

    def _conform(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(self.columns)
        return (
            rows.withColumn(self.layout.column, self.layout.value())
            if self.layout
            else rows
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        # Rebalance to write one file per small partition and split skewed ones across tasks.
        return rows.hint("rebalance", self.layout.column) if self.layout else rows

    def _write(self, rows: DataFrame, mode: str) -> None:
        if self._sort_by:
            rows = rows.sortWithinPartitions(self._sort_by)
        # With the default attempt ID, this job would also commit output left by a killed job.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        (
            rows.write.option("mapreduce.job.application.attempt.id", attempt_id)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder.path, mode, self._partition_by)
        )


def _distinct_periods(rows: DataFrame) -> set[str]:
    periods_df = rows.select("period").distinct().select(col("period").cast("string"))
    return {period for (period,) in periods_df.collect()}
