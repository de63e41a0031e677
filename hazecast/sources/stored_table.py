"""Partitioned Parquet tables with exactly-once batch writes.

The cost of a batch scales with its own size, not the table's. Changes are appended, and small
folders are compacted in tiers, so a row is rewritten only a logarithmic number of times. Files
are sorted so that reads can skip the hours or keys that the batch doesn't touch.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Container, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, zeroifnull

from hazecast.functions.clock import HOUR_SECONDS, epoch_day, epoch_hour
from hazecast.operators.lookup import Lookup
from hazecast.session import MICROSECOND_TIMESTAMP_CONF, configured, materialize_with
from hazecast.sources import storage
from hazecast.sources.versions import Version

NO_BATCH = -1
PERIOD_DAYS = 7
BATCH = "_batch"

_MOST_FOLDERS_PER_TIER = 8
# Each range is tested on every row, in a generated method that the JVM compiles only up to 8 KB.
_MOST_RANGES = 12
_MOST_LISTED_KEYS = 100_000

Reducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionLayout:
    """An integer ``partition`` expression, and the timestamp or integer ``column`` to sort by."""

    partition: Column
    column: str
    by_time: bool = False


def layout_by_period(
    column: str = "datetime", days: int = PERIOD_DAYS
) -> PartitionLayout:
    """Partition by time, so that a batch of recent rows touches only a few partitions."""
    return PartitionLayout(floor(epoch_day(column) / days), column, by_time=True)


def layout_by_key(column: str) -> PartitionLayout:
    """Use a single partition sorted by key, for tables that are looked up by sensor or site.

    Each write produces as many sorted files as its size requires, so no upfront sizing is needed.
    """
    return PartitionLayout(lit(0), column)


@dataclass(frozen=True)
class PruningFilter(Collection):
    """The partitions that a set of rows maps to, and a SQL predicate covering its hours or keys."""

    partitions: frozenset[int]
    condition: str = "true"

    def __contains__(self, partition: object) -> bool:
        return partition in self.partitions

    def __iter__(self):
        return iter(self.partitions)

    def __len__(self) -> int:
        return len(self.partitions)


class _Folder(NamedTuple):
    partition: int
    name: str
    tier: int = 0


class StoredTable:
    """A Parquet table with a versioned manifest of the folders that make up each partition.

    Commits are atomic and may carry a ``batch`` ID, which is recorded in the manifest. A write
    whose ID is not greater than the last committed one is skipped, so an interrupted job or
    stream can safely replay its last batch.

    ``layout`` may also be a plain integer partition expression, and must not change
    between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        layout: PartitionLayout | Column | None = None,
    ):
        self.spark = spark
        self.location = location
        self._empty = spark.read.schema(schema).parquet()
        self._layout = layout if isinstance(layout, PartitionLayout) else None
        partition = self._layout.partition if self._layout else layout
        self._partitioning = lit(0) if partition is None else zeroifnull(partition)
        self._seen = Version.latest(spark, location)

    def last_batch(self) -> int:
        return self._version().record.get("batch", NO_BATCH)

    def has_batch(self, batch: int | None) -> bool:
        return batch is not None and batch <= self.last_batch()

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read a snapshot of all or some partitions. Later commits don't affect the result."""
        return self._scan(self._folders(partitions))

    def read_near(self, pruning: PruningFilter) -> DataFrame:
        """Read the rows at the hours or keys from :meth:`locate`, and possibly some in between."""
        return self.read(pruning).where(pruning.condition)

    def locate(self, rows: DataFrame) -> tuple[DataFrame, PruningFilter]:
        """Materialize ``rows`` and return them with a pruning filter that covers them."""
        layout = self._layout
        aggregates = {"partitions": collect_set(self._partitioning)}
        if layout and layout.by_time:
            aggregates["hours"] = collect_set(epoch_hour(layout.column))
        rows, metrics = materialize_with(rows, **aggregates)
        condition = "true"
        if layout and layout.by_time:
            condition = _covering_ranges_sql(
                layout.column, metrics["hours"], _hour_start_sql
            )
        elif layout:
            distinct_keys = rows.select(layout.column).dropna().distinct()
            keys = [key for (key,) in distinct_keys.take(_MOST_LISTED_KEYS)]
            if len(keys) < _MOST_LISTED_KEYS:
                condition = _covering_ranges_sql(layout.column, keys, str)
        return rows, PruningFilter(frozenset(metrics["partitions"]), condition)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows``, then compact any partition tier with too many folders into the next."""
        self.overwrite(rows, (), batch)
        while to_compact := self._crowded(
            lambda folder: folder[::2], _MOST_FOLDERS_PER_TIER
        ):
            self._rewrite(to_compact)

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Container[int] | None = None,
        batch: int | None = None,
    ) -> None:
        """Drop all or some partitions from the table and add ``rows``, in a single commit."""
        if not self.has_batch(batch):
            self._replace(self._folders(partitions), rows, batch, tiers={})

    def upsert(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        batch: int | None = None,
        delete: Column | None = None,
    ) -> None:
        """Replace the stored rows that match ``changes`` on ``keys``, and insert the other changes.

        A change for which ``delete`` is true only deletes its matching row. This rewrites every
        affected partition; use :class:`MergedTable` for large, frequently updated tables.
        """
        if not self.has_batch(batch):
            changes, partitions = self.locate(changes)
            unchanged = self.read(partitions).join(changes, list(keys), "left_anti")
            upserts = changes if delete is None else changes.where(~delete)
            self.overwrite(unchanged.unionByName(upserts), partitions, batch)

    def compact(self) -> None:
        """Compact every partition that spans multiple folders."""
        if to_compact := self._crowded(lambda folder: folder.partition, 1):
            self._rewrite(to_compact)

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by earlier versions and failed writes, for cleanup."""
        referenced = {folder.name for folder in self._folders()}
        return [
            storage.join_path(self.location, name, folder)
            for name in storage.list_names(self.spark, self.location)
            for folder in storage.list_names(
                self.spark, storage.join_path(self.location, name)
            )
            if folder.startswith("part=") and f"{name}/{folder}" not in referenced
        ]

    def _scan(self, folders: Sequence[_Folder]) -> DataFrame:
        if not folders:
            # A provably empty relation lets the optimizer eliminate joins and unions with it.
            return self._empty.where("false")
        paths = [
            storage.escape_glob(storage.join_path(self.location, f.name))
            for f in folders
        ]
        return self.spark.read.schema(self._empty.schema).parquet(*paths)

    def _combined(self, folders: Sequence[_Folder]) -> DataFrame:
        return self._scan(folders)

    def _rewrite(self, folders: Sequence[_Folder]) -> None:
        by_tier = sorted(folders, key=lambda folder: folder.tier)
        tiers = {folder.partition: folder.tier + 1 for folder in by_tier}
        self._replace(folders, self._combined(folders), None, tiers)

    def _replace(
        self,
        removed: Sequence[_Folder],
        rows: DataFrame,
        batch: int | None,
        tiers: dict[int, int],
    ) -> None:
        version = self._version()
        retained = sorted(set(self._folders()) - set(removed))
        name = version.next_folder_name()
        target = storage.join_path(self.location, name)
        partitioned = (
            rows.select(*self._empty.columns, self._partitioning.alias("part"))
            .hint("rebalance", "part")
            .sortWithinPartitions(
                "part", *([self._layout.column] if self._layout else [])
            )
        )
        with configured(rows.sparkSession, MICROSECOND_TIMESTAMP_CONF):
            partitioned.write.partitionBy("part").parquet(target)
        written_parts = [
            int(folder.removeprefix("part="))
            for folder in storage.list_names(self.spark, target)
            if folder.startswith("part=")
        ]
        added = [
            _Folder(part, f"{name}/part={part}", tiers.get(part, 0))
            for part in written_parts
        ]
        last_batch = version.record.get("batch", NO_BATCH) if batch is None else batch
        version.commit_next({"batch": last_batch, "folders": retained + added})

    def _crowded(
        self, group_key: Callable[[_Folder], object], limit: int
    ) -> list[_Folder]:
        """Group folders by ``group_key`` and return those in groups larger than ``limit``."""
        groups = defaultdict(list)
        for folder in self._folders():
            groups[group_key(folder)].append(folder)
        return [
            folder
            for group in groups.values()
            if len(group) > limit
            for folder in group
        ]

    def _folders(self, partitions: Container[int] | None = None) -> list[_Folder]:
        folders = [
            _Folder(*entry) for entry in self._version().record.get("folders", [])
        ]
        return [f for f in folders if partitions is None or f.partition in partitions]

    def _version(self) -> Version:
        self._seen = self._seen.caught_up()
        return self._seen


class MergedTable(StoredTable):
    """A merge-on-read table whose rows are all merged changes, combined by the reducer ``fold``.

    A merge reduces and appends its own rows without reading the table. Reads and compaction reduce
    across a partition's folders, so ``fold`` must be associative and keep rows in their partition.
    A column named :data:`BATCH` is populated with the batch ID and hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        layout: PartitionLayout | None,
        fold: Reducer,
    ):
        super().__init__(spark, location, schema, layout)
        self._fold = fold

    def merge(self, changes: DataFrame, batch: int | None = None) -> None:
        self.append(
            self._fold(changes.withColumn(BATCH, lit(batch).cast("bigint"))), batch
        )

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        folders = self._folders(partitions)
        uncompacted = set(self._crowded(lambda folder: folder.partition, 1))
        compacted_df = self._scan(
            [folder for folder in folders if folder not in uncompacted]
        )
        reduced_df = self._combined(
            [folder for folder in folders if folder in uncompacted]
        )
        return compacted_df.unionByName(reduced_df).drop(BATCH)

    def read_unfolded(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read the rows as stored, without applying the reducer. This avoids a shuffle."""
        return super().read(partitions)

    def read_keys(self, keys: Lookup, pruning: PruningFilter) -> DataFrame:
        """Read the rows that match the distinct ``keys``, filtering before the reducer runs."""
        return self._fold(
            keys.attach(self.read_unfolded(pruning).where(pruning.condition))
        ).drop(BATCH)

    def _combined(self, folders: Sequence[_Folder]) -> DataFrame:
        return self._fold(self._scan(folders))


def make_latest_batch_reducer(*keys: str) -> Reducer:
    """Build a reducer that keeps each key's latest batch of rows. Assumes few rows per key."""

    def keep_latest_batch(rows: DataFrame) -> DataFrame:
        is_latest = col(BATCH) == F.max(BATCH).over(Window.partitionBy(*keys))
        return rows.withColumn("_latest", is_latest).where("_latest").drop("_latest")

    return keep_latest_batch


def _hour_start_sql(hour: int) -> str:
    return f"timestamp_seconds({hour * HOUR_SECONDS})"


def _covering_ranges_sql(
    column: str, cells: Collection[int], bound_sql: Callable[[int], str]
) -> str:
    """Build a predicate for nulls and a few ranges covering ``cells``, skipping the widest gaps."""
    cells = sorted(cells)
    gaps = [(lower, upper) for lower, upper in pairwise(cells) if upper - lower > 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MOST_RANGES - 1]
    )
    bounds = [*cells[:1], *(bound for gap in widest_gaps for bound in gap), *cells[-1:]]
    ranges = [
        f"`{column}` >= {bound_sql(first)} AND `{column}` < {bound_sql(last + 1)}"
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return " OR ".join([f"`{column}` IS NULL", *ranges])
