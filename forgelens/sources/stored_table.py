"""Upserts on plain Parquet for jobs that maintain a table incrementally."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.operators.joins import join_skewed
from forgelens.operators.pruning import hash_bucket, key_ranges
from forgelens.sources import filesystem

# A table with this many live loads is compacted before the next write.
MAX_LIVE_LOADS = 64

_CHANGES, _FULL = "changes", "full"


class StoredTable:
    """A Parquet table in which each load replaces all existing rows with matching keys.

    The keys are the unit of replacement: the primary key for an upsert, or the snapshot key for a job
    that publishes one snapshot at a time. A load writes only its own rows to a new ``_load=`` folder
    and is committed by creating a marker under ``_finished``. Write cost is therefore proportional to
    the change, partial loads are never visible, and existing files are never deleted. Concurrent
    writers are not supported.

    If ``schema`` (a DDL column list) is given, the table reads as empty before its first load. A ``bucketed``
    table is optimised for :meth:`lookup`: partitioned by a hash of its first key and sorted by its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        bucketed: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = None if schema is None else StructType.fromDDL(schema)
        self._bucketed = bucketed
        self._partition_by = ["_bucket"] if bucketed else list(partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows or, if ``before`` is given, the rows as they were before that load number."""
        return self._rows_of(self._live_loads(before))

    def lookup(
        self,
        keys_df: DataFrame,
        on: Sequence[str] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the rows of :meth:`read` that match ``keys_df`` on all key columns, or on the key prefix ``on``.

        Partition pruning and predicate pushdown skip buckets and row groups that cannot contain the keys.
        """
        on = list(on or self.keys)
        loads = self._live_loads(before)
        if not loads:
            return self._empty()
        buckets, key_filter = key_ranges(keys_df, on)
        if self._bucketed:
            key_filter &= F.col("_bucket").isin(buckets)
        return join_skewed(
            self._rows_of(loads, key_filter),
            keys_df.select(on).distinct(),
            on,
            "left_semi",
        )

    def replace(
        self,
        rows: DataFrame,
        clear: DataFrame | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same keys, and return the written rows.

        Existing rows for the keys in ``clear`` are deleted even if ``rows`` has no replacement. ``check``
        validates the written rows before the commit; if it raises, the table is left unchanged.
        """
        self.compact(min_loads=MAX_LIVE_LOADS)
        return self._rows_of(
            [self._write(rows, clear, self._last_number() + 1, _CHANGES, check)]
        )

    def replace_once(
        self, rows: DataFrame, batch_id: int, clear: DataFrame | None = None
    ) -> None:
        """Idempotent :meth:`replace` for streams: use ``batch_id`` as the load number and skip a replayed batch."""
        last_load_number = self._last_number()
        if batch_id < last_load_number:
            raise ValueError(
                f"{self.path} is ahead of batch {batch_id}; it belongs to another checkpoint"
            )
        if batch_id > last_load_number:
            self.compact(min_loads=MAX_LIVE_LOADS)
            self._write(rows, clear, batch_id, _CHANGES)

    def compact(self, min_loads: int = 2) -> None:
        """Rewrite the current rows as one full load. Earlier load folders are then unused and may be deleted."""
        loads = self._live_loads()
        if len(loads) >= min_loads:
            self._write(
                self._rows_of(loads), None, _parse_load_number(loads[-1]), _FULL
            )

    def retire_superseded(self) -> None:
        """Archive superseded loads so that plain Parquet readers see only current rows.

        If a load contains superseded rows, its current rows are rewritten to a new load. The old load, and any unused
        or uncommitted one, is then moved to ``_retired``, which such readers skip. Other loads are left untouched.
        """
        loads, stale_loads = self._live_loads(), []
        if len(loads) > 1:
            rows = self._with_currency(loads)
            stale_loads = [
                load
                for (load,) in rows.filter("NOT _is_current")
                .select("_load")
                .distinct()
                .collect()
            ]
            if stale_loads:
                rows_to_rewrite = rows.filter(
                    F.col("_is_current") & F.col("_load").isin(stale_loads)
                )
                self._write(rows_to_rewrite, None, _parse_load_number(loads[-1]) + 1)
        # Move the oldest loads first, so an interruption cannot make superseded rows current again.
        for load in sorted(
            self._stored_loads() - (set(self._live_loads()) - set(stale_loads))
        ):
            filesystem.move(
                self.spark, f"{self.path}/_load={load}", f"{self.path}/_retired/{load}"
            )

    def _write(
        self,
        rows: DataFrame,
        clear: DataFrame | None,
        load_number: int,
        kind: str = _CHANGES,
        check: Callable | None = None,
    ) -> str:
        self._schema = self._schema or rows.drop("_load", "_is_current").schema
        rows = rows.select(self._schema.names)
        if self._bucketed:
            rows = rows.withColumn("_bucket", hash_bucket(self.keys[0]))
        if self._partition_by:
            rows = rows.hint("rebalance", *self._partition_by).sortWithinPartitions(
                *self._partition_by, *self.keys
            )
        load = f"{load_number:010d}-{kind}-{uuid4().hex}"
        rows.write.partitionBy(self._partition_by).parquet(f"{self.path}/_load={load}")
        if clear is not None and load_number > 0:
            clear.select(self.keys).write.parquet(f"{self.path}/_cleared/_load={load}")
        if check is not None:
            check(self._rows_of([load]))
        filesystem.create_marker(self.spark, f"{self.path}/_finished/{load}")
        return load

    def _rows_of(self, loads: list[str], key_filter: Column | None = None) -> DataFrame:
        if not loads:
            return self._empty()
        rows = self._with_currency(loads, key_filter).filter("_is_current")
        return rows.drop("_load", "_bucket", "_is_current")

    def _with_currency(
        self, loads: list[str], key_filter: Column | None = None
    ) -> DataFrame:
        """Read the given loads, tagging each row with its ``_load`` and an ``_is_current`` flag."""
        rows = self._scan(self.path, loads, self._schema, key_filter)
        if len(loads) == 1:
            return rows.withColumn("_is_current", F.lit(True))
        # Only keys in later loads can supersede rows, so skip aggregating the potentially large first load.
        changed_keys = rows.filter(F.col("_load") != loads[0]).select(
            *self.keys, "_load"
        )
        if tombstone_loads := sorted(
            self._stored_loads("/_cleared").intersection(loads[1:])
        ):
            tombstones = self._scan(
                f"{self.path}/_cleared",
                tombstone_loads,
                changed_keys.drop("_load").schema,
                None,
            )
            changed_keys = changed_keys.unionByName(
                tombstones.select(changed_keys.columns)
            )
        latest_loads = changed_keys.groupBy(self.keys).agg(
            F.max(_load_number()).alias("_newest")
        )
        is_current = F.coalesce("_newest", _load_number()) == _load_number()
        return (
            join_skewed(rows, latest_loads, self.keys, "left")
            .withColumn("_is_current", is_current)
            .drop("_newest")
        )

    def _scan(
        self,
        folder: str,
        loads: list[str],
        schema: StructType | None,
        key_filter: Column | None,
    ) -> DataFrame:
        reader = self.spark.read.option("basePath", folder)
        load_paths = [f"{folder}/_load={load}" for load in loads]
        if schema is None:
            rows = reader.parquet(*load_paths)
        else:
            read_schema = (
                StructType(list(schema))
                .add("_load", "string")
                .add("_bucket", "integer")
            )
            rows = (
                reader.schema(read_schema)
                .parquet(*load_paths)
                .select(read_schema.names)
            )
        return rows if key_filter is None else rows.filter(key_filter)

    def _empty(self) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        # limit(0) tells the optimiser that the relation is empty, so it can eliminate joins against it.
        return self.spark.createDataFrame([], self._schema).limit(0)

    def _live_loads(self, before: int | None = None) -> list[str]:
        """Return the committed loads, starting from the last full load. Load names sort in creation order."""
        committed_loads = filesystem.list_child_names(
            self.spark, f"{self.path}/_finished"
        )
        loads = [
            load
            for load in committed_loads
            if before is None or _parse_load_number(load) < before
        ]
        last_full_load = max((load for load in loads if _FULL in load), default="")
        return sorted(
            load
            for load in self._stored_loads().intersection(loads)
            if load >= last_full_load
        )

    def _stored_loads(self, subpath: str = "") -> set[str]:
        names = filesystem.list_child_names(self.spark, self.path + subpath)
        return {
            name.removeprefix("_load=") for name in names if name.startswith("_load=")
        }

    def _last_number(self) -> int:
        return max(
            map(
                _parse_load_number,
                filesystem.list_child_names(self.spark, f"{self.path}/_finished"),
            ),
            default=-1,
        )


def _parse_load_number(load: str) -> int:
    return int(load.partition("-")[0])


def _load_number() -> Column:
    return F.substring_index("_load", "-", 1).cast("long")
