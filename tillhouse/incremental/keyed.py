"""Merge-on-read upserts on plain Parquet, using a base table and a change log.

A batch's changes span many months, so rewriting the affected partitions would rewrite most of
the table. Appending to the change log writes only the changed rows. After a configured number of
upserts, the log is compacted into the base table.

The base table is bucketed by key hash, so both key lookups and the anti join that drops superseded
rows shuffle only the other side. One task writes or joins a whole bucket, so the bucket count
scales with the row count, and a batch far too large for the buckets is joined without bucketing.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import is_in_dates, collect_distinct_dates, union_all
from tillhouse.operators.latest import latest_per_key
from tillhouse.sources.warehouse import TableLayout, Transaction, Snapshot

KEY_HASH, MONTH = "_key_hash", "_month"
# Spark config keys and defaults for these tables. A base table gets at least ``MIN_BUCKETS_CONF``
# buckets, and more if its row count requires it. A new bucket count takes effect at the next compaction.
MIN_BUCKETS_CONF = "spark.tillhouse.live.buckets", "4"
ROWS_PER_BUCKET_CONF = "spark.tillhouse.live.rowsPerBucket", "500000"
UPSERTS_PER_COMPACTION_CONF = "spark.tillhouse.live.upsertsPerFold", "30"


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table with one row per key, using null-safe equality. Always read it through this class.

    If ``dated_by`` is set, the base table is partitioned by the month of that date column and sorted by the date.
    """

    name: str
    key: tuple[str, ...]
    dated_by: str | None = None

    @property
    def base(self) -> str:
        """The name of the base table, which holds the rows as of the last compaction."""
        return f"{self.name}_base"

    @property
    def log(self) -> str:
        """The name of the change log table, which holds the changes since the last compaction."""
        return f"{self.name}_changes"

    def exists(self, snapshot: Snapshot) -> bool:
        """Check whether the table exists in the snapshot."""
        return self.base in snapshot

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read all current rows."""
        return self._current(*self._parts(snapshot))

    def read_days(self, snapshot: Snapshot, dates_df: DataFrame) -> DataFrame:
        """Read the current rows whose date is in ``dates_df``, pruning the other month partitions."""
        dates = collect_distinct_dates(dates_df, self.dated_by)
        predicate = is_in_dates(self.dated_by, dates) & is_in_dates(
            MONTH, {day and day.replace(day=1) for day in dates}
        )
        base, *log = self._parts(snapshot)
        return self._current(base.where(predicate), *log).where(
            is_in_dates(self.dated_by, dates)
        )

    def versions(self, snapshot: Snapshot) -> DataFrame:
        """Read all stored rows with their ``MONTH``, including superseded ones. This avoids the merge-on-read cost."""
        base, *log = self._parts(snapshot)
        return union_all(
            [
                base,
                *(changes.where("_present").select(*base.columns) for changes in log),
            ]
        ).drop(KEY_HASH)

    def find(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows whose key is in ``keys_df``.

        A key-only scan finds the matching month partitions, unless ``keys_df`` already has ``MONTH`` from ``versions``.
        Full rows are read only from those partitions.
        """
        base, *log = self._parts_to_join(snapshot, keys_df.count())
        if self.dated_by:
            base = base.where(self._within_range_of(keys_df))
            keys_with_month = (
                keys_df
                if MONTH in keys_df.columns
                else self._join_keys(base, keys_df, "left_semi")
            )
            base = base.where(
                is_in_dates(MONTH, collect_distinct_dates(keys_with_month, MONTH))
            )
        return self._current(
            *(self._join_keys(df, keys_df, "left_semi") for df in (base, *log))
        )

    def estimate_keys(self, rows: DataFrame) -> int:
        """Estimate the number of distinct keys in ``rows``. Only key columns are read, and no rows are shuffled."""
        return rows.agg(F.approx_count_distinct(F.xxhash64(*self.key))).first()[0]

    def stored_rows(self, snapshot: Snapshot) -> int:
        """Estimate the row count of the base table plus the log. The base is counted only if no size was recorded."""
        recorded_count = snapshot.marks.get(self._size_mark)
        base_count = (
            snapshot.read(self.base).count()
            if recorded_count is None
            else recorded_count
        )
        return base_count + (
            snapshot.read(self.log).count() if self.log in snapshot else 0
        )

    def replace(
        self, txn: Transaction, rows: DataFrame, expected_rows: int | None = None
    ) -> None:
        """Overwrite the table with ``rows``. Pass ``expected_rows`` to avoid recomputing them for a count."""
        partition_by, sort_by = (
            ((MONTH,), (self.dated_by,)) if self.dated_by else ((), ())
        )
        row_count = rows.count() if expected_rows is None else expected_rows
        bucket_count = _compute_bucket_count(txn.spark, row_count)
        txn.replace(
            self.base,
            self._placed(rows),
            TableLayout(partition_by, sort_by, KEY_HASH, bucket_count),
        )
        txn.marks[self._size_mark] = row_count
        txn.drop(self.log)

    def upsert(
        self, txn: Transaction, rows: DataFrame, stale: DataFrame | None = None
    ) -> None:
        """Insert or replace ``rows``, and delete any keys in ``stale`` that are missing from ``rows``."""
        changes = rows.withColumn("_present", F.lit(True))
        if stale is not None:
            changes = union_all(
                [changes, stale.select(*self.key, F.lit(False).alias("_present"))]
            )
        # The sequence number is monotonic, so later changes take precedence even if earlier ones have been rewritten.
        counter_key = f"upserts into {self.name}"
        sequence_number = txn.marks[counter_key] = txn.marks.get(counter_key, 0) + 1
        txn.append(
            self.log,
            self._placed(changes)
            .withColumn("_sequence", F.lit(sequence_number))
            .hint("rebalance"),
        )
        is_compaction_due = (
            sequence_number % int(txn.spark.conf.get(*UPSERTS_PER_COMPACTION_CONF)) == 0
        )
        if is_compaction_due or self._has_too_few_buckets(txn, self.stored_rows(txn)):
            self.fold(txn)

    def fold(self, txn: Transaction) -> None:
        """Compact the table by rewriting the base with all logged changes applied."""
        self.replace(
            txn, self._current(*self._parts_to_join(txn, self.stored_rows(txn)))
        )

    @property
    def _size_mark(self) -> str:
        return f"rows in {self.base}"

    def _has_too_few_buckets(self, snapshot: Snapshot, rows: int) -> bool:
        """Check whether a bucketed join of this many rows calls for more than twice the base table's buckets."""
        return (
            _compute_bucket_count(snapshot.spark, rows)
            > 2 * snapshot.note(self.base).layout.buckets
        )

    def _parts_to_join(self, snapshot: Snapshot, key_count: int) -> list[DataFrame]:
        """Read the base table and any change log for a join with ``key_count`` keys, bypassing bucketing if needed."""
        base, *log = self._parts(snapshot)
        if self._has_too_few_buckets(snapshot, key_count):
            # Spark doesn't treat a recomputed hash as the bucket column, so both sides are shuffled across all tasks.
            base = base.withColumn(KEY_HASH, F.xxhash64(*self.key))
        return [base, *log]

    def _parts(self, snapshot: Snapshot) -> list[DataFrame]:
        base = snapshot.read(self.base)
        return [base, snapshot.read(self.log)] if self.log in snapshot else [base]

    def _within_range_of(self, keys_df: DataFrame) -> Column:
        """Build a min/max key filter that enables file skipping when ids increase over time, as order numbers do."""
        leading_key = F.col(self.key[0])
        min_key, max_key, has_null = keys_df.agg(
            F.min(leading_key), F.max(leading_key), F.bool_or(leading_key.isNull())
        ).first()
        in_range = leading_key.between(F.lit(min_key), F.lit(max_key))
        return in_range | leading_key.isNull() if has_null else in_range

    def _current(self, base: DataFrame, log: DataFrame | None = None) -> DataFrame:
        if log is None:
            return base.drop(KEY_HASH, MONTH)
        latest_changes = (
            latest_per_key(log, self.key, ["_sequence", "_present"])
            .where("_present")
            .select(*base.columns)
        )
        return (
            self._join_keys(base, log, "left_anti")
            .union(latest_changes)
            .drop(KEY_HASH, MONTH)
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        partition_columns = {MONTH: month_start(self.dated_by)} if self.dated_by else {}
        return rows.withColumns({KEY_HASH: F.xxhash64(*self.key), **partition_columns})

    def _join_keys(self, rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        join_keys = keys_df.select(
            F.xxhash64(*self.key).alias("_other_hash"),
            F.struct(*self.key).alias("_other_key"),
        )
        # Use BETWEEN because an equality would add a second join key and prevent the bucketed join.
        same_key = f"struct({', '.join(self.key)}) BETWEEN _other_key AND _other_key"
        return rows.join(
            join_keys, F.expr(f"{KEY_HASH} = _other_hash AND {same_key}"), how
        )


def _compute_bucket_count(spark: SparkSession, rows: int) -> int:
    required_buckets = math.ceil(rows / int(spark.conf.get(*ROWS_PER_BUCKET_CONF)))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return max(
        int(spark.conf.get(*MIN_BUCKETS_CONF)), min(required_buckets, max_buckets)
    )
