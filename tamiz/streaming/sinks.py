"""Idempotent Parquet sinks for ``foreachBatch``.

Each batch writes a directory named after its ID, then a commit marker. Readers only see committed batches. A batch
replayed after a restart overwrites its own directory, so no rows are lost or duplicated.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tamiz.functions.sql import with_columns, ident, quote_identifiers, aliased_columns
from tamiz.operators.joins import broadcast_if_small, skew_aware_join
from tamiz.operators.reshape import union_all
from tamiz.operators.selection import dedupe_by_key, select_columns
from tamiz.runtime import checkpoint, create_small_df
from tamiz.sources.paths import list_directory, get_overwrite_writer, touch
from tamiz.sources.tables import Columns, to_ddl

# Batch ID reserved for the initial snapshot, written before the stream starts.
_BEFORE_FIRST_BATCH = -1


class AppendTable:
    """An append-only table with one directory per batch. No setup is needed: it reads as empty until written to."""

    def __init__(self, spark: SparkSession, folder: str, columns: Columns) -> None:
        self.spark = spark
        self.folder = folder
        self.columns = columns

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        committed_ids = sorted(
            int(name) for name in list_directory(self.spark, f"{self.folder}/_finished")
        )
        return [
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        ]

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            self._path(batch_id)
            for batch_id in (self.batches() if batch_ids is None else batch_ids)
        ]
        schema = to_ddl(self.columns)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write and commit a batch, then return it as read back from storage."""
        path = self._path(batch_id)
        get_overwrite_writer(select_columns(df, list(self.columns)), path).parquet(path)
        touch(self.spark, f"{self.folder}/_finished/{batch_id}")
        return self.read([batch_id])

    def append_new(self, df: DataFrame, batch_id: int, key: str) -> DataFrame:
        """Append the distinct rows whose ``key`` is not in an earlier batch. Existing keys are scanned, not shuffled."""
        df = checkpoint(df.distinct())
        previous_ids = self.batches(before=batch_id)
        if previous_ids:
            existing_df = (
                self.read(previous_ids)
                .select(ident(key))
                .join(broadcast_if_small(df.select(ident(key))), key, "semi")
            )
            df = df.join(existing_df, key, "left_anti")
        return self.append(df, batch_id)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"


class UpsertTable:
    """A merge-on-read table with one row per key across batches: the first by ``order_by``, or the last if ``last``.

    To avoid rewriting a large table for every small batch, each batch is deduplicated and stored as a change set.
    Reads merge pending changes with the latest snapshot, and a new snapshot is written every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Columns,
        key: Sequence[str],
        order_by: Sequence[str],
        last: bool = False,
        compact_every: int = 10,
    ) -> None:
        self._changes = AppendTable(spark, f"{folder}/changes", columns)
        self._versions = AppendTable(spark, f"{folder}/versions", columns)
        self._key = key
        self._order_by = order_by
        self._last = last
        self._compact_every = compact_every

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, unless a snapshot already exists."""
        if not self._versions.batches():
            self._versions.append(df, _BEFORE_FIRST_BATCH)

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, compacting the table once enough batches are pending."""
        self._changes.append(
            self._winners(select_columns(df, list(self._changes.columns))), batch_id
        )
        if len(self._pending()) >= self._compact_every:
            self.compact()

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with pending changes. Only snapshot rows with changed keys are shuffled."""
        snapshot_df = self._versions.read(self._versions.batches()[-1:])
        pending_ids = self._pending()
        if not pending_ids:
            return snapshot_df
        changes_df = self._changes.read(pending_ids)
        changed_keys_df = broadcast_if_small(
            select_columns(changes_df, list(self._key))
        )
        matched_df, unmatched_df = (
            skew_aware_join(snapshot_df, changed_keys_df, self._key, how, True)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(
            self._winners(matched_df.unionByName(changes_df))
        )

    def compact(self) -> DataFrame:
        """Compact any pending changes into a new single-directory snapshot and return the latest snapshot."""
        pending_ids = self._pending()
        return (
            self._versions.append(self.read(), pending_ids[-1])
            if pending_ids
            else self.read()
        )

    def _pending(self) -> list[int]:
        last_compacted_id = max(self._versions.batches(), default=_BEFORE_FIRST_BATCH)
        return [
            batch_id
            for batch_id in self._changes.batches()
            if batch_id > last_compacted_id
        ]

    def _winners(self, df: DataFrame) -> DataFrame:
        return dedupe_by_key(df, self._key, self._order_by, self._last)


class RunningTotalsTable:
    """An aggregate table of running ``counts`` per key and derived ``ratios``. Each batch writes a new snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Columns,
        counts: Sequence[str],
        ratios: Mapping[str, str] | None = None,
    ) -> None:
        self._keys = list(keys)
        self._counts = counts
        self._ratios = ratios or {}
        columns = {
            **keys,
            **dict.fromkeys(counts, "bigint"),
            **dict.fromkeys(self._ratios, "double"),
        }
        self._versions = AppendTable(spark, folder, columns)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a batch's counts to the totals from the last snapshot before ``batch_id``."""
        previous_df = self._versions.read(self._versions.batches(before=batch_id)[-1:])
        combined_df = union_all(
            select_columns(part, [*self._keys, *self._counts])
            for part in (previous_df, df)
        )
        sums = aliased_columns(
            {name: f"coalesce(sum({ident(name)}), 0)" for name in self._counts}
        )
        self._versions.append(
            with_columns(
                combined_df.groupBy(*quote_identifiers(self._keys)).agg(*sums),
                self._ratios,
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the latest totals."""
        return self._versions.read(self._versions.batches()[-1:])
