"""Merge-on-read tables that replicate a change feed without a full rewrite for each batch."""

from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, max_by, struct, when

from ordermill.changes.merge import is_delete, winning_changes
from ordermill.operators.upsert import without_stored_keys
from ordermill.sources.key_spans import covering_spans
from ordermill.sources.storage import Folder, materialize_with_metrics, passing_work
from ordermill.sources.versioned import Version, VersionedTable

MAX_DELTAS = 32

# Rewrite the base snapshot only once the deltas reach this fraction of its size.
COMPACTION_RATIO = 0.1

# Above this many keys, nearly every Parquet page is read, so predicate pushdown saves nothing over a full scan.
_MAX_PUSHDOWN_KEYS = 100_000
_MAX_KEY_RANGES = 64


class Replica:
    """A merge-on-read table keyed by ``order_id``, stored as a base snapshot plus deltas.

    Writes append deltas; reads resolve each order to the record with the highest ``change_id``.
    Deletes are kept as tombstones so that a late-arriving older change cannot restore an order.
    Applying changes is therefore idempotent, and it is safe to restart at any point.

    With ``sorted_by_key``, the base snapshot is sorted by key so that :meth:`transitions` can use
    Parquet statistics to read only the pages near the changed keys.
    """

    def __init__(
        self,
        folder: Folder,
        max_deltas: int = MAX_DELTAS,
        rewrite_share: float = COMPACTION_RATIO,
        sorted_by_key: bool = False,
    ):
        self._table = VersionedTable(folder)
        self._max_deltas = max_deltas
        self._rewrite_share = rewrite_share
        self._sorted_by_key = sorted_by_key

    def start_from(self, snapshot: DataFrame) -> None:
        """Write the initial base snapshot if the table does not exist yet."""
        if not self._table.exists():
            cdc_defaults = {"change_id": lit(None).cast("long"), "op": lit("insert")}
            self._publish_full(snapshot.withColumns(cdc_defaults))

    def version(self) -> int:
        """Return the latest version number, which increases with every write."""
        return self._table.latest().number

    def apply(self, changes: DataFrame) -> None:
        """Append ``changes`` as a delta. They must include ``change_id``, ``op`` and the replica's columns."""
        columns = self._table.latest().schema.names
        self._table.publish(winning_changes(changes.select(*columns)), full=False)

    def compact_if_due(self) -> None:
        """On reaching ``max_deltas``, compact the deltas into one, or into a new base snapshot if they are large.

        The replaced versions are retained until the next compaction so that in-flight reads can finish.
        """
        base, deltas = self._chain(self.version())
        if len(deltas) < self._max_deltas:
            return
        if self._table.size(*deltas) < self._rewrite_share * self._table.size(base):
            self._table.publish(
                winning_changes(self._table.read(*deltas)), full=False, folded=True
            )
        else:
            with passing_work(self._table.folder.spark):
                self._publish_full(self.entries(), folded=True)
        self._table.prune(before=deltas[-1].number, sparing=base.number)

    def records(self) -> DataFrame:
        """Scan the base snapshot and deltas without merging, including superseded rows."""
        base, deltas = self._chain(self.version())
        return self._table.read(base, *deltas)

    def entries(self) -> DataFrame:
        """Return the latest record for each order, including tombstones."""
        base, deltas = self._chain(self.version())
        base_df = self._table.read(base)
        if not deltas:
            return base_df
        applied = base_df.select(
            col("order_id").alias("applied_to"), col("change_id").alias("applied_id")
        )
        is_stale = (col("order_id") == col("applied_to")) & (
            col("change_id") <= col("applied_id")
        )
        new_changes = winning_changes(self._table.read(*deltas)).join(
            applied, is_stale, "left_anti"
        )
        new_changes, (change_count,) = materialize_with_metrics(
            new_changes, "newer-entries", count("*")
        )
        return without_stored_keys(
            base_df, new_changes, "order_id", change_count
        ).unionByName(new_changes)

    def read(self) -> DataFrame:
        """Return the current rows with their ``last_change_id``, which is null for rows that never changed."""
        return (
            self.entries()
            .filter(~is_delete())
            .drop("op")
            .withColumnRenamed("change_id", "last_change_id")
        )

    def transitions(self, since: int) -> DataFrame:
        """Return the ``before`` and ``after`` images of the orders changed after version ``since``.

        ``before`` is null for orders with no record at that version. Only the key ranges
        covering the changed orders are read.
        """
        new_versions = takewhile(
            lambda version: version.number > since, self._table.versions()
        )
        changes = self._table.read(
            *(version for version in new_versions if not version.facts.get("folded"))
        )
        base, deltas = self._chain(since)
        existing = _filter_by_keys(
            self._table.read(base, *deltas), changes.select("order_id")
        )
        combined = existing.withColumn("known", lit(True)).unionByName(
            changes.withColumn("known", lit(False))
        )

        def latest(condition: Column) -> Column:
            # Wrap the id in a struct so that an unchanged row's null id sorts lowest instead of being skipped.
            return max_by(
                struct(*changes.columns), when(condition, struct("change_id"))
            )

        return combined.groupBy("order_id").agg(
            latest(col("known")).alias("before"), latest(lit(True)).alias("after")
        )

    def superseded(self) -> list[str]:
        """List the folders not referenced by the current version or a recent one. Nothing is deleted."""
        base_numbers = {
            version.number
            for version in self._table.versions()
            if version.facts["full"]
        }

        def get_dependencies(version: Version) -> list[Version]:
            base, deltas = self._chain(max(version.number, min(base_numbers)))
            return [base, *deltas]

        return self._table.superseded(get_dependencies)

    def _publish_full(self, entries: DataFrame, **metadata: bool) -> None:
        self._table.publish(
            entries.orderBy("order_id") if self._sorted_by_key else entries,
            full=True,
            **metadata,
        )

    def _chain(self, as_of_version: int) -> tuple[Version, list[Version]]:
        """Return the base snapshot and subsequent deltas (newest first) that make up ``as_of_version``."""
        deltas: list[Version] = []
        for version in self._table.versions():
            if version.number > as_of_version:
                continue
            if version.facts["full"]:
                return version, deltas
            if not (deltas and deltas[-1].facts.get("folded")):
                deltas.append(version)
        raise FileNotFoundError(
            f"{self._table.folder.path} has no full copy up to version {as_of_version}"
        )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on ``order_id``, pushing key range predicates down to the scan unless there are too many keys."""
    key_values = (
        keys.dropna().limit(_MAX_PUSHDOWN_KEYS + 1).toArrow()["order_id"].to_pylist()
    )
    if len(key_values) > _MAX_PUSHDOWN_KEYS:
        return df.join(keys, "order_id", "left_semi")
    predicates = (
        f"order_id BETWEEN {low} AND {high}"
        for low, high in covering_spans(key_values, _MAX_KEY_RANGES)
    )
    return df.filter(" OR ".join(["false", *predicates])).join(
        broadcast(keys), "order_id", "left_semi"
    )
