"""A merge-on-read table that supports streaming upserts without a rewrite in every batch.

On a high-volume feed, each batch touches every partition of a keyed table. Changes are therefore
appended to a change log and only periodically compacted into the base table. Readers merge in the
changes that have not been compacted yet.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sandtable.sources.batch_log import BatchLog
from sandtable.sources.store import Store, Version

# Number of batches between compactions: one hour with a 30-second trigger.
COMPACTION_INTERVAL = 120


@dataclass(frozen=True)
class MergeOnReadTable:
    """Output table of the stream with the same ``name``. ``apply`` merges changes into its rows."""

    name: str
    key: Sequence[str]
    schema: str
    change_schema: str
    apply: Callable[[DataFrame, DataFrame], DataFrame]

    def upsert(self, version: Version, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes (one row per key) to the change log, and compact if due."""
        self._log(version.store).append(changes, batch_id, self.key)
        if batch_id % COMPACTION_INTERVAL == 0:
            version.replace(self.name, self._after(version, batch_id))
            version.marks[f"{self.name}_folded"] = batch_id

    def read(self, store: Store) -> DataFrame:
        """Return the table with all published batches applied."""
        version = store.latest()
        return self._after(version, version.marks.get(self.name, -1))

    def _after(self, version: Version, last_batch_id: int) -> DataFrame:
        base = version.read(self.name, self.schema)
        pending_batch_ids = range(
            version.marks.get(f"{self.name}_folded", -1) + 1, last_batch_id + 1
        )
        return (
            self.apply(base, self._log(version.store).read(pending_batch_ids))
            if pending_batch_ids
            else base
        )

    def _log(self, store: Store) -> BatchLog:
        return BatchLog(
            store, f"{self.name}_changes", f"{self.change_schema}, batch bigint"
        )
