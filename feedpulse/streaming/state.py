"""What a stream remembers between micro-batches, in a fixed number of folders.

``foreachBatch`` may run the newest batch again after a failure, with the same
id and the same input; all batches before it are settled by then. A table of
state therefore keeps one folder per recent batch, which that batch replaces
when it runs again, and every :data:`MERGE_EVERY` batches the settled ones are
merged into one folder::

    <root>/<name>/recent-00 ... recent-31     batch id modulo 2 * MERGE_EVERY
    <root>/<name>/merged-0, merged-1          written in turn

A merge reads the other merged folder and the batches since, none of which the
merging batch writes, so running it again gives the same result. Folders are
reused in turn: a stream that has run for a year lists no more of them than
one that has run for an hour, and nothing has to be removed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MERGE_EVERY = 16


class BatchTable:
    """A table to which every micro-batch adds one slice of rows.

    Each batch must call :meth:`merge_if_due` before reading and :meth:`write`
    once, even without rows.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark = spark
        self._folder = os.path.join(root, name)

    def _recent(self, batch_id: int) -> str:
        return os.path.join(self._folder, f"recent-{batch_id % (2 * MERGE_EVERY):02d}")

    def _merged(self, cycle: int) -> str:
        return os.path.join(self._folder, f"merged-{cycle % 2}")

    def _paths_before(self, batch_id: int, cycle: int) -> list[str]:
        merged = [self._merged(cycle)] if cycle else []
        return merged + [self._recent(b) for b in range(cycle * MERGE_EVERY, batch_id)]

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` the slice of this batch."""
        rows.write.mode("overwrite").parquet(self._recent(batch_id))

    def slice(self, batch_id: int) -> DataFrame:
        """What this batch wrote."""
        return self._spark.read.parquet(self._recent(batch_id))

    def before(self, batch_id: int) -> DataFrame | None:
        """Rows of all earlier batches, or None for the first batch."""
        paths = self._paths_before(batch_id, batch_id // MERGE_EVERY)
        return self._spark.read.parquet(*paths) if paths else None

    def upto(self, batch_id: int) -> DataFrame:
        """Rows of this batch and all earlier ones."""
        return self._spark.read.parquet(*self._paths_before(batch_id + 1, batch_id // MERGE_EVERY))

    def merge_if_due(self, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """At the start of every :data:`MERGE_EVERY`-th batch, write ``merge`` of all earlier rows.

        ``merge`` adds up or drops rows; what it returns stands for them from now on.
        """
        cycle, position = divmod(batch_id, MERGE_EVERY)
        if cycle and not position:
            settled = self._spark.read.parquet(*self._paths_before(batch_id, cycle - 1))
            merge(settled).write.mode("overwrite").parquet(self._merged(cycle))
