"""Decoded micro-batches that wait to be merged, and the merge that takes them all at once.

A stream run writes each micro-batch once and rewrites its target table once,
at the end, so its writes grow with the new rows and not with the number of
files times the size of the table.  What a stopped run left waiting is merged
by the next one.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.operators.dedupe import keep_last
from hearthlens.operators.versioned import VersionedTable, Warehouse
from hearthlens.plans.ingest import ORDER


class Inbox:
    """Micro-batches of one kind in a warehouse, numbered as they come in."""

    def __init__(self, warehouse: Warehouse, name: str, checkpoint: str):
        self._spark = warehouse.spark
        self._batches = warehouse.table(f"_inbox_{name}")
        self._merged = warehouse.table(f"_inbox_{name}_merged")
        self._stream = zlib.crc32(checkpoint.encode())

    def add(self, batch_id: int, rows: DataFrame) -> None:
        """Write a micro-batch; one that the stream replays after a stop is not written again."""
        tag = f"{self._stream}.{batch_id}"
        if not self._batches.has_tag(tag):
            self._batches.write(rows, tag)

    def waiting(self) -> tuple[DataFrame | None, int]:
        """All rows that no merge has taken, and the number of the last micro-batch among them."""
        merged = self._merged.read()
        last = merged.first()[0] if merged is not None else 0
        found = [v for v in self._batches.versions() if v.committed and v.number > last]
        return (self._spark.read.parquet(*[v.path for v in found]), found[-1].number) if found else (None, last)

    def taken(self, last: int) -> None:
        """Record that everything up to micro-batch ``last`` is merged."""
        self._merged.write(self._spark.range(last, last + 1))


def merge_landed(table: VersionedTable, marks: VersionedTable, batch: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``batch`` where, per key, the row with the greatest landing order wins, whenever it arrives.

    The order begins with the landing time, which the table's rows keep as
    ``loaded_at``.  What decides between equal times (payload ids, file names)
    is kept in ``marks``, the table's last merge with its order.  For rows that
    another job wrote only the time is known, and the batch wins ties.
    """
    names = batch.schema[ORDER].dataType.names
    target, known = table.read(), marks.read()
    columns = [c for c in (target if target is not None else batch).columns if c != ORDER]
    rows = batch.withColumn("_turn", F.lit(1))
    if target is not None:
        if known is None:
            known = batch.select(*keys, ORDER).limit(0)
        old = target.join(known.select(*keys, ORDER), list(keys), "left")
        same = F.col(ORDER)[names[0]] == F.col("loaded_at")
        order = F.struct(F.col("loaded_at").alias(names[0]), *[F.when(same, F.col(ORDER)[n]).alias(n) for n in names[1:]])
        old = old.withColumn(ORDER, order).withColumn("_turn", F.lit(0))
        rows = old.select(*columns, ORDER, "_turn").unionByName(rows.select(*columns, ORDER, "_turn"))
    merged = marks.write(keep_last(rows, keys, [ORDER, "_turn"]).select(*columns, ORDER))
    table.write(merged.select(*columns))
