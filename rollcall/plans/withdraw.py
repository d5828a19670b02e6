"""Taking a faulty snapshot back out of a warehouse.

Readers open what the ledger names. Taking back the marks of a snapshot and of everything made from
it is therefore enough to make it vanish; what the other snapshots then lack is built anew. A
withdrawal that is stopped half-way is completed by running it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.plans.ledger import live_marks
from rollcall.plans.refresh import RegisterWarehouse, publish_latest_current, publish_pending_changes
from rollcall.schema import further_columns


def stage_history(history: DataFrame, warehouse: RegisterWarehouse) -> DataFrame:
    """Store a history of snapshots as the staged history of a new warehouse; returns it."""
    history.write.option("compression", "zstd").partitionBy("snapshot_date").parquet(warehouse.staged)
    for d, n in history.groupBy("snapshot_date").count().orderBy("snapshot_date").collect():
        warehouse.ledger.append("staged", d, None, 1, n, f"{warehouse.staged}/snapshot_date={d}", further_columns(history))
    return warehouse.staged_history()


def withdraw_snapshot(warehouse: RegisterWarehouse, withdrawn_date) -> None:
    """Leave the warehouse as if ``withdrawn_date`` had never been staged."""
    day = withdrawn_date if isinstance(withdrawn_date, dt.date) else dt.date.fromisoformat(withdrawn_date)
    involved = (F.col("for_date") == F.lit(day)) | (F.col("prev_date") == F.lit(day))
    marks = live_marks(warehouse.ledger.read()).filter(involved)
    for mark in marks.select("kind", "for_date", "prev_date").distinct().collect():
        warehouse.ledger.revoke(*mark)
    history = warehouse.staged_history()
    if history is not None:
        publish_pending_changes(history, warehouse)
        publish_latest_current(history, warehouse)
