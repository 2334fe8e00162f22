"""Users to follow up: non-members who keep opening the order page and have not ordered since.

An order closes the user's visits up to its own time, whichever of them arrives first.  So a
user's state is the time of the newest order and the distinct later visits; it lies in the
state store one entry a visit, and memory doesn't grow with a busy user.  The list in the sink
changes with each batch: users enter it with their third open visit and leave it once an
order closes too many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from clickflow.operators.monitors import is_order, is_order_page, parsed_messages, without_members
from clickflow.sinks.batches import REMOVED, BatchStore, TableSpec
from clickflow.streaming.lifecycle import query_id

FOLLOW_UPS = "unpaid_order_users"
FOLLOW_UPS_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("open_visits", T.LongType()),
    T.StructField("first_visit", T.LongType()),
    T.StructField("last_visit", T.LongType()),
])
# The state store that can hold a map for each user; a session that runs the monitor needs it.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}


class OpenVisits(StatefulProcessor):
    """Keeps one user's visits that no order has closed, and returns their number and span when the list may change."""

    def __init__(self, min_visits: int):
        self.min_visits = min_visits

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last_order = handle.getValueState("last_order", "event_time bigint")
        self.visits = handle.getMapState("visits", "event_time bigint", "seen boolean")
        self.span = handle.getValueState("span", "n bigint, first bigint, last bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        known = self.last_order.get()
        last_order = before = known[0] if known else None
        visits = set()
        for row in rows:
            if not row.is_order:
                visits.add(row.event_time)
            elif last_order is None or row.event_time > last_order:
                last_order = row.event_time
        n, first, last = old = tuple(self.span.get() or (0, None, None))
        if last_order != before:
            self.last_order.update((last_order,))
            if n and first <= last_order:
                left = []
                for (visit,) in list(self.visits.keys()):
                    if visit <= last_order:
                        self.visits.removeKey((visit,))
                    else:
                        left.append(visit)
                n, first, last = len(left), min(left, default=None), max(left, default=None)
        for visit in visits:
            if (last_order is None or visit > last_order) and not self.visits.containsKey((visit,)):
                self.visits.updateValue((visit,), (True,))
                n, first, last = n + 1, min(visit, visit if first is None else first), max(visit, visit if last is None else last)
        if (n, first, last) != old:
            self.span.update((n, first, last))
        if (n, first, last) != old and max(n, old[0]) >= self.min_visits:
            yield Row(uid=key[0], open_visits=n, first_visit=first, last_visit=last)

    def close(self) -> None:
        pass


def follow_up_store(spark: SparkSession, root: str) -> BatchStore:
    """The monitor's sink: the users to follow up, one row each."""
    return BatchStore(spark, root, {FOLLOW_UPS: TableSpec(FOLLOW_UPS_SCHEMA, ("uid",))})


def start_follow_up_monitor(
    messages: DataFrame,
    members: Callable[[], DataFrame],
    store: BatchStore,
    checkpoint: str,
    *,
    min_visits: int = 3,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Keep the list of non-members with `min_visits` order-page visits after their last order.

    Messages equal in uid, event key and event time are one event.  `members` is called once
    per micro-batch.  The session of `messages` must be configured with `STATE_STORE`.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        listed = without_members(batch, members()).withColumn(REMOVED, F.col("open_visits") < min_visits)
        store.commit(batch_id, {FOLLOW_UPS: listed}, query_id(batch))

    parsed = parsed_messages(messages)
    events = parsed.select("uid", "event_time", is_order(parsed).alias("is_order"), is_order_page(parsed, need_time=True).alias("is_visit"))
    changes = events.where("is_order OR is_visit").groupBy("uid").transformWithState(OpenVisits(min_visits), FOLLOW_UPS_SCHEMA, "Update", "None")
    writer = (
        changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(commit).trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
