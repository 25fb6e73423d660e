"""Jobs that consume from and publish to topics."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.location import Location
from wakeline.operators import messages
from wakeline.operators.images import extract_typed_fields
from wakeline.operators.ordered import get_latest_by_key
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.journal import Journal
from wakeline.sinks.keyed import KeyedTable, PartitionLayout
from wakeline.sinks.topics import Broker
from wakeline.streaming.job import StreamJob
from wakeline.workspace import materialize

_START_BATCH = -1


def _select_malformed(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("reason").isNotNull()).select(
        *messages.PARTITION_KEY, "msg_offset", "reason", "msg_value"
    )


class StringConsumerJob(StreamJob):
    """Consumes a topic as text, starting from a consumer group's committed offsets.

    ``saved_offsets`` sets the starting offsets for the first run. After that, the checkpoint determines what is new,
    so files may arrive out of offset order. ``offsets`` stores the group's updated offsets for the next consumer.
    """

    def __init__(
        self,
        topic: str,
        group_id: str,
        saved_offsets: DataFrame,
        output: Location,
        progress: Location | None = None,
    ):
        super().__init__(output, progress)
        self.received = BatchFolder(output / "received")
        self.offsets = KeyedTable(
            output / "offsets", self._furthest, PartitionLayout(messages.PARTITION_KEY)
        )
        self._topic, self._group = topic, group_id
        self.offsets.merge(
            saved_offsets.filter(
                (F.col("group_id") == group_id) & (F.col("topic") == topic)
            ),
            _START_BATCH,
        )

    @staticmethod
    def _furthest(offsets: DataFrame) -> DataFrame:
        return offsets.groupBy("group_id", *messages.PARTITION_KEY).agg(
            F.max("next_offset").alias("next_offset")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("topic") == self._topic).drop("msg_key")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        pending = messages.filter_from_offsets(
            batch, self.offsets.read(as_of=_START_BATCH)
        )
        text = messages.content()
        decoded_cols = {
            "content": text,
            "bad_encoding": F.col("msg_value").isNotNull() & text.isNull(),
        }
        self.received.write(
            pending.withColumns(decoded_cols).drop("msg_value"), batch_id
        )
        end_offsets = messages.get_end_offsets(self.received.read([batch_id]))
        self.offsets.merge(
            end_offsets.withColumn("group_id", F.lit(self._group)), batch_id
        )


class _ChangeTopicJob(StreamJob):
    """Decodes a topic of change envelopes using ``value_schema``, a mapping of field names to Spark types."""

    def __init__(
        self,
        topic: str,
        value_schema: Mapping[str, str],
        output: Location,
        progress: Location | None,
    ):
        super().__init__(output, progress)
        self.quarantine = BatchFolder(output / "quarantine")
        self._topic = topic
        self._value_schema = dict(value_schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("topic") == self._topic).select(
            *messages.PARTITION_KEY, "msg_offset", "msg_value"
        )

    def _decode(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine the batch's malformed values and return the valid changes, with fields in the ``row`` struct."""
        reason = F.col("reason")
        decoded = messages.decode_changes(batch).select(
            *(
                *messages.PARTITION_KEY,
                "msg_offset",
                "op",
                "db",
                "tbl",
                "pos",
                "reason",
            ),
            F.when(reason.isNotNull(), F.col("msg_value")).alias("msg_value"),
            F.struct(*extract_typed_fields(self._value_schema)).alias("row"),
        )
        decoded = materialize(decoded)
        self.quarantine.write(_select_malformed(decoded), batch_id)
        return decoded.filter(reason.isNull())


class JsonTableJob(_ChangeTopicJob):
    """Appends a change topic to a typed table, starting with messages that arrive after the job first starts."""

    def __init__(
        self,
        topic: str,
        value_schema: Mapping[str, str],
        output: Location,
        progress: Location | None = None,
    ):
        super().__init__(topic, value_schema, output, progress)
        self.table = BatchFolder(output / "table")
        self._start_offsets = BatchFolder(self.progress / "start_offsets")

    def start_after(self, existing_records: DataFrame) -> Self:
        """On the first run, start each partition after its last offset in ``existing_records``."""
        self._start_offsets.write(
            messages.get_end_offsets(
                existing_records.filter(F.col("topic") == self._topic)
            ),
            0,
        )
        return self

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._start_offsets.batch_ids():
            batch = messages.filter_from_offsets(batch, self._start_offsets.read())
        changes = self._decode(batch, batch_id)
        self.table.write(
            changes.select("partition_no", "msg_offset", "op", "db", "pos", "row.*"),
            batch_id,
        )

    def register(self, view_name: str) -> DataFrame:
        """Register the table's current contents as a temporary view named ``view_name``."""
        self.table.read().createOrReplaceTempView(view_name)
        return self.output.spark.table(view_name)


class TopicReplicaJob(_ChangeTopicJob):
    """Maintains a replica of ``table`` from a change topic.

    Changes are ordered by source log position rather than by offset, so a message resent by the
    producer cannot overwrite a newer one. Deletes are retained as tombstones for the same reason.
    """

    def __init__(
        self,
        topic: str,
        table: str,
        key: str,
        value_schema: Mapping[str, str],
        output: Location,
        progress: Location | None = None,
    ):
        super().__init__(topic, value_schema, output, progress)
        self.replica = KeyedTable(
            output / "replica", self._newest, PartitionLayout(["db", key])
        )
        self._table, self._key = table, key

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_by_key(
            df, ["db", self._key], F.struct("last_pos", "partition_no", "msg_offset")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = self._decode(batch, batch_id).filter(F.col("tbl") == self._table)
        metadata_cols = (
            F.col("pos").alias("last_pos"),
            (F.col("op") == "d").alias("is_deleted"),
        )
        rows = changes.select(
            "db", *metadata_cols, "partition_no", "msg_offset", "row.*"
        )
        self.replica.merge(rows.dropna(subset=[self._key, "last_pos"]), batch_id)


class RefreshRunJob(StreamJob):
    """Sessionizes change notifications into bursts. A late notification may still merge two bursts."""

    def __init__(
        self, output: Location, progress: Location | None = None, gap_seconds: int = 60
    ):
        super().__init__(output, progress)
        if gap_seconds < 1:
            raise ValueError(f"the gap must be at least 1 second, got {gap_seconds}")
        self._slots = KeyedTable(
            output / "slots", messages.fold_slots, PartitionLayout(["slot"])
        )
        self._gap_seconds = gap_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        return messages.to_notification_slots(stream, self._gap_seconds)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._slots.merge(batch, batch_id)

    def bursts(self) -> DataFrame:
        return messages.bursts(self._slots.read(), self._gap_seconds)


class StringProducerJob(StreamJob):
    """Publishes every non-null ``payload`` to a topic unchanged, without a message key."""

    def __init__(
        self,
        topic: str,
        output: Location,
        progress: Location | None = None,
        broker: Broker | None = None,
    ):
        super().__init__(output, progress)
        self.broker = broker or BatchFolder(output / "messages")
        self._topic = topic

    def prepare(self, stream: DataFrame) -> DataFrame:
        payload = F.col("payload")
        return stream.filter(payload.isNotNull()).select(
            "seq", *messages.build_record_columns(F.lit(self._topic), payload)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.broker.write(batch, batch_id)


class KeyedProducerJob(StreamJob):
    """Publishes keyed messages so that readers of ``published`` see each event exactly once.

    ``serializer`` converts the stream to rows of ``seq``, ``key``, ``value`` and ``topic``; a null topic falls back to
    ``default_topic``. Events are deduplicated by ``seq`` and key. If ``broker`` is provided, each batch of new
    events is also forwarded to it.
    """

    def __init__(
        self,
        serializer: Callable[[DataFrame], DataFrame],
        output: Location,
        progress: Location | None = None,
        default_topic: str = messages.DEFAULT_TOPIC,
        broker: Broker | None = None,
    ):
        super().__init__(output, progress)
        self.published = Journal(output / "messages", identity=("seq", "event_id"))
        self._serialise = serializer
        self._default_topic = default_topic
        self._broker = broker

    def process(self, batch: DataFrame, batch_id: int) -> None:
        topic = F.coalesce("topic", F.lit(self._default_topic))
        event_id = F.concat_ws(":", "seq", "key").alias("event_id")
        record_cols = messages.build_record_columns(topic, F.col("value"), F.col("key"))
        new_events = self.published.add(
            self._serialise(batch).select("seq", event_id, *record_cols), batch_id
        )
        if self._broker is not None:
            self._broker.write(new_events, batch_id)
