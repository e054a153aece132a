"""Dead-letter storage and replay."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when

from tillwatch.operators.enrichment import Lookups
from tillwatch.operators.repair import repaired
from tillwatch.operators.screening import (
    BLOCKED,
    DEAD,
    ENRICHED,
    concat_json_objects,
    route_messages,
)
from tillwatch.schemas import (
    BLOCKED_TOPIC,
    ENRICHED_TOPIC,
    MESSAGE_FIELDS,
    POSITION_COLUMNS,
    to_ddl,
)
from tillwatch.sources.topics import Topic
from tillwatch.storage.scratch import materialize
from tillwatch.storage.table import BatchId, Table

_DEAD_LETTER_FIELDS = {**MESSAGE_FIELDS, "reason": "string"}
_OUTCOME_FIELDS = {
    "remaining_reason": "string",
    "outcome": "string",
    "recovered": "string",
    "replay": "int",
}
_PENDING_PARTITION = ("0",)


class Quarantine:
    """A table of unmodified dead letters, each with its `replay` number (0 while pending) and `outcome`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, ["replay"], to_ddl(_DEAD_LETTER_FIELDS | _OUTCOME_FIELDS)
        )
        self._stream = f"replay-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"

    def add(self, dead_letters: DataFrame) -> None:
        """Append messages with their failure `reason`, skipping any whose position is already stored."""
        pending_columns = {
            name: lit(None).cast(dtype) for name, dtype in _OUTCOME_FIELDS.items()
        } | {"replay": lit(0)}
        self.table.append(
            dead_letters.join(
                self.table.read(), list(POSITION_COLUMNS), "left_anti"
            ).withColumns(pending_columns)
        )

    def replay(
        self, lookups: Lookups, enriched_topic: Topic, blocked_topic: Topic
    ) -> None:
        """Repair and route pending dead letters, then publish the recovered ones with a `replayed_from` position.

        Outcomes are committed before publishing, and the batch is marked as published afterwards. If a run is
        interrupted in between, the next run finishes publishing under the same batch ID.
        """
        self._publish_last(enriched_topic, blocked_topic)
        if _PENDING_PARTITION in self.table.partitions():
            pending_df = self.table.read([_PENDING_PARTITION]).select(
                *_DEAD_LETTER_FIELDS
            )
            repaired_df = materialize(
                repaired(pending_df.select(*MESSAGE_FIELDS)), "repaired"
            )
            origin_json = to_json(
                struct(struct(*POSITION_COLUMNS).alias("replayed_from"))
            )
            outcomes_df = route_messages(repaired_df, lookups, only_usable=True).select(
                *POSITION_COLUMNS,
                col("reason").alias("remaining_reason"),
                col("route").alias("outcome"),
                when(
                    col("route") != DEAD,
                    concat_json_objects(col("payload"), origin_json),
                ).alias("recovered"),
                lit(self._last_replay() + 1).alias("replay"),
            )
            self.table.rewrite(
                [_PENDING_PARTITION],
                pending_df.join(outcomes_df, list(POSITION_COLUMNS)),
            )
            self._publish_last(enriched_topic, blocked_topic)

    def _last_replay(self) -> int:
        return max((int(number) for (number,) in self.table.partitions()), default=0)

    def _publish_last(self, enriched_topic: Topic, blocked_topic: Topic) -> None:
        batch = BatchId(self._stream, self._last_replay())
        if batch.number and not self.table.holds(batch):
            replayed_df = self.table.read([(str(batch.number),)]).withColumn(
                "payload", col("recovered")
            )
            for route, topic_name, topic in (
                (ENRICHED, ENRICHED_TOPIC, enriched_topic),
                (BLOCKED, BLOCKED_TOPIC, blocked_topic),
            ):
                topic.publish(
                    replayed_df.filter(col("outcome") == route).withColumn(
                        "topic", lit(topic_name)
                    ),
                    batch,
                )
            self.table.note(batch)
