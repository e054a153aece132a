"""Streaming service that screens and scores messages from the raw topic."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.operators.enrichment import Lookups, with_block_entry
from tillwatch.operators.screening import BLOCKED, DEAD, ENRICHED, route_messages
from tillwatch.schemas import BLOCKED_TOPIC, ENRICHED_TOPIC, MESSAGE_FIELDS, to_ddl
from tillwatch.session import cached, run_concurrently
from tillwatch.sources.topics import FolderLog, Topic
from tillwatch.storage.table import BatchId
from tillwatch.streaming.job import Stage
from tillwatch.streaming.progress import ProgressStore
from tillwatch.streaming.timing import CheckTimer

log = logging.getLogger(__name__)


def open_dead_letter_log(spark: SparkSession, path: str) -> FolderLog:
    """Open the dead-letter log, which stores messages that cannot be screened, unmodified and with a `reason`."""
    return FolderLog(spark, path, to_ddl({**MESSAGE_FIELDS, "reason": "string"}))


@dataclass(frozen=True)
class EnrichmentService:
    """Routes each raw message to `enriched`, `blocked` or `dead`, preserving its key.

    `lookups` is called for every micro-batch, so a newly blocked card is declined without a restart.
    """

    raw: DataFrame
    lookups: Callable[[], Lookups]
    enriched: Topic
    blocked: Topic
    dead: FolderLog
    timer: CheckTimer | None = None

    @cached_property
    def _saved(self) -> ProgressStore:
        return ProgressStore(self.raw.sparkSession, f"{self.dead.path}/_progress")

    @property
    def counts(self) -> Counter[str]:
        """Message counts per route across all runs, persisted alongside the dead letters."""
        return Counter(self._saved.latest.counts)

    def tiers(self) -> list[list[Stage]]:
        return [[Stage("screening", self.raw, self._screen, records=self._records)]]

    def _records(self) -> tuple[int, int]:
        return self.counts.total(), self.counts[ENRICHED] + self.counts[BLOCKED]

    def _screen(self, messages: DataFrame, batch: BatchId) -> None:
        def publish(route: str, output: Topic, topic: str | None) -> None:
            df = routed.filter(col("route") == route).drop("route")
            output.publish(df.withColumn("topic", lit(topic)) if topic else df, batch)

        if self._saved.latest.includes(batch):
            return
        check_blocklist = (
            partial(self.timer.check, batch) if self.timer else with_block_entry
        )
        with cached(
            route_messages(messages, self.lookups(), check_blocklist)
        ) as routed:
            route_counts = dict(routed.groupBy("route").count().collect())
            run_concurrently(
                messages.sparkSession,
                partial(publish, ENRICHED, self.enriched, ENRICHED_TOPIC),
                partial(publish, BLOCKED, self.blocked, BLOCKED_TOPIC),
                partial(publish, DEAD, self.dead, None),
            )
        self._saved.save(self._saved.latest.following(batch).counting(route_counts))
        _, processed = self._records()
        log.info(
            "processed %d, blocked %d, dead %d",
            processed,
            self.counts[BLOCKED],
            self.counts[DEAD],
        )
