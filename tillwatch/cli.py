"""The command line: reports, the long-running services, and upkeep of what they store."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.times import ALLOWED_LATENESS_MS, MINUTE_MS
from tillwatch.operators.dashboards import stored_overview
from tillwatch.operators.decoding import filter_topics
from tillwatch.operators.enrichment import Lookups, RiskTables
from tillwatch.plans import AREAS, all_plans, get_plans
from tillwatch.rules import AmountAnomalyRule, GeoHopRule, Rule, VelocityRule
from tillwatch.schemas import ENRICHED_TOPIC
from tillwatch.session import build_session
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.topics import KAFKA_SCHEME, open_topic
from tillwatch.storage.documents import VIEWS, DocumentStore
from tillwatch.storage.lookups import BUCKETS, stored_blocklist, stored_registry
from tillwatch.storage.quarantine import Quarantine
from tillwatch.storage.table import Table
from tillwatch.storage.upkeep import Lifecycle, MessageArchive
from tillwatch.streaming.clock import PartitionClock
from tillwatch.streaming.detection import DetectionService
from tillwatch.streaming.enrichment import EnrichmentService, open_dead_letter_log
from tillwatch.streaming.health import HealthRecorder
from tillwatch.streaming.job import Stage, StreamJob, build_storage_stage
from tillwatch.streaming.system import FraudSystem

_TOPIC_HELP = f"a folder, or {KAFKA_SCHEME}host:port/topic"
_LOOKUP_TABLES = {"blocklist": stored_blocklist, "registry": stored_registry}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, on `spark` if given."""
    args = _build_parser().parse_args(argv)
    if args.action is _list:
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    args.action(spark or build_session(args.master), args)


def _list() -> None:
    """List the ready-made plans."""
    for area in AREAS:
        print(f"{area}:")
        for name, plan in get_plans(area).items():
            print(f"  {name}: {inspect.getdoc(plan).splitlines()[0]}")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one ready-made plan."""
    _write_or_show(all_plans()[args.name](spark, args.data), args.output)


def _enrich(spark: SparkSession, args: argparse.Namespace) -> None:
    """Screen and score the raw topic."""
    outputs = (
        open_topic(spark, args.enriched),
        open_topic(spark, args.blocked),
        open_dead_letter_log(spark, args.dead),
    )
    _run_service(
        spark,
        args,
        EnrichmentService(
            _read_input_stream(spark, args), _make_lookup_loader(spark, args), *outputs
        ).tiers(),
    )


def _detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the fraud rules and the country totals on the enriched topic."""
    enriched = filter_topics(_read_input_stream(spark, args), args.topic)
    outputs = open_topic(spark, args.alerts), open_topic(spark, args.aggregates)
    _run_service(
        spark,
        args,
        DetectionService(
            enriched, *outputs, args.work, _build_rules(args), _clock(args)
        ).tiers(),
    )


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the downstream topics as documents."""
    store = DocumentStore(spark, args.store, keep_all_alerts=not args.replace_alerts)
    _run_service(
        spark,
        args,
        [
            [
                build_storage_stage(
                    "indexing", _read_input_stream(spark, args), store.index_micro_batch
                )
            ]
        ],
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run screening, detection and indexing together; the documents go to WORK/store."""
    system = FraudSystem(
        _read_input_stream(spark, args),
        _make_lookup_loader(spark, args),
        args.work,
        _build_rules(args),
        _clock(args),
    )
    _run_service(spark, args, system.tiers())


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a copy of every message of some topics."""
    archive = MessageArchive(spark, args.archive)
    _run_service(
        spark,
        args,
        [
            [
                build_storage_stage(
                    "archiving", _read_input_stream(spark, args), archive.append
                )
            ]
        ],
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of writes into a stored lookup table."""
    _LOOKUP_TABLES[args.lookup](spark, args.table, args.buckets).upsert(
        spark.read.parquet(args.writes)
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the dead letters not tried before, screen them again, and publish those recovered."""
    quarantine = Quarantine(spark, args.quarantine)
    quarantine.add(open_dead_letter_log(spark, args.dead).read())
    quarantine.replay(
        _make_lookup_loader(spark, args)(),
        open_topic(spark, args.enriched),
        open_topic(spark, args.blocked),
    )


def _maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Age a document store or a message archive, and list the folders that are no longer used."""
    now = (
        datetime.combine(args.today, datetime.min.time(), UTC)
        if args.today
        else datetime.now(UTC)
    )
    tables: list[Table] = []
    if args.store:
        store = DocumentStore(spark, args.store)
        store.maintain(Lifecycle(), now.date())
        tables += store.tables()
    if args.archive:
        archive = MessageArchive(spark, args.archive)
        archive.expire(now)
        tables.append(archive.table)
    for table in tables:
        for folder in table.unused_folders():
            print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the views of a document store."""
    DocumentStore(spark, args.store).register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def _overview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the overview panels from a document store, opening only the days that they cover."""
    documents = DocumentStore(spark, args.store).view(VIEWS["transactions"])
    _write_or_show(
        stored_overview(
            documents, args.now or datetime.now(UTC), timedelta(minutes=args.minutes)
        ),
        args.output,
    )


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _read_input_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return reduce(
        DataFrame.union,
        (open_topic(spark, location).stream() for location in args.input),
    )


def _make_lookup_loader(
    spark: SparkSession, args: argparse.Namespace
) -> Callable[[], Lookups]:
    data = Dataset(spark, args.data)
    blocklist = (
        stored_blocklist(spark, args.blocklist).read
        if args.blocklist
        else data.blocklist
    )
    registry = (
        stored_registry(spark, args.registry).read
        if args.registry
        else data.merchant_registry
    )
    return lambda: Lookups(
        blocklist(), RiskTables(registry(), data.read("country_risk"))
    )


def _build_rules(args: argparse.Namespace) -> list[Rule]:
    return [
        VelocityRule(threshold=args.velocity_threshold),
        GeoHopRule(within_ms=args.hop_minutes * MINUTE_MS),
        AmountAnomalyRule(
            factor=args.anomaly_factor, min_amount=args.anomaly_min_amount
        ),
    ]


def _clock(args: argparse.Namespace) -> PartitionClock:
    return PartitionClock(
        args.partitions,
        None if args.max_lag_ms < 0 else args.max_lag_ms,
        args.lateness_ms,
    )


def _run_service(
    spark: SparkSession, args: argparse.Namespace, tiers: list[list[Stage]]
) -> None:
    job = StreamJob(f"{args.work}/checkpoints", tiers, interval_seconds=args.interval)
    with (
        HealthRecorder(spark, args.metrics).recording(job)
        if args.metrics
        else nullcontext()
    ):
        if args.until != "stopped":
            job.drain(final=args.until == "end")
            return
        stop = threading.Event()
        for request in (signal.SIGINT, signal.SIGTERM):
            signal.signal(request, lambda *_: stop.set())
        job.run(stop)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Card-payment screening and fraud detection."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    command(_list)

    report = command(_report, _output_options)
    report.add_argument(
        "name",
        choices=all_plans(),
        metavar="NAME",
        help="one of the names that `list` prints",
    )
    report.add_argument("--data", required=True, help="the folder of input tables")

    command(_enrich, _service_options, _lookup_options, _screening_outputs)

    detect = command(_detect, _service_options, _rule_options)
    detect.add_argument(
        "--topic", default=ENRICHED_TOPIC, help="the name of the enriched topic"
    )
    detect.add_argument("--alerts", required=True, help=_TOPIC_HELP)
    detect.add_argument("--aggregates", required=True, help=_TOPIC_HELP)

    index = command(_index, _service_options)
    index.add_argument(
        "--store", required=True, help="the folder of the document store"
    )
    index.add_argument(
        "--replace-alerts",
        action="store_true",
        help="keep one alert per type and detection time",
    )

    command(_run, _service_options, _lookup_options, _rule_options)
    command(_archive, _service_options).add_argument(
        "--archive", required=True, help="the folder of the archive"
    )

    load = command(_load)
    load.add_argument("lookup", choices=_LOOKUP_TABLES)
    load.add_argument("--writes", required=True, help="a Parquet file or folder")
    load.add_argument("--table", required=True, help="the folder of the stored table")
    load.add_argument(
        "--buckets",
        type=int,
        default=BUCKETS,
        help="for a new table: one for every million keys",
    )

    recover = command(_recover, _lookup_options, _screening_outputs)
    recover.add_argument(
        "--quarantine",
        required=True,
        help="the folder of the table that records each outcome",
    )

    maintain = command(_maintain)
    maintain.add_argument("--store", help="the folder of a document store")
    maintain.add_argument("--archive", help="the folder of a message archive")
    maintain.add_argument(
        "--today",
        type=date.fromisoformat,
        help="count ages from the start of this UTC day",
    )

    query = command(_query, _output_options)
    query.add_argument("statement")
    query.add_argument(
        "--store", required=True, help="the folder of the document store"
    )

    panels = command(_overview, _output_options)
    panels.add_argument(
        "--store", required=True, help="the folder of the document store"
    )
    panels.add_argument("--minutes", type=int, default=60)
    panels.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the end of the period, with its UTC offset",
    )
    return parser


def _output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new Parquet folder for all rows; without it the first few are shown",
    )


def _service_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, nargs="+", help=_TOPIC_HELP)
    parser.add_argument(
        "--work", required=True, help="the shared folder from which the service resumes"
    )
    parser.add_argument(
        "--interval",
        type=float,
        default=StreamJob.interval_seconds,
        help="seconds between batches",
    )
    parser.add_argument(
        "--metrics",
        help="a folder in which a running service records its own health samples",
    )
    parser.add_argument(
        "--until",
        choices=("stopped", "caught-up", "end"),
        default="stopped",
        help="`end` also closes all open windows, after which the service cannot go on",
    )


def _screening_outputs(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--enriched", required=True, help=_TOPIC_HELP)
    parser.add_argument("--blocked", required=True, help=_TOPIC_HELP)
    parser.add_argument(
        "--dead", required=True, help="the folder of messages that cannot be screened"
    )


def _lookup_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of lookup tables")
    parser.add_argument(
        "--blocklist", help="a table made by `load`, to use in place of the one in DATA"
    )
    parser.add_argument(
        "--registry", help="a table made by `load`, to use in place of the one in DATA"
    )


def _rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--velocity-threshold", type=int, default=VelocityRule.threshold
    )
    parser.add_argument(
        "--hop-minutes", type=int, default=GeoHopRule.within_ms // MINUTE_MS
    )
    parser.add_argument(
        "--anomaly-factor", type=float, default=AmountAnomalyRule.factor
    )
    parser.add_argument(
        "--anomaly-min-amount", type=float, default=AmountAnomalyRule.min_amount
    )
    parser.add_argument("--lateness-ms", type=int, default=ALLOWED_LATENESS_MS)
    parser.add_argument(
        "--partitions",
        type=int,
        nargs="+",
        help="those to wait for; by default the ones heard",
    )
    parser.add_argument(
        "--max-lag-ms",
        type=int,
        default=PartitionClock.max_lag_ms,
        help="how far behind the fastest a partition is still waited for; -1 for no limit",
    )
