"""Command-line interface to sync, tail, rebuild, publish typed tables, or run any plan by name."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.location import Location
from wakeline.operators.batching import MAX_BATCH_BYTES
from wakeline.plans import get_all_plans
from wakeline.plans.sync import open_sync, rebuild_replicas
from wakeline.plans.tail import ZONE_OFFSET, open_tail
from wakeline.session import build_session
from wakeline.sinks.replicas import ReplicaSet
from wakeline.sinks.topics import KafkaBroker
from wakeline.sinks.typed_tables import TypedTables
from wakeline.sources.control import read_control_table
from wakeline.streaming.job import StreamJob
from wakeline.streaming.target_sync import TargetSyncJob

# ``add_argument`` kwargs for a plan parameter, keyed by its type annotation.
_OPTION_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": BooleanOptionalAction},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[date]": {"nargs": "+", "type": date.fromisoformat},
    "Mapping[str, str]": {"type": json.loads, "metavar": "JSON"},
}


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, trigger_interval: str | None
) -> None:
    if trigger_interval is None:
        job.run(stream)
    else:
        job.start(stream, trigger_interval).awaitTermination()


def _sync(spark: SparkSession, options: Namespace) -> None:
    paths = (options.control, options.input, options.output, options.progress)
    settings = {
        "control_format": options.control_format,
        "control_options": options.control_options,
    }
    if options.deliver is not None:
        settings |= {"job_type": TargetSyncJob, "max_bytes": options.deliver}
    if options.notify is not None:
        settings["broker"] = KafkaBroker(options.notify)
    _run_streaming_job(
        *open_sync(spark, *paths, retain_unlisted=not options.listed_only, **settings),
        options.follow,
    )


def _tail(spark: SparkSession, options: Namespace) -> None:
    source_args = (options.input, options.db, options.tables, options.zone_offset)
    job, stream = open_tail(
        spark,
        *source_args,
        options.output,
        options.progress,
        options.start,
        options.console,
    )
    _run_streaming_job(job, stream, options.follow)


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    control_df = read_control_table(
        spark, options.control, options.control_format, **options.control_options
    )
    outcomes_df = rebuild_replicas(spark, control_df, options.archive, options.output)
    outcomes_df.groupBy("fate").count().orderBy("fate").show()


def _publish(spark: SparkSession, options: Namespace) -> None:
    published = TypedTables(Location(spark, options.output))
    published.publish(*ReplicaSet(Location(spark, options.input) / "replicas").read())
    print(
        f"{published.catalog().count()} tables published, {published.failures().count()} values did not convert"
    )


def _get_plan_parameters(plan: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(plan).parameters.values())[2:]


def _run_plan(spark: SparkSession, options: Namespace) -> None:
    plan_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_plan_parameters(options.plan)
    }
    result_df = options.plan(spark, options.data_dir, **plan_kwargs)
    if options.result is None:
        result_df.show(truncate=60)
    else:
        result_df.write.parquet(options.result)


def _add_control_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--control", help="path of the control table, which lists the databases"
    )
    parser.add_argument(
        "--control-format",
        default="parquet",
        help="its Spark format, such as csv or jdbc",
    )
    parser.add_argument(
        "--control-options",
        type=json.loads,
        default={},
        metavar="JSON",
        help="options of that format",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="Parquet file or growing folder; for a sync also kafka://SERVERS/TOPIC",
    )
    parser.add_argument(
        "--output", required=True, help="folder for everything that the job writes"
    )
    parser.add_argument(
        "--progress",
        required=True,
        help="folder for the position from which a restart resumes",
    )
    parser.add_argument(
        "--follow",
        nargs="?",
        const="1 second",
        metavar="INTERVAL",
        help="keep running after catching up",
    )


def _add_plan_subcommands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in get_all_plans().items():
        description = inspect.getdoc(plan)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(action=_run_plan, plan=plan)
        command.add_argument("data_dir", help="folder that holds the input tables")
        command.add_argument(
            "--result",
            help="write the result to this new folder instead of showing its first rows",
        )
        for parameter in _get_plan_parameters(plan):
            option_kwargs = _OPTION_KWARGS_BY_TYPE[
                parameter.annotation.removesuffix(" | None")
            ]
            flag = f"--{parameter.name.replace('_', '-')}"
            command.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wakeline", description="Change data capture on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    sync = subparsers.add_parser(
        "sync", help="keep a replica of every table in the listed databases"
    )
    sync.set_defaults(action=_sync)
    sync.add_argument(
        "--deliver",
        nargs="?",
        type=int,
        const=MAX_BATCH_BYTES,
        metavar="BYTES",
        help="also write ordered statements and load requests of this size for a target",
    )
    sync.add_argument(
        "--notify",
        metavar="SERVERS",
        help="also send the notices to this Kafka cluster",
    )
    sync.add_argument(
        "--listed-only",
        action="store_true",
        help="store no other database's rows; none can join later",
    )
    _add_control_options(sync)
    _add_stream_options(sync)

    tail = subparsers.add_parser(
        "tail", help="follow some tables from the latest position"
    )
    tail.set_defaults(action=_tail)
    tail.add_argument("--db", required=True)
    tail.add_argument("--tables", required=True, nargs="+")
    tail.add_argument(
        "--zone-offset",
        type=int,
        default=ZONE_OFFSET,
        help="whole hours that label the times",
    )
    tail.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="skip only what was received before this time",
    )
    tail.add_argument(
        "--console",
        action="store_true",
        help="also print each change to standard error",
    )
    _add_stream_options(tail)

    rebuild = subparsers.add_parser(
        "rebuild", help="rebuild all replicas from archived log files"
    )
    rebuild.set_defaults(action=_rebuild)
    _add_control_options(rebuild)
    rebuild.add_argument("--archive", required=True, help="folder of JSON-lines files")
    rebuild.add_argument(
        "--output", required=True, help="folder for the replicas and the quarantine"
    )

    publish = subparsers.add_parser(
        "publish", help="write every replica as a Parquet table with typed columns"
    )
    publish.set_defaults(action=_publish)
    publish.add_argument(
        "--input", required=True, help="output folder of a sync or a rebuild"
    )
    publish.add_argument(
        "--output", required=True, help="folder to which a new release is added"
    )

    _add_plan_subcommands(
        subparsers.add_parser("run", help="run one plan over a data folder")
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    options.action(build_session(), options)
