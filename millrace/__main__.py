"""Stream a topic into an index or to a bulk endpoint: ``python -m millrace TOPIC MAPPING --output FOLDER``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from millrace import storage
from millrace.mapping import MappingError
from millrace.settings import Settings, load_job_config
from millrace.sinks.actions import Action
from millrace.sinks.endpoints import Endpoint, FolderEndpoint, HttpEndpoint
from millrace.sinks.index import Index
from millrace.sinks.store import Store
from millrace.sources.topics import KafkaTopic, RecordedTopic
from millrace.streaming.buffers import FlushTrigger
from millrace.streaming.counters import LiveCounters
from millrace.streaming.delivery import Delivery
from millrace.streaming.ingest import start_ingest


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of at least 1"
        )
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Stream a topic of JSON messages into an index."
    )
    parser.add_argument(
        "topic",
        help="a topic name with --brokers, otherwise the path of a recorded topic",
    )
    parser.add_argument(
        "mapping", help="the mapping's name, whose lower case names the index"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="shared folder for the tables and the checkpoint",
    )
    parser.add_argument("--brokers", help="Kafka bootstrap servers")
    parser.add_argument(
        "--broker-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="an option of Spark's Kafka source, such as kafka.group.id; may be repeated",
    )
    parser.add_argument(
        "--mapping-dir",
        help="folder of <mapping>_mapping.json and <mapping>_settings.toml files",
    )
    sink_group = parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--index",
        help="folder of the index, such as a compacted one (default: inside --output)",
    )
    sink_group.add_argument(
        "--endpoint",
        help="send to this http(s) bulk endpoint or folder instead of a Parquet index",
    )
    parser.add_argument(
        "--timed",
        action="store_true",
        help="hold batches for the endpoint until full or timed out",
    )
    actions = [action.value for action in Action]
    parser.add_argument(
        "--action",
        choices=actions,
        default=Action.VERSIONED_INDEX.value,
        help="the bulk action",
    )
    parser.add_argument(
        "--connections",
        type=_count,
        help="requests in flight at once (default: one per core)",
    )
    parser.add_argument(
        "--interval", help="time between micro-batches (default: the flush timeout)"
    )
    parser.add_argument(
        "--until-caught-up",
        action="store_true",
        help="end once everything that has arrived is done",
    )
    settings_group = parser.add_argument_group(
        "settings", "Each overrides the key of that name in the settings file."
    )
    for setting in fields(Settings):
        kwargs = (
            {"nargs": "*"}
            if setting.name.endswith("_fields")
            else {} if setting.default is None else {"type": int}
        )
        settings_group.add_argument(f"--{setting.name.replace('_', '-')}", **kwargs)
    return parser


def _resolve_endpoint(
    spark: SparkSession, address: str, settings: Settings
) -> Endpoint:
    if address.startswith(("http://", "https://")):
        return HttpEndpoint(
            address,
            {},
            settings.connect_timeout_ms / 1000,
            settings.read_timeout_ms / 1000,
        )
    return FolderEndpoint(storage.to_uri(spark, address))


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.timed and args.endpoint is None:
        parser.error("--timed needs --endpoint")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    overrides = {
        field.name: value
        for field in fields(Settings)
        if (value := getattr(args, field.name)) is not None
    }
    try:
        spec, settings = load_job_config(
            spark, args.mapping, args.mapping_dir, **overrides
        )
    except MappingError as error:
        parser.error(str(error))

    if args.brokers:
        topic = KafkaTopic(args.topic, args.brokers, dict(args.broker_option))
    else:
        topic = RecordedTopic(args.topic)
    store = Store.at(spark, args.output)
    update_counters = LiveCounters(store, spec).update
    interval = (
        None
        if args.until_caught_up
        else args.interval or f"{settings.flush_timeout_ms} milliseconds"
    )
    if args.endpoint is None:
        index = Index(spark, args.index or store.index_path(spec.name), spec)
        start_ingest(
            topic, index, store, interval, settings.batch_size, update_counters
        ).awaitTermination()
        return

    endpoint = _resolve_endpoint(spark, args.endpoint, settings)
    trigger = FlushTrigger(settings.batch_size, settings.flush_timeout_ms)
    delivery = Delivery(
        topic,
        spec,
        endpoint,
        store,
        trigger,
        settings.retry,
        args.connections,
        update_counters,
    )
    if not args.timed:
        delivery.start(interval, Action(args.action)).awaitTermination()
    elif args.until_caught_up:
        delivery.start_timed(Action(args.action)).stop_when_flushed()
    else:
        delivery.start_timed(Action(args.action)).query.awaitTermination()


if __name__ == "__main__":
    main()
