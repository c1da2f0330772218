import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    SimpleDataSourceStreamReader,
)

from millrace.__main__ import main
from millrace.sinks.index import Index
from millrace.sources import topics
from tests.support import START, assert_rows, country, numbered, publish


@pytest.fixture
def broker(spark, monkeypatch):
    """Replace Spark's Kafka source with a single-record fake that has the same schema."""

    def make_record(options):
        assert (options["kafka.bootstrap.servers"], options["startingOffsets"]) == (
            "broker.example:9092",
            "earliest",
        )
        return (
            b"key",
            b'{"name": "Peru", "capital": "Lima", "population": 1}',
            options["subscribe"],
            3,
            2**33,
            START,
            0,
        )

    class FakeBatchReader(DataSourceReader):
        def __init__(self, options):
            self.record = make_record(options)

        def read(self, partition):
            yield self.record

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.record = make_record(options)

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return self.readBetweenOffsets(start, {"read": 1}), {"read": 1}

        def readBetweenOffsets(self, start, end):
            return iter([self.record][start["read"] : end["read"]])

    class Broker(DataSource):
        def schema(self):
            return """key binary, value binary, topic string, partition int,
                offset long, timestamp timestamp, timestampType int"""

        def reader(self, schema):
            return FakeBatchReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

    spark.dataSource.register(Broker)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", Broker.name())
    return "broker.example:9092"


def test_kafka_records_map_to_message_schema(spark, broker):
    messages_df = topics.KafkaTopic("news", broker).read(spark)
    assert_rows(messages_df.drop("payload"), [(2**33, 3, "news", START, "key")])


def test_ingests_kafka_topic_into_index(spark, broker, store):
    source_args = ["--brokers", broker, "--broker-option", "subscribe", "other"]
    main(
        ["news", "Countries", *source_args, "--output", store.root, "--until-caught-up"]
    )
    assert_rows(
        Index(spark, store.index_path("countries"))
        .read()
        .select("doc_id", "source_topic"),
        [("peru", "other")],
    )


def test_delivers_recorded_topic_to_endpoint_using_mapping_file(store, tmp_path):
    (tmp_path / "Boats_mapping.json").write_text(
        '{"properties": {"hull": {"type": "keyword", "id_field": true}}}'
    )
    publish(tmp_path / "topic", numbered([{"hull": "H-1"}, country("Peru")]))
    options = [
        "--mapping-dir",
        str(tmp_path),
        "--endpoint",
        str(tmp_path / "sent here"),
        "--output",
        store.root,
    ]
    main([str(tmp_path / "topic"), "Boats", *options, "--until-caught-up"])

    (request_file,) = (tmp_path / "sent here").glob("*.ndjson")
    action, document = map(json.loads, request_file.read_text().splitlines())
    assert (action["index"]["_index"], action["index"]["_id"], document["hull"]) == (
        "boats",
        "h-1",
        "H-1",
    )


BOATS_MAPPING = """{"properties": {"hull": {"type": "keyword"}, "colors": {"type": "keyword"},
    "lengths": {"type": "double"}, "year": {"type": "integer"}, "owner": {"type": "text"}}}"""
BOATS_SETTINGS = """
id_field = "hull"
allowed_fields = ["hull", "colors", "lengths", "year", "note"]
required_fields = ["year"]
list_fields = ["colors", "lengths"]
batch_size = 2
"""


@pytest.fixture
def boats(store, tmp_path):
    """Create a boats topic with its own mapping and settings files, and return its CLI arguments."""
    (tmp_path / "boats_mapping.json").write_text(BOATS_MAPPING)
    (tmp_path / "boats_settings.toml").write_text(BOATS_SETTINGS)
    payloads = [
        {"hull": "A", "year": 1, "colors": ["red", "blue"], "lengths": 2.5, "note": {}},
        {"hull": "B", "year": 2, "owner": "someone"},
        {"hull": "C"},
    ]
    publish(tmp_path / "topic", numbered(payloads))
    options = [
        "--mapping-dir",
        str(tmp_path),
        "--output",
        store.root,
        "--until-caught-up",
    ]
    return [str(tmp_path / "topic"), "boats", *options]


def test_settings_file_configures_allowed_required_and_list_fields(
    spark, store, boats, caplog
):
    main(boats)
    index_df = Index(spark, store.index_path("boats")).read()
    assert_rows(
        index_df.select("doc_id", "colors", "lengths"), [("a", ["red", "blue"], [2.5])]
    )
    rejected_df = store.quarantine.read().select("reason", "detail")
    assert_rows(rejected_df, [("unknown_fields", "owner"), ("required_field", "year")])
    assert "received=3, processed=1, invalid_json=0, invalid_schema=2" in caplog.text


def test_cli_options_override_settings_file_for_timed_delivery(
    spark, boats, tmp_path, caplog
):
    main(
        [
            *boats,
            "--endpoint",
            str(tmp_path / "sent"),
            "--timed",
            "--flush-timeout-ms",
            "50",
            "--required-fields",
        ]
    )
    assert (
        "processed=2, invalid_json=0, invalid_schema=1, bulk_success=2" in caplog.text
    )


@pytest.mark.parametrize(
    "line",
    [
        "batchsize = 3",
        "batch_size = 0",
        'list_fields = "colors"',
        'list_fields = ["keel"]',
        "allowed_fields = []",
        "[",
    ],
)
def test_invalid_settings_exit_without_creating_output(spark, boats, tmp_path, line):
    (tmp_path / "boats_settings.toml").write_text(f'id_field = "hull"\n{line}')
    with pytest.raises(SystemExit):
        main(boats)
    assert not (tmp_path / "store").exists()


def test_missing_recorded_topic_raises(store, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main(
            [
                str(tmp_path / "mistyped.parquet"),
                "countries",
                "--output",
                store.root,
                "--until-caught-up",
            ]
        )


def test_unknown_mapping_exits_without_creating_output(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["topic", "planets", "--output", str(tmp_path)])
    assert "planets" in capsys.readouterr().err and not any(tmp_path.iterdir())
