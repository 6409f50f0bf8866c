"""Test data sources, mocking Spark for connectors that need a server. All hostnames are fake."""

from unittest.mock import MagicMock

import pytest

from footfall.sources import addresses, files
from footfall.sources.schemas import (
    RAW_LOGS_SCHEMA,
    TOPIC_RECORDS_SCHEMA,
    WEB_LOGS_SCHEMA,
)
from footfall.sources.stores import (
    CassandraTable,
    ElasticsearchIndex,
    JdbcTable,
    ParquetTable,
)
from footfall.sources.topics import (
    ArchivedTopic,
    KafkaTopic,
    FileMessageSink,
    to_topic_records,
    resolve_start_offsets,
)
from tests.helpers import assert_same_rows, make_df, make_topic_rows


def test_tsv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [
        ("#u", None, ' a "b"\t\\ '),
        ('"u', "-", "C:\\dir\\"),
        (None, "1", "пример,'x'"),
    ]
    files.write_tsv(make_df(spark, rows, RAW_LOGS_SCHEMA), f"{tmp_path}/logs")
    assert_same_rows(files.read_raw_logs(spark, f"{tmp_path}/logs"), rows)


def test_json_lines_round_trip_preserves_nulls_at_every_level(spark, tmp_path):
    rows = [(None, None), ("u", []), ("v", [None, (None, None), (0, "")])]
    make_df(spark, rows, WEB_LOGS_SCHEMA).write.json(f"{tmp_path}/logs")
    assert_same_rows(files.read_web_logs(spark, f"{tmp_path}/logs"), rows)


@pytest.mark.parametrize(
    ("start", "expected"),
    [
        ("earliest", None),
        (7, {0: 7}),
        ("7", {0: 7}),
        ('{"2": 3000000000}', {2: 3_000_000_000}),
    ],
)
def test_resolves_supported_start_offset_formats(start, expected):
    assert resolve_start_offsets(start) == expected


@pytest.mark.parametrize("start", ["latest", "[1]", '{"a": 1}'])
def test_rejects_invalid_start_offsets(start):
    with pytest.raises(ValueError, match="earliest"):
        resolve_start_offsets(start)


def test_kafka_options():
    topic = KafkaTopic("broker.test:9092", "shop", {"kafka.security.protocol": "SSL"})
    connection_options = {
        "kafka.bootstrap.servers": "broker.test:9092",
        "kafka.security.protocol": "SSL",
    }
    assert topic.stream_options() == {**connection_options, "subscribe": "shop"}
    assert topic.sink_options() == {**connection_options, "topic": "shop"}
    assert topic.batch_options("earliest")["startingOffsets"] == "earliest"
    assert topic.batch_options({1: 9, 0: 7}) == {
        **connection_options,
        "assign": '{"shop": [0, 1]}',
        "startingOffsets": '{"shop": {"1": 9, "0": 7}}',
    }


def test_kafka_rows_are_converted_to_archived_record_schema(spark):
    rows = make_topic_rows(["{}"], offsets=[5], partition=2)
    kafka_schema = (
        "offset bigint, partition int, timestamp timestamp, value binary, key binary"
    )
    actual_df = to_topic_records(
        make_df(spark, [(*row, None) for row in rows], kafka_schema)
    )
    archived_df = make_df(spark, rows, TOPIC_RECORDS_SCHEMA)
    assert actual_df.dtypes == archived_df.dtypes
    assert_same_rows(actual_df, archived_df)


def test_kafka_connector_is_used_for_batch_reads_streams_and_writes(spark):
    topic = KafkaTopic("broker.test:9092", "shop")
    session = MagicMock()
    messages_df = MagicMock()
    kafka_df = make_df(
        spark, [], "offset bigint, partition int, timestamp timestamp, value binary"
    )
    mock_batch_options = session.read.format.return_value.option.return_value.options
    mock_stream_options = session.readStream.format.return_value.options
    mock_batch_options.return_value.load.return_value = (
        mock_stream_options.return_value.load.return_value
    ) = kafka_df

    for records_df in (topic.read(session, {0: 7, 1: None}), topic.stream(session)):
        assert records_df.dtypes == make_df(spark, [], TOPIC_RECORDS_SCHEMA).dtypes
    topic.writer(messages_df)
    mock_writer = messages_df.select.return_value.writeStream
    for reader_or_writer in (session.read, session.readStream, mock_writer):
        reader_or_writer.format.assert_called_once_with("kafka")
    assert (
        mock_batch_options.call_args.kwargs["startingOffsets"]
        == '{"shop": {"0": 7, "1": -2}}'
    )
    mock_stream_options.assert_called_once_with(**topic.stream_options())
    messages_df.select.assert_called_once_with("value")
    mock_writer.format.return_value.options.assert_called_once_with(
        **topic.sink_options()
    )


def test_kafka_partitions_are_fetched_from_brokers():
    session = MagicMock()
    mock_admin = (
        session._jvm.org.apache.kafka.clients.admin.AdminClient.create.return_value
    )
    mock_partitions = mock_admin.describeTopics().allTopicNames().get().get().partitions
    mock_partitions.return_value = [MagicMock(partition=lambda: 4)]
    assert KafkaTopic("broker.test:9092", "shop", {"minPartitions": "9"}).partitions(
        session
    ) == [4]
    mock_properties = session._jvm.java.util.Properties.return_value
    mock_properties.setProperty.assert_called_once_with(
        "bootstrap.servers", "broker.test:9092"
    )
    mock_admin.close.assert_called_once_with()


def test_cassandra_read_options():
    session = MagicMock()
    CassandraTable("keys.test", "crm", "clients").read(session)
    session.read.format.assert_called_once_with("org.apache.spark.sql.cassandra")
    assert session.read.format().options.call_args.kwargs == {
        "spark.cassandra.connection.host": "keys.test",
        "spark.cassandra.connection.port": "9042",
        "keyspace": "crm",
        "table": "clients",
    }


def test_elasticsearch_read_options():
    session = MagicMock()
    ElasticsearchIndex("search.test", "visits", options={"es.net.ssl": "true"}).read(
        session
    )
    session.read.format.assert_called_once_with("org.elasticsearch.spark.sql")
    mock_options = session.read.format().options
    expected = {"es.nodes": "search.test", "es.port": "9200", "es.net.ssl": "true"}
    assert mock_options.call_args.kwargs == expected
    mock_options().load.assert_called_once_with("visits")


def test_resolves_source_topic_and_sink_addresses():
    jdbc_address = "jdbc:postgresql://db.test/crm#public.mart"
    options = {
        "jdbc": {"user": "reader", "fetchsize": "500"},
        jdbc_address: {"user": "writer"},
    }
    expected_sources = {
        jdbc_address: JdbcTable(
            *jdbc_address.split("#"), {"user": "writer", "fetchsize": "500"}
        ),
        "cassandra://keys.test:9/crm/clients": CassandraTable(
            "keys.test", "crm", "clients", 9
        ),
        "elasticsearch://search.test/visits": ElasticsearchIndex(
            "search.test", "visits"
        ),
        "hdfs:///data/clients": ParquetTable("hdfs:///data/clients"),
    }
    for address, expected in expected_sources.items():
        assert addresses.resolve_source(address, options) == expected
    brokers = "a.test:1,b.test:2"
    assert addresses.resolve_topic(f"kafka://{brokers}/shop", {}) == KafkaTopic(
        brokers, "shop"
    )
    assert addresses.resolve_topic("kafka", {}) == ArchivedTopic("kafka")
    assert addresses.resolve_sink("/out", {}) == FileMessageSink("/out")


@pytest.mark.parametrize(
    "address", ["jdbc:postgresql://db.test/crm", "cassandra://keys.test/crm"]
)
def test_rejects_addresses_without_table_name(address):
    with pytest.raises(ValueError, match="table"):
        addresses.resolve_source(address, {})


def test_repr_omits_connector_options():
    # The password is a dummy test value.
    assert "not-real" not in repr(JdbcTable("jdbc:x", "t", {"password": "not-real"}))
