"""Resolve command-line addresses to sources and targets.

======================================  ========================
kafka://host:port,host:port/topic       a Kafka topic
cassandra://host:port/keyspace/table    a Cassandra table
elasticsearch://host:port/index         an Elasticsearch index
jdbc:...#table                          a database table
anything else                           a directory
======================================  ========================

Do not put credentials in an address, as they would be visible in process listings. Pass them in
`options`, which maps an address, or just its scheme, to connector settings.
"""

from collections.abc import Mapping
from urllib.parse import urlsplit

from footfall.sources.stores import (
    CassandraTable,
    ElasticsearchIndex,
    JdbcTable,
    ParquetTable,
    Source,
    Target,
)
from footfall.sources.topics import (
    ArchivedTopic,
    KafkaTopic,
    FileMessageSink,
    MessageSink,
    Topic,
)

ConnectorOptions = Mapping[str, Mapping[str, str]]


def resolve_source(address: str, options: ConnectorOptions) -> Source:
    """Resolve `address` to a source table. Directories are read as Parquet."""
    scheme, settings = _resolve_scheme_and_settings(address, options)
    if scheme not in ("cassandra", "elasticsearch"):
        return resolve_target(address, options)
    parts = urlsplit(address)
    kwargs = {"options": settings, **({"port": parts.port} if parts.port else {})}
    if scheme == "cassandra":
        return CassandraTable(
            parts.hostname, *_parse_path_parts(address, "keyspace", "table"), **kwargs
        )
    return ElasticsearchIndex(
        parts.hostname, *_parse_path_parts(address, "index"), **kwargs
    )


def resolve_target(address: str, options: ConnectorOptions) -> Target:
    """Resolve `address` to a JDBC or Parquet table."""
    scheme, settings = _resolve_scheme_and_settings(address, options)
    if scheme != "jdbc":
        return ParquetTable(address)
    url, _, table = address.rpartition("#")
    if not url or not table:
        raise ValueError("A database address must end in '#<table>'.")
    return JdbcTable(url, table, settings)


def resolve_topic(address: str, options: ConnectorOptions) -> Topic:
    """Resolve `address` to a Kafka topic or a directory of archived records."""
    return _parse_kafka_topic(address, options) or ArchivedTopic(address)


def resolve_sink(address: str, options: ConnectorOptions) -> MessageSink:
    """Resolve `address` to a Kafka topic or a file-based message sink."""
    return _parse_kafka_topic(address, options) or FileMessageSink(address)


def _parse_kafka_topic(address: str, options: ConnectorOptions) -> KafkaTopic | None:
    scheme, settings = _resolve_scheme_and_settings(address, options)
    if scheme != "kafka":
        return None
    return KafkaTopic(
        urlsplit(address).netloc, *_parse_path_parts(address, "topic"), settings
    )


def _resolve_scheme_and_settings(
    address: str, options: ConnectorOptions
) -> tuple[str, dict[str, str]]:
    scheme = address.partition(":")[0] if ":" in address else ""
    return scheme, {**options.get(scheme, {}), **options.get(address, {})}


def _parse_path_parts(address: str, *part_names: str) -> list[str]:
    parts = urlsplit(address).path.split("/")[1:]
    if len(parts) != len(part_names) or not all(parts):
        raise ValueError(
            f"{address} must end in /{'/'.join(f'<{name}>' for name in part_names)}."
        )
    return parts
