"""External sources and targets for the client data mart.

Cassandra, Elasticsearch and each database require their Spark connector on the classpath. Hosts
and credentials always come from the caller, and `options` are passed to the connector unchanged.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from footfall.functions.text import quote_name
from footfall.scratch import materialize
from footfall.sources.files import replace_parquet
from footfall.sources.folders import Folder


class Source(Protocol):
    """A data source that can be read as a DataFrame."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table."""


class Target(Protocol):
    """A table that supports a full refresh while preserving its definition."""

    def definition(self, spark: SparkSession) -> StructType:
        """Return the table schema, or an empty schema if the table doesn't exist."""

    def replace_rows(self, df: DataFrame) -> None:
        """Overwrite all rows. Existing columns keep their order and type; new ones are appended."""


@dataclass(frozen=True)
class CassandraTable:
    """A Cassandra table. The connector reads it in parallel by token range."""

    host: str
    keyspace: str
    table: str
    port: int = 9042
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table."""
        options = {
            "spark.cassandra.connection.host": self.host,
            "spark.cassandra.connection.port": str(self.port),
            "keyspace": self.keyspace,
            "table": self.table,
            **self.options,
        }
        return (
            spark.read.format("org.apache.spark.sql.cassandra")
            .options(**options)
            .load()
        )


@dataclass(frozen=True)
class ElasticsearchIndex:
    """An Elasticsearch index. The connector reads it in parallel by shard."""

    nodes: str
    index: str
    port: int = 9200
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the index."""
        options = {"es.nodes": self.nodes, "es.port": str(self.port), **self.options}
        return (
            spark.read.format("org.elasticsearch.spark.sql")
            .options(**options)
            .load(self.index)
        )


@dataclass(frozen=True)
class JsonLines:
    """A JSON Lines source with an explicit schema."""

    path: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files."""
        return spark.read.schema(self.schema).json(self.path)


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table."""
        return spark.read.parquet(self.path)

    def definition(self, spark: SparkSession) -> StructType:
        """Return the table schema, or an empty schema if no write has completed."""
        return (
            self.read(spark).schema
            if Folder(spark, self.path).is_complete()
            else StructType()
        )

    def replace_rows(self, df: DataFrame) -> None:
        """Overwrite the table. If computing `df` fails, the existing table is left unchanged."""
        existing_schema = self.definition(df.sparkSession)
        if existing_schema.fields:
            df = materialize(_conform_to_schema(df, existing_schema), "table-load")
        replace_parquet(df, self.path)


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table, named `table` or `schema.table` in the exact case stored in the database.

    Set `partitionColumn` and its bounds in `options` to read a large table in parallel.
    `max_connections` caps write parallelism so a large cluster doesn't open a connection per task.
    """

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table."""
        return spark.read.jdbc(
            self.url, self._quoted_table(spark), properties=dict(self.options)
        )

    def definition(self, spark: SparkSession) -> StructType:
        """Return the table schema, or an empty schema if the table doesn't exist."""
        session, table_name = self._in_catalog(spark)
        return (
            self.read(spark).schema
            if session.catalog.tableExists(table_name)
            else StructType()
        )

    def replace_rows(self, df: DataFrame) -> None:
        """Truncate and reload the table, preserving its column types, indexes and grants.

        `df` is materialized first, so a failure while computing it leaves the table unchanged.
        """
        spark = df.sparkSession
        existing_schema = self.definition(spark)
        df = materialize(_conform_to_schema(df, existing_schema), "table-load")
        new_columns = df.schema.fields[len(existing_schema) :]
        if existing_schema.fields and new_columns:
            self._add_columns(spark, new_columns)
        options = {
            "truncate": "true",
            "numPartitions": str(self.max_connections),
            **self.options,
        }
        df.write.jdbc(
            self.url, self._quoted_table(spark), mode="overwrite", properties=options
        )

    def _quoted_table(self, spark: SparkSession) -> str:
        """Quote the table name as the catalog does, to prevent case folding by the database."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return ".".join(map(dialect.quoteIdentifier, self.table.split(".")))

    def _add_columns(self, spark: SparkSession, columns: Sequence[StructField]) -> None:
        session, table_name = self._in_catalog(spark)
        column_defs = [
            f"{quote_name(col.name)} {col.dataType.simpleString()}" for col in columns
        ]
        session.sql(f"ALTER TABLE {table_name} ADD COLUMNS ({', '.join(column_defs)})")

    def _in_catalog(self, spark: SparkSession) -> tuple[SparkSession, str]:
        """Return an isolated session with a JDBC catalog, and the table's qualified name in it."""
        session = spark.newSession()
        catalog_class = (
            "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
        )
        session.conf.set("spark.sql.catalog.target", catalog_class)
        # Disable variable substitution: column names come from data and may contain '${...}'.
        session.conf.set("spark.sql.variable.substitute", "false")
        for key, value in {"url": self.url, **self.options}.items():
            session.conf.set(f"spark.sql.catalog.target.{key}", value)
        return session, ".".join(["target", *map(quote_name, self.table.split("."))])


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to `schema`, filling missing ones with null and appending extras."""
    input_columns = set(df.columns)
    target_columns = set(schema.names)

    def conform_column(column: StructField):
        value = (
            F.col(quote_name(column.name))
            if column.name in input_columns
            else F.lit(None)
        )
        return value.cast(column.dataType).alias(column.name)

    new_columns = [
        quote_name(name) for name in df.columns if name not in target_columns
    ]
    return df.select(*map(conform_column, schema.fields), *new_columns)
