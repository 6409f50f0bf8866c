import uuid

import pytest

from footfall.jobs.mart import MartSources, load_client_mart, read_mart_cells
from footfall.sources.schemas import (
    CLIENTS_SCHEMA,
    DOMAIN_CATEGORIES_SCHEMA,
    SHOP_VISITS_SCHEMA,
)
from footfall.sources.stores import JdbcTable, ParquetTable
from tests.helpers import assert_same_rows, make_df, write_table, write_web_logs

PROFILES = [("shopper", "F", 30), ("reader", "m", None), ("idle", None, 17)]
LOOKUP = [
    ("a.test", "tv.video"),
    ("a.test", "tv.video"),
    ("a.test", None),
    (None, "lost"),
]


def make_sources(base_dir, shop_events, lookup=LOOKUP):
    shop_rows = [(uid, "cart", category, "x", 1, 0) for uid, category in shop_events]
    visits = [(0, "http://www.a.test/"), (0, "http://unlisted.test/"), (None, None)]
    return MartSources(
        ParquetTable(write_table(base_dir / "clients", PROFILES, CLIENTS_SCHEMA)),
        ParquetTable(write_table(base_dir / "shop", shop_rows, SHOP_VISITS_SCHEMA)),
        ParquetTable(write_table(base_dir / "cats", lookup, DOMAIN_CATEGORIES_SCHEMA)),
        write_web_logs(base_dir / "web", [("reader", visits)]),
    )


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM (no server or open port)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["parquet", "database"])
def target(request, tmp_path):
    if request.param == "parquet":
        return ParquetTable(str(tmp_path / "mart"))
    return JdbcTable(request.getfixturevalue("database"), "client_mart")


def test_missing_counts_are_zero_for_active_clients_and_null_for_inactive(
    spark, tmp_path, target
):
    events = [
        ("shopper", "Pet beds"),
        ("shopper", "PET-BEDS"),
        (None, "Чай"),
        ("idle", None),
    ]
    load_client_mart(spark, make_sources(tmp_path, events), target)

    mart = target.read(spark)
    assert mart.columns == [
        "uid",
        "gender",
        "age_cat",
        "shop_pet_beds",
        "shop_чай",
        "web_tv.video",
    ]
    expected = [
        ("shopper", "F", "25-34", 2, 0, 0),
        ("reader", "m", None, 0, 0, 2),
        ("idle", None, "<18", None, None, None),
    ]
    assert_same_rows(mart, expected)


def test_reload_preserves_existing_schema_and_adds_new_categories(
    spark, tmp_path, target
):
    schema = "uid string, note int, shop_old int, web_gone bigint, gender string, age_cat string"
    target.replace_rows(make_df(spark, [("stale", 1, 1, 1, "F", "<18")], schema))
    load_client_mart(spark, make_sources(tmp_path, [("shopper", "new")]), target)

    mart = target.read(spark)
    assert mart.dtypes[:3] == [("uid", "string"), ("note", "int"), ("shop_old", "int")]
    assert mart.columns[3:] == [
        "web_gone",
        "gender",
        "age_cat",
        "shop_new",
        "web_tv.video",
    ]
    expected = [
        ("shopper", None, 0, 0, "F", "25-34", 1, 0),
        ("reader", None, 0, 0, "m", None, 0, 2),
        ("idle", None, None, None, None, "<18", None, None),
    ]
    assert_same_rows(mart, expected)


def test_web_categories_are_case_sensitive(spark, tmp_path):
    lookup = [("a.test", "Jobs"), ("a.test", "jobs"), ("a.test", "jobs")]
    table = ParquetTable(str(tmp_path / "mart"))
    for _ in range(2):
        load_client_mart(spark, make_sources(tmp_path, [], lookup), table)
    cells = (
        read_mart_cells(spark, table)
        .filter("uid = 'reader'")
        .select("column_name", "n")
    )
    assert_same_rows(cells, [("web_Jobs", 1), ("web_jobs", 2)])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_failed_load_preserves_existing_rows(spark, target):
    target.replace_rows(spark.range(2))
    failing_df = spark.range(5).selectExpr(
        "if(id < 4, id, raise_error('source is down')) AS id"
    )
    with pytest.raises(Exception, match="source is down"):
        target.replace_rows(failing_df)
    assert_same_rows(target.read(spark), [(0,), (1,)])


def test_jdbc_table_is_truncated_not_recreated(spark, database):
    table = JdbcTable(database, "keyed")
    assert not table.definition(spark).fields
    connection = spark._jvm.java.sql.DriverManager.getConnection(database)
    try:
        connection.createStatement().execute(
            'CREATE TABLE "keyed" ("id" BIGINT PRIMARY KEY)'
        )
        for _ in range(2):
            table.replace_rows(spark.range(3))
        assert connection.getMetaData().getPrimaryKeys(None, None, "keyed").next()
    finally:
        connection.close()
    assert table.read(spark).count() == 3
