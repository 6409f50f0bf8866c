import os

import pytest

from footfall.session import build_session, temporary_setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Most test queries run once on a few rows, so the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("footfall tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporary_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield
