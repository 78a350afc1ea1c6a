import pytest
from pyspark.sql import SparkSession

from forgepulse.operators.skew import BROADCAST_ROWS_SETTING, ROWS_PER_KEY_SETTING
from forgepulse.session import build_session, session_settings
from forgepulse.warehouse.activity import get_or_create_activity_table
from forgepulse.warehouse.catalog import create_scratch_database
from tests.awkward_data import write_edge_case_dataset, write_empty_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def salted(spark):
    """Lower the hot-key threshold and disable broadcasts to test large-input code paths."""
    settings = {
        ROWS_PER_KEY_SETTING: "3",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def database(spark) -> str:
    return create_scratch_database(spark)


@pytest.fixture
def table(spark, database):
    return get_or_create_activity_table(spark, f"{database}.activity")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_empty_dataset(tmp_path_factory.mktemp("empty"))
