import os

import duckdb
import pytest

from battedball.plans.stored_balls import publish_processed
from battedball.plans.workspace import Workspace
from battedball.session import build_session
from battedball.sources.files import Location
from battedball.sources.tables import SCHEMAS, read_table, get_table_path
from tests.builders import SNAPSHOT_DATE


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # In a single JVM, artifact isolation only makes Spark compile every generated class twice.
        "spark.sql.artifact.isolation.enabled": "false",
        # Use a zone far from UTC to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        yield connection


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))


@pytest.fixture
def workspace(folder):
    return Workspace(folder / "workspace", SNAPSHOT_DATE)


@pytest.fixture(scope="session")
def processed(spark, data_dir):
    """The processed ``balls_in_play`` table, written once and shared by read-only tests."""
    shared_workspace = Workspace.scratch(spark)
    publish_processed(
        read_table(spark, data_dir, "balls_in_play"), shared_workspace, keep=("player",)
    )
    return shared_workspace.processed()[0]
