import os

import pytest
from pyspark.sql.types import StructType

from tests.support.awkward_tables import write_edge_case_tables
from twofold.cluster import build_session, create_local_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("twofold-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def session_settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(tables_dir)
    return tables_dir


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""

    def create_df(rows, schema):
        column_names = StructType.fromDDL(schema).names
        return create_local_dataframe(
            spark, [dict(zip(column_names, row)) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def evaluate(frame):
    """Return a helper that evaluates a column expression on a list of values, exposed as column ``x``."""

    def evaluate_expression(expression, values, data_type):
        return [
            row[0]
            for row in frame([(value,) for value in values], f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate_expression
