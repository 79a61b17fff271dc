import os

import pytest

from tapehouse import runtime
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC to expose results that depend on the session time zone.
    session = runtime.build_session(
        "tapehouse-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(params=["whole", "sliced"])
def slicing(request, spark):
    """Run a test twice: once without slicing, and once with each key split into slices of a few rows."""
    slicing_conf = {runtime.SMALL_INPUT_BYTES.name: 0, runtime.MAX_SLICE_ROWS.name: 3}
    with settings(spark, slicing_conf if request.param == "sliced" else {}):
        yield
