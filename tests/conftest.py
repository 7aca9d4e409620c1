import os

import pytest

from pricetrail.session import build_session
from pricetrail.sources.storage import Location
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # A large UTC offset and a DST transition in the tested date range expose any time zone dependence.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # The same plans run on several small datasets, so codegen and file listing dominate the runtime.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(scratch_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path))
