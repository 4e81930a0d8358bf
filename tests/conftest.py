import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tamiz.session import build_session
from tests.odd_rows import write_edge_case_dataset
from tests.support import configured

settings.register_profile(
    "spark",
    max_examples=8,
    phases=[Phase.generate],
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_dir / "checkpoints"))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def as_if_large(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, overrides):
        yield


@pytest.fixture(scope="session")
def odd_data_dir(small_data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_dataset(small_data_dir, output_dir)
    return str(output_dir)


@pytest.fixture(
    scope="session",
    params=["odd_data_dir", pytest.param("data_dir", marks=pytest.mark.larger)],
)
def any_data_dir(request):
    return request.getfixturevalue(request.param)
