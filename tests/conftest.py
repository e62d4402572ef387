import itertools
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fundmill.jobs.outputs import Outputs
from fundmill.session import build_session
from tests.hostile import generate_adversarial_tables
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour UTC offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow each task to fail once so that retries can be tested.
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_folder(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def hostile_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=0)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def outputs(spark: SparkSession, tmp_path: Path) -> Outputs:
    return Outputs(spark, str(tmp_path / "outputs"))


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Patch a function to raise `InterruptedError` on its nth call, simulating a job killed just before that call."""

    def inject_failure(target: object, name: str, call: int = 1) -> None:
        original = getattr(target, name)
        call_counter = itertools.count(1)

        def wrapper(*args, **kwargs):
            if next(call_counter) == call:
                raise InterruptedError(f"stopped before {name}")
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)

    return inject_failure
