import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from barmart import Warehouse, build_session
from barmart.sources.warehouse import Snapshot
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scanned(monkeypatch):
    """Record the (table, year) of every period partition that is scanned."""
    scanned_partitions = set()
    original_scan = Snapshot._scan

    def record_scan(self, table, folders):
        scanned_partitions.update(
            (table.name, int(folder[-10:-6]))
            for folder in folders
            if "period_start=" in folder
        )
        return original_scan(self, table, folders)

    monkeypatch.setattr(Snapshot, "_scan", record_scan)
    return scanned_partitions


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the query plan of each table's latest write, keyed by table name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        execution = writer._df._jdf.queryExecution()
        plan = writer._spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        plans[Path(path).name.partition("-")[0]] = plan
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def realistic_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the test data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(samples.make_edge_case_tables(), []),
    )


@pytest.fixture(params=["realistic", "awkward", "empty"])
def any_folder(request):
    return request.getfixturevalue(f"{request.param}_folder")
