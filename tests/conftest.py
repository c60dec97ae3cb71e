import os
from pathlib import Path

import pytest

from tests.support.study import make_study_tables_with_outliers
from tests.support.tables import write_tables
from yearbook.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR that whole queries are run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # Query planning dominates test runtime, so favor fast JIT compilation and low parallelism.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")))


@pytest.fixture(scope="module", params=["sample", "odd"])
def study_dir(request, spark, data_dir, tmp_path_factory):
    """Return the directory of either the sample tables or a small synthetic study with outliers."""
    if request.param == "sample":
        return data_dir
    return write_tables(
        tmp_path_factory.mktemp("study"), **make_study_tables_with_outliers()
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain
