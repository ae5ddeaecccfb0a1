import pytest

from rollbook.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import sample_folder, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "rollbook-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Thousands of tiny queries run faster without the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to realistic sample tables, large enough for statistical checks."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to small edge-case tables with nulls, ties, duplicates and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def crowded(tmp_path_factory) -> str:
    """Path to skewed edge-case tables, where one value of each key has a third of the rows."""
    tables = generate_edge_case_tables(seed=2, hot_share=1 / 3)
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    """Path to an output folder that does not exist yet."""
    return str(tmp_path / "output")
