import os
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from hearthline.session import build_session
from hearthline.sources.store import Table
from tests.awkward import make_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the folder of provided sample tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a folder of small tables with many edge-case names, values and lines."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a folder in which every table has its schema but no rows."""
    tables = {
        name: table.slice(0, 0) for name, table in make_edge_case_tables().items()
    }
    return write_inputs(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def inputs(tmp_path):
    """Return a function that writes the given tables to an input folder and returns its path."""
    return lambda **tables: write_inputs(tmp_path / "input", **tables)


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return a function that starts counting a named table's scanned rows in an accumulator."""

    def track_reads(table_name: str):
        counter = spark.sparkContext.accumulator(0)
        original_load = Table._load

        @udf("boolean")
        def count_row() -> bool:
            counter.add(1)
            return True

        def load_with_counter(table, folders, schema):
            df = original_load(table, folders, schema)
            is_tracked = Path(table.folder.path).name == table_name
            return df.where(count_row.asNondeterministic()()) if is_tracked else df

        monkeypatch.setattr(Table, "_load", load_with_counter)
        return counter

    return track_reads


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
