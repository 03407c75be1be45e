import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from groovelake.runtime import LOCAL_MODE_OPTIONS, build_session
from groovelake.sinks.formats import write_measured
from groovelake.sinks.lake import Lake
from tests.support.odd_files import generate_edge_case_files
from tests.support.odd_rows import generate_edge_case_rows
from tests.support.plans import find_scalability_risks
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        **LOCAL_MODE_OPTIONS,
        # Thousands of tiny stages never repay the JVM's optimising compiler or large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "6g",
        # Days are UTC days whatever the session thinks, so the tests run far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # A task may fail once, as it may on a cluster.
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def large_data_spark(spark):
    """A session in which nothing is broadcast for its size, and no partitions are merged."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def cluster(spark):
    return large_data_spark(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **generate_edge_case_rows(seed=1),
        lake_files=generate_edge_case_files(seed=1),
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir):
    return {"sample": sample_dir, "odd": odd_dir}


@pytest.fixture(scope="session")
def run_job(spark, odd_dir):
    """Run a job on a folder of tables, and fail if it writes or returns a frame with `scale_hazards`.

    The odd tables are planned as on a cluster, so that the paths for large data are compared as well.
    """
    written = {}
    make_writer = DataFrameWriter.__init__

    def note_frame(writer, frame):
        written.get(frame.sparkSession.conf.get("test.run", None), []).append(frame)
        make_writer(writer, frame)

    def run(job, data_dir):
        session = large_data_spark(spark) if data_dir == odd_dir else spark.newSession()
        # A stream's batches run in a copy of the session, which inherits this mark.
        mark = f"{job.__name__} on {data_dir}"
        session.conf.set("test.run", mark)
        written[mark] = []
        result = job(session, data_dir)
        assert not [
            hazard
            for frame in (*written.pop(mark), result)
            for hazard in find_scalability_risks(frame)
        ]
        return result

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", note_frame)
        yield run


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Write input tables from lists of rows and return their folder. Tables not named are empty."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def lake(spark, root):
    return Lake(spark, root)


@pytest.fixture
def failing_write(monkeypatch):
    """A context in which writing to a folder whose path holds a given text stops the job, as a crash would."""

    @contextmanager
    def at(*fragments):
        def write_then_stop(rows, target, *arguments):
            measured = write_measured(rows, target, *arguments)
            if any(fragment in target.path for fragment in fragments):
                raise ConnectionError(f"stopped at {target.path}")
            return measured

        with monkeypatch.context() as patch:
            patch.setattr("groovelake.sinks.tables.write_measured", write_then_stop)
            yield

    return at
