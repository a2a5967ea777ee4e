"""Shared pytest fixtures for the Spark session and input tables."""

import logging
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from rankflow.session import build_session
from rankflow.sources.filesystem import Location
from rankflow.sources.tables import Tables
from tests.odd_rows import generate_edge_case_rows, write_tables
from tests.support import sample_tables_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Use a large, fractional-hour UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("rankflow tests", "local[4]", settings)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    logging.getLogger("rankflow").setLevel(logging.WARNING)
    return session


@pytest.fixture(scope="session")
def small_tables():
    return sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(generate_edge_case_rows(), [])
    )


@pytest.fixture
def reports(spark, caplog):
    """Enable INFO logging for jobs and capture the output in ``reports.text``."""
    caplog.set_level(logging.INFO, logger="rankflow")
    return caplog


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a one-time failure immediately before or after the n-th batch commit."""

    def inject_failure(number, after=False):
        original_publish = Location.publish_line
        call_counter = count(1)

        def publish_or_fail(location, line):
            should_fail = next(call_counter) == number
            if after or not should_fail:
                original_publish(location, line)
            if should_fail:
                raise InterruptedError("stopped for the test")

        monkeypatch.setattr(Location, "publish_line", publish_or_fail)

    return inject_failure


@pytest.fixture
def count_scans(spark, monkeypatch):
    """Run a job and count its scans of one input table, as rows read divided by the table's row count."""

    def measure(job, source, table):
        rows_read = spark.sparkContext.accumulator(0)
        row_count = Tables(spark, source)[table].count()
        original_open = Tables._open
        count_row = F.udf(
            lambda _: rows_read.add(1) or True, "boolean"
        ).asNondeterministic()

        def open_with_row_counter(tables, name):
            df = original_open(tables, name)
            return df.filter(count_row(df.columns[0])) if name == table else df

        monkeypatch.setattr(Tables, "_open", open_with_row_counter)
        job(spark, source).collect()
        return rows_read.value / row_count

    return measure


@pytest.fixture
def traffic(spark):
    """Run a function and measure its shuffle write (``shuffled``), output (``wrote``) and result (``returned``) bytes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def measure(run):
        first_stage_id = jvm_context.dagScheduler().nextStageId()
        totals = Counter()
        run()
        jvm_context.listenerBus().waitUntilEmpty()
        for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
            if not spark.sparkContext.statusTracker().getStageInfo(stage_id):
                continue
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            totals.update(
                shuffled=stage.shuffleWriteBytes(),
                wrote=stage.outputBytes(),
                returned=stage.resultSize(),
            )
        return totals

    return measure
