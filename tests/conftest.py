"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from pulsecard import PublishedTable, build_session
from tests import tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    derby_home = tmp_path_factory.mktemp("derby")
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={derby_home}",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def medium() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def large() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.1"


@pytest.fixture(scope="session")
def odd() -> Path:
    """Return the path to a small sample dataset with nulls, duplicate rows and duplicate keys."""
    return Path(os.environ["TEST_DATA_DIR"]) / "odd"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.generate_dirty_tables()
    )


@pytest.fixture(scope="session")
def hand_worked(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tables.write_tables(
        tmp_path_factory.mktemp("hand_worked"), **tables.hand_worked()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def rows_read(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs a job and counts the rows its tasks read from files."""

    def count_input_records(job: Callable[[], object]) -> int:
        context = spark.sparkContext._jsc.sc()
        tag = uuid4().hex
        context.addJobTag(tag)
        try:
            job()
        finally:
            context.removeJobTag(tag)
        context.listenerBus().waitUntilEmpty()
        tracker = context.statusTracker()
        job_infos = [
            tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)
        ]
        stage_ids = {
            stage_id for job_info in job_infos for stage_id in job_info.stageIds()
        }
        return sum(
            context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    return count_input_records


@pytest.fixture
def stopped_before() -> Callable[..., AbstractContextManager]:
    """Inject a failure just before a given table version is committed; expect the job to raise."""

    @contextmanager
    def inject_failure(table_name: str, version: int) -> Iterator[None]:
        original_commit = PublishedTable.commit

        def commit_or_fail(
            table: PublishedTable, *args: object, **kwargs: object
        ) -> None:
            if (
                table.folder.path.endswith(f"/{table_name}")
                and table.version.number + 1 == version
            ):
                raise RuntimeError("stopped on purpose")
            original_commit(table, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(PublishedTable, "commit", commit_or_fail)
            with pytest.raises(Exception, match="stopped on purpose"):
                yield

    return inject_failure
