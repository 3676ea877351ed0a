from __future__ import annotations

import time
from threading import Event
from unittest.mock import Mock

import pytest

from rosterlake.session import (
    SHARED_FOLDER_CONF,
    new_scratch_path,
    overridden,
    run_concurrently,
    get_shared_folder,
)
from tests.helpers import Stopped


def session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_configured_shared_folder(spark):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {SHARED_FOLDER_CONF: "hdfs://cluster/shared/"}):
            first = new_scratch_path(spark, "run")
            second = new_scratch_path(spark, "run")
    assert first.startswith("hdfs://cluster/shared/rosterlake-run-")
    assert first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_does_not_fall_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF):
        get_shared_folder(session_without_shared_folder(master))


def test_local_session_falls_back_to_temporary_folder():
    session = session_without_shared_folder("local[2]")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_config_is_restored_after_error(spark):
    with pytest.raises(Stopped), overridden(spark, {"spark.rosterlake.trial": 1}):
        raise Stopped
    assert spark.conf.get("spark.rosterlake.trial", None) is None


def test_concurrent_actions_inherit_job_description(spark):
    sc = spark.sparkContext
    sc.setJobDescription("nightly")
    try:
        descriptions = run_concurrently(
            spark, [lambda: sc.getLocalProperty("spark.job.description")] * 3
        )
    finally:
        sc.setLocalProperty("spark.job.description", None)
    assert descriptions == ["nightly"] * 3


def test_run_concurrently_waits_for_running_actions_before_raising(spark):
    started, finished = Event(), Event()

    def failing_action():
        started.wait()
        raise Stopped

    def slow_action():
        started.set()
        time.sleep(0.2)
        finished.set()

    with pytest.raises(Stopped):
        run_concurrently(spark, [failing_action, slow_action])
    assert finished.is_set()
