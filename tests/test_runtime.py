from types import SimpleNamespace

import pytest

from tapehouse import runtime
from tests.support import settings


def test_materialize_writes_to_session_checkpoint_dir(spark):
    with settings(spark, {runtime.SMALL_INPUT_BYTES.name: 0}):
        materialized = runtime.materialize(spark.range(5))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in materialized.inputFiles()[0]
    assert materialized.count() == 5


def test_shared_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_shared_path(cluster_session, "anything")


def test_config_defaults_respect_session_overrides_and_are_unset_on_exit(spark):
    defaults = {"spark.example.chosen": "library", "spark.example.open": "library"}

    def get_config_values():
        return [spark.conf.get(name, None) for name in defaults]

    with settings(spark, {"spark.example.chosen": "owner"}):
        with runtime.preferring(spark, defaults):
            with runtime.preferring(spark, defaults):
                pass
            assert get_config_values() == ["owner", "library"]
        assert get_config_values() == ["owner", None]
