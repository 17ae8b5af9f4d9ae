"""Tests for session config, scratch directories, concurrent actions and the query catalog."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from fareflow.catalog import get_all_queries
from fareflow.cli import main
from fareflow.scratch import Scratch, get_checkpoint_dir
from fareflow.session import tune_shuffle_partitions, run_concurrently
from fareflow.streaming.runner import state_settings


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    retained_df = Scratch(spark).materialize(spark.range(3))
    with Scratch(spark) as scratch:
        scratch.materialize(spark.range(3))
        path = Path(scratch.path(""))
        assert path.exists() and path.parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists() and retained_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark):
    conf_key = "spark.sql.shuffle.partitions"
    with state_settings(spark, 5):
        tune_shuffle_partitions(spark, 100 * 2**40)
        assert spark.conf.get(conf_key) == "5"
        spark.conf.unset(conf_key)
        tune_shuffle_partitions(spark, 100 * 2**40)
        assert spark.conf.get(conf_key) == "409600"
    assert spark.conf.get(conf_key) == "8"


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []

    def append_reciprocal(number: int) -> None:
        results.append(1 / number)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, append_reciprocal, [0, 1, 2])
    assert sorted(results) == [0.5, 1]


def test_cli_lists_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(get_all_queries())
    assert all(description.endswith(".") for description in descriptions.values())
