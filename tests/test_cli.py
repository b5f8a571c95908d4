"""Tests for the CLI and shared directory configuration."""

from datetime import date
from types import SimpleNamespace

import pytest

from ebbwatch import cli
from ebbwatch.ml.recipes import RANDOM_FOREST
from ebbwatch.sources.storage import new_scratch_path, get_shared_dir
from tests.support import utc


def _parse_args(command_line):
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_parses_options_to_expected_types():
    path_args = "--features-path f --store-path s"
    assert (
        _parse_args(f"score-features {path_args} --scores-path o --version 7")[
            "version"
        ]
        == 7
    )
    assert (
        _parse_args(f"score-features {path_args} --scores-path o")["version"]
        == "production"
    )
    assert (
        _parse_args(
            f"run-experiment {path_args} --labels-path l --recipe random_forest"
        )["recipe"]
        is RANDOM_FOREST
    )
    backfill_args = _parse_args(
        "backfill-training-sets --log-path l --table-path t --cutoffs 2025-01-31 2025-03-01T01:00+01:00"
    )
    assert backfill_args["cutoffs"] == [utc("2025-01-31"), utc("2025-03-01")]
    merge_args = _parse_args(
        "merge-loads --log-path l --events-path e --ledger-path d --through 2025-01-02"
    )
    assert merge_args["through"] == date(2025, 1, 2)
    assert (
        _parse_args("stream-sessions --input-path i --table-path t --follow")["follow"]
        is True
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "-path" in capsys.readouterr().out


def test_command_runs_job(spark, tiny_dir, tmp_path, capsys):
    log_path = f"{tiny_dir}/activity_log.parquet"
    labels_path = str(tmp_path / "labels")
    cli.main(
        [
            "label-users",
            "--log-path",
            log_path,
            "--labels-path",
            labels_path,
            "--feature-days",
            "60",
        ],
        spark,
    )
    assert (
        "churn" in capsys.readouterr().out
        and spark.read.parquet(labels_path).count() > 0
    )


def test_runs_query_by_name(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "run-query",
            "--name",
            "stalest_users",
            "--data-dir",
            tiny_dir,
            "--output-path",
            str(tmp_path / "o"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "o")).count() == 10
    with pytest.raises(LookupError, match="stalest_users"):
        cli.main(["run-query", "--name", "stale", "--data-dir", tiny_dir], spark)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
