"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from ebbcast import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)


def test_runs_job_with_options_and_saves_result(spark, bank_dir, tmp_path):
    cli.main(
        [
            "preview_transactions",
            bank_dir,
            "--set",
            "n_rows=3",
            "--save",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_prints_result_when_not_saved(bank_dir, capsys):
    cli.main(["long_history_share", bank_dir])
    assert "n_long_span" in capsys.readouterr().out


def test_rejects_unknown_option_before_running_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["null_profile", "anywhere", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err


@pytest.mark.parametrize(("job", "folder"), [("upsert_accounts", "output_dir")])
def test_job_that_writes_data_requires_output_dir(capsys, job, folder):
    with pytest.raises(SystemExit):
        cli.main([job, "anywhere"])
    assert f"--set {folder}=" in capsys.readouterr().err


def test_help_and_readme_list_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    help_text = capsys.readouterr().out
    assert [
        job for job in cli.available_jobs() if job not in help_text or job not in readme
    ] == []
