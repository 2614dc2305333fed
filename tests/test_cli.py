import pytest

from stewardlens import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_save_writes_full_report(spark, company, tmp_path):
    assert (
        cli.main(
            [
                "audit_trail",
                company,
                "--as-of",
                "2025-03-05T13:00+01:00",
                "--save",
                f"{tmp_path}/trail",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/trail").count() == 1000


def test_as_of_defaults_to_current_time(company, capsys):
    assert cli.main(["freshness_distribution", company]) == 0
    stdout = capsys.readouterr().out
    assert "Critical" in stdout and "Stale" not in stdout


def test_sample_requires_size_or_source(capsys):
    assert cli.main(["gen_employees", "--size", "1", "--show", "2"]) == 0
    assert "Employee_1" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["gen_employees"])


def test_job_requires_output_directory(company, capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh_dashboard", company, "--catalog", "core_prod"])
    assert "--output" in capsys.readouterr().err


def test_unreadable_input_returns_nonzero_exit_code(tmp_path, caplog):
    assert cli.main(["log_health", str(tmp_path)]) == 1
    assert "audit_log cannot be read" in caplog.text
