"""End-to-end CLI tests, from CSV ingestion to published reports."""

import pytest

from tallystar.cli import main
from tallystar.plans.catalog import discover_jobs
from tallystar.sources.snapshots import Snapshot
from tests.support.deliveries import INVALID_FILES, VALID_FILES
from tests.support.results import collect_sorted, values


def run(*args):
    return main([str(arg) for arg in args])


def write_delivery(delivery_dir, files):
    delivery_dir.mkdir()
    for index, (name, lines) in enumerate(files):
        (delivery_dir / f"{name}-{index}.csv").write_text("\n".join(lines) + "\n")
    return delivery_dir


def test_invalid_delivery_is_rejected_and_diagnosed_without_blocking_reports(
    spark, tmp_path, capsys
):
    valid_dir = write_delivery(tmp_path / "sound", VALID_FILES)
    invalid_dir = write_delivery(
        tmp_path / "faulty", [*VALID_FILES, INVALID_FILES["unknown client"]]
    )
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    output_args = ("--output", tmp_path / "out")

    assert run("load", "--csv", valid_dir, *warehouse_args) == 0
    assert run("load", "--csv", invalid_dir, *warehouse_args) == 1
    assert run("check", "--csv", invalid_dir, *output_args) == 1
    assert (
        run(
            "report",
            *warehouse_args,
            *output_args,
            "--as-of",
            "2019-06-01",
            "--only",
            "client_age_groups",
        )
        == 0
    )
    assert run("export", *warehouse_args, "--output", tmp_path / "csv") == 0
    assert run("load", "--csv", tmp_path / "csv", "--warehouse", tmp_path / "copy") == 0
    capsys.readouterr()
    assert (
        run("find", "--warehouse", tmp_path / "copy", "signing_date_sk", 20261231) == 0
    )
    assert "|c1 " in (stdout := capsys.readouterr().out) and "|C1 " not in stdout

    output_snapshot = Snapshot.latest(spark, str(tmp_path / "out"))
    assert collect_sorted(
        output_snapshot.table("orphaned_contracts"), "key_column", "orphans"
    ) == [("client_sk", 1)]
    assert collect_sorted(
        output_snapshot.table("client_age_groups"), "age_group", "contracts_signed"
    ) == [("60+", 1), ("< 30", 1)]
    reloaded_snapshot = Snapshot.latest(spark, str(tmp_path / "copy"))
    assert values(
        reloaded_snapshot.table("fact_contracts"), "contract_id", "contract_sk"
    ) == ["C1", "c1"]
    assert "book_snapshot" not in output_snapshot.tables


def test_rerunning_job_overwrites_output(spark, awkward_dir, empty_dir, tmp_path):
    for data_dir, has_rows in ((awkward_dir, True), (empty_dir, False)):
        for job in ("root_cause_study", "status_mix"):
            assert run("run", job, "--data", data_dir, "--output", tmp_path) == 0
            assert (
                Snapshot.latest(spark, str(tmp_path)).table(job).isEmpty() != has_rows
            )


def test_invalid_paths_and_job_names_exit_with_error_message(spark, tmp_path, capsys):
    expected_errors = {
        (
            "load",
            "--csv",
            tmp_path / "nowhere",
            "--warehouse",
            tmp_path,
        ): "has no CSV file",
        (
            "report",
            "--warehouse",
            tmp_path,
            "--output",
            tmp_path,
        ): "no table fact_contracts has been published",
        ("run", "top_advisrs", "--data", tmp_path): "did you mean top_advisers?",
    }
    for args, message in expected_errors.items():
        with pytest.raises(SystemExit):
            run(*args)
        assert message in capsys.readouterr().err


def test_jobs_command_lists_every_job_with_description(capsys):
    assert run("jobs") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()
