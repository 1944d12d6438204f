"""Tests for the CLI and the location of scratch data."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from feedwright import Site, cli, storage
from feedwright.site import LANDING_ROOT_SETTING
from tests.installation import NOON, collect_sorted_rows


def test_queue_and_query_commands_run_end_to_end(shop, configure, tmp_path, capsys):
    configure(LANDING_ROOT_SETTING, "")
    shop.define(1, "NIGHTLY_SALES")
    shop.deliver("day1", "1|a", "2|b")
    shop.request(1, "NIGHTLY_SALES", "day1", processing_priority="OFF-PEAK")
    site = shop.site()
    path_args = ["--data", str(shop.data), "--landing", str(shop.landing)]
    schedule_args = ["--clock", "2025-01-01T12:00", "--off-peak", "11:00", "13:00"]

    cli.main(["run-queue", *path_args, *schedule_args, "--work", str(shop.work)])
    assert "Completed" in capsys.readouterr().out
    assert collect_sorted_rows(site.warehouse.read("cur", "nightly_sales"), "id") == [
        (1,),
        (2,),
    ]

    statement = "SELECT concat(s.id, '=', c.name) FROM stg_nightly_sales_1 s JOIN cur.nightly_sales c USING (name)"
    shop.spark.sql("DROP TABLE cur.nightly_sales")
    cli.main(["sql", statement, *path_args, "--work", str(shop.work)])
    assert "2=b" in capsys.readouterr().out

    cli.main(
        [
            "query",
            "check_trailer_counts",
            *path_args,
            "--save",
            str(tmp_path / "report"),
        ]
    )
    assert collect_sorted_rows(
        shop.spark.read.parquet(str(tmp_path / "report")), "claimed", "status"
    ) == [(2, "Success")]

    cli.main(
        [
            "query",
            "job_run_log",
            *path_args,
            "--work",
            str(shop.work),
            "--save",
            str(tmp_path / "log"),
        ]
    )
    (run,) = shop.spark.read.parquet(str(tmp_path / "log")).collect()
    assert NOON <= run.started_at < run.ended_at < NOON.replace(minute=10)


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        command in help_text
        for command in (*cli.SITE_JOBS, "convert-mainframe", "collect-spool")
    )


def test_sandbox_work_dir_is_under_checkpoint_dir(spark, tmp_path):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in Site.sandbox(spark, str(tmp_path)).work_dir
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
