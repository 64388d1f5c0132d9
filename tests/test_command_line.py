"""Tests for running jobs by name from the command line."""

import pandas as pd
import pytest

from closebell.__main__ import find_jobs, main


def test_every_job_prints_help(capsys):
    jobs = find_jobs()
    assert {"warehouse_build", "load_calendar", "ingest_quotes"} <= set(
        jobs
    ) and "pair_prices" not in jobs
    for args in [[], *([name] for name in jobs)]:
        with pytest.raises(SystemExit) as exc_info:
            main([*args, "--help"])
        assert (
            exc_info.value.code == 0 and "usage: closebell" in capsys.readouterr().out
        )


def test_cli_options_are_passed_to_study(spark, given, tmp_path):
    options = [
        "--sample-size",
        "3",
        "--end",
        "2016-12-31",
        "--monthly",
        "--benchmark-base",
        "none",
    ]
    main(
        [
            "sample_symbols",
            "--data-dir",
            given.folder,
            "--save",
            f"{tmp_path}/drawn",
            *options,
        ]
    )
    assert sorted(pd.read_parquet(tmp_path / "drawn").draw_no) == [1, 2, 3]
