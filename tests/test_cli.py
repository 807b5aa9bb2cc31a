"""The command line runs jobs and queries on the active session."""

import os

from pingsmith.__main__ import main
from tests.conftest import data_dir


def test_daily_dry_run_and_query(spark, tmp_root, capsys):
    out = os.path.join(tmp_root, "out")
    assert main(["--tables", data_dir("sf0.01"), "daily", "--out", out, "--day", "20240612", "--dry-run"]) == 0
    assert not os.path.exists(out)
    printed = capsys.readouterr().out
    assert "testpilottest" in printed and "search" in printed
    assert main(["--tables", data_dir("sf0.01"), "query", "cipher_key_check"]) == 0
    assert "usable" in capsys.readouterr().out


def test_profile_command_writes_the_table(spark, tmp_root):
    path = os.path.join(tmp_root, "profile")
    assert main(["--tables", data_dir("sf0.001"), "profile", "--out", path]) == 0
    assert spark.read.parquet(path).count() > 0


def test_lookback_option_changes_the_profile(spark, tmp_root):
    short, wide = os.path.join(tmp_root, "short"), os.path.join(tmp_root, "wide")
    assert main(["--tables", data_dir("sf0.01"), "--lookback-days", "0", "profile", "--out", short]) == 0
    assert main(["--tables", data_dir("sf0.01"), "profile", "--out", wide]) == 0
    assert spark.read.parquet(short).count() < spark.read.parquet(wide).count()
