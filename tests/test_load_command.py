"""The load command on exports inside and outside batch folders."""

from __future__ import annotations

import json

from tests.lake_builder import write_bytes
from tripforge.cli import main

EXPORT = "time_dim/yearly/time_dimension.csv"
# Made-up export of one date.
LINES = b"date,day_of_week,month,year,holiday_flag\n2024-01-02,1,1,2024,Regular\n"


def load(lake: str, scratch: str) -> int:
    return main(["load", "--lake", lake, "--warehouse", f"{scratch}/warehouse", "--work", f"{scratch}/work"])


def test_load_fails_without_a_batch_folder(spark, scratch, capsys):
    lake = f"{scratch}/lake"
    write_bytes(lake, f"gold/{EXPORT}", LINES)
    assert load(lake, scratch) == 1
    assert "no export found" in capsys.readouterr().err
    write_bytes(lake, f"gold/batch=one/{EXPORT}", LINES)
    write_bytes(lake, "gold/batch=one/run.log", b"a log is not an export")
    assert load(lake, scratch) == 0
    assert [json.loads(x)["batch"] for x in capsys.readouterr().out.strip().splitlines()] == ["one"]
