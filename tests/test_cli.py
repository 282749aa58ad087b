"""The command line runs the daily report and leaves status, report and export folders."""

import os
from pathlib import Path

from indexguard.__main__ import main


def test_daily_and_export_commands(spark, data_root, scratch, capsys):
    tables, landed = os.path.join(data_root, "sf0.001"), Path(scratch, "landed")
    landed.mkdir()
    # A made-up feed file with one merger whose notice is due on the run date.
    (landed / "corporateactions-2026-08-11.csv").write_text(
        "ISIN;RIC;ConstituentName;CorpActionType;CorpActionCategory;Status;EffectiveDate\n"
        "XX0000000001;AAA.X;Alpha;merger;restructuring;confirmed;20260817\n"
    )
    main(["daily", "--tables", tables, "--out", scratch, "--as-of", "2026-08-12", "--feed", str(landed)])
    main(["export", "--tables", tables, "--out", scratch, "--as-of", "2026-08-12"])
    printed = capsys.readouterr().out
    assert "Day_shift_QC_checks" in printed and "C20" in printed
    assert "ECA notice:CHECK" in printed
    assert {"status", "report", "violations"} <= set(os.listdir(scratch))
    report = spark.read.parquet(f"{scratch}/report")
    assert report.count() >= 5 and report.select("ordinal").distinct().count() == 5
