"""The command line runs the close and single jobs on a folder of tables."""

from __future__ import annotations

import tempfile

from closekit.__main__ import main


def test_close_command_writes_the_outputs(spark, small_dir, capsys):
    out = tempfile.mkdtemp(prefix="closekit-cli-")
    main(["close", "--tables", small_dir, "--out", out, "--mode", "1", "--months", "12"])
    printed = capsys.readouterr().out
    assert printed.startswith("monthly_pl&bs_pk_2020: ")
    rows = int(printed.split(": ")[1].split()[0])
    assert spark.read.option("header", "true").csv(f"{out}/monthly_pl&bs_pk_2020").count() == rows


def test_job_command_writes_parquet(spark, small_dir):
    out = tempfile.mkdtemp(prefix="closekit-cli-") + "/totals"
    main(["job", "reconcile_totals", "--tables", small_dir, "--out", out])
    totals = spark.read.parquet(out).collect()
    assert totals and all(r.sap + r.differences == r.package + r.unmapped for r in totals)
