"""Streaming jobs: files arriving one by one, restarts, and the batch result at the end."""

from __future__ import annotations

import csv
import tempfile

import pytest

from closekit import jobs
from closekit.plans import close
from closekit.plans.incremental import read_movements
from closekit.sources import tables as src
from closekit.streaming.ledger import (
    enrich_stream,
    ledger_totals,
    read_ledger_stream,
    read_running_totals,
    totals_stream,
)
from closekit.streaming.packages import movements_stream, read_package_stream
from conftest import rows_of_spark


def _split_by_file(df, folder: str, files: list[str], first: int = 0) -> None:
    """Write each source file's rows as its own Parquet file under ``folder``, as files arrive."""
    for i, name in enumerate(files, start=first):
        df.where(df.source_file == name).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


@pytest.fixture(scope="module")
def ledger_files(spark, small_dir):
    raw = src.read_table(spark, small_dir, "ledger")
    names = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    return raw, names


def test_ledger_stream_equals_batch_across_a_restart(spark, small_dir, ledger_files):
    raw, names = ledger_files
    base = tempfile.mkdtemp(prefix="closekit-stream-")
    incoming, out, bad, ckpt = f"{base}/in", f"{base}/out", f"{base}/bad", f"{base}/ckpt"
    dims = (jobs.scan_account_map(spark, small_dir), jobs.scan_scopes(spark, small_dir),
            src.read_table(spark, small_dir, "scope_labels"))
    half = len(names) // 2
    _split_by_file(raw, incoming, names[:half])
    for q in enrich_stream(read_ledger_stream(spark, incoming, "part*"), *dims, out, bad, ckpt):
        q.awaitTermination()
    # Restart with the rest of the files arriving; nothing is read twice.
    _split_by_file(raw, incoming, names[half:], first=half)
    for q in enrich_stream(read_ledger_stream(spark, incoming, "part*"), *dims, out, bad, ckpt):
        q.awaitTermination()
    assert rows_of_spark(spark.read.parquet(out)) == rows_of_spark(jobs.enrich_ledger(spark, small_dir))
    assert rows_of_spark(spark.read.parquet(bad)) == rows_of_spark(
        close.ledger_quarantine(jobs.scan_ledger(spark, small_dir)))


def test_ledger_totals_stream_across_a_restart(spark, small_dir, ledger_files):
    raw, names = ledger_files
    base = tempfile.mkdtemp(prefix="closekit-totals-")
    third = len(names) // 3
    _split_by_file(raw, f"{base}/in", names[:third])
    totals_stream(read_ledger_stream(spark, f"{base}/in", "part*", files_per_batch=3),
                  f"{base}/out", f"{base}/ckpt").awaitTermination()
    # The running state resumes from the checkpoint when the rest of the files arrive.
    _split_by_file(raw, f"{base}/in", names[third:], first=third)
    totals_stream(read_ledger_stream(spark, f"{base}/in", "part*", files_per_batch=3),
                  f"{base}/out", f"{base}/ckpt").awaitTermination()
    lines = jobs.project_ledger(spark, small_dir).selectExpr("ru", "month(pe) AS month", "p_amount")
    want = lines.groupBy("ru", "month").agg({"*": "count", "p_amount": "sum"})
    assert rows_of_spark(read_running_totals(spark, f"{base}/out")) == \
        rows_of_spark(want.select("ru", "month", "count(1)", "sum(p_amount)"))


def test_running_totals_parse_only_the_amount_they_add_up(spark, small_dir, capsys):
    ledger_totals(jobs.scan_ledger(spark, small_dir)).explain()
    plan = capsys.readouterr().out
    assert "amount_local" in plan and "amount_doc" not in plan and "gl_amount" not in plan


def test_package_stream_months_in_order(spark, small_dir):
    raw = src.read_table(spark, small_dir, "packages")
    base = tempfile.mkdtemp(prefix="closekit-pkgstream-")
    months = [f"pkg 0{m}M.csv" for m in range(1, 13)]
    _split_by_file(raw, f"{base}/in", months[:7])
    scopes, labels = jobs.scan_scopes(spark, small_dir), src.read_table(spark, small_dir, "scope_labels")
    args = (scopes, labels, f"{base}/state", f"{base}/out", f"{base}/ckpt")
    movements_stream(read_package_stream(spark, f"{base}/in", "part*"), *args).awaitTermination()
    _split_by_file(raw, f"{base}/in", months[7:], first=7)
    movements_stream(read_package_stream(spark, f"{base}/in", "part*"), *args).awaitTermination()
    assert rows_of_spark(read_movements(spark, f"{base}/out")) == rows_of_spark(
        jobs.monthly_movements(spark, small_dir))
