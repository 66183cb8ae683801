"""Command line: run the close, convert ledger workbooks, or run one job.

    python -m closekit close --tables DIR --out DIR [--mode 0] [--months 12] [--year 2020]
    python -m closekit close-files --packages DIR --scopes DIR --account-map FILE --scope-labels FILE
        --ledger-csv DIR [--ledger-workbooks DIR] --out DIR [--mode 0] [--months 12] [--year 2020]
    python -m closekit ingest --workbooks DIR --csv DIR
    python -m closekit job NAME --tables DIR --out DIR

``close`` writes the movements, the enriched ledger and the reconciliation
(mode 0), only the movements (mode 1) or only the ledger (mode 2) as CSV
folders under ``--out`` and prints the rows written per output.
``close-files`` does so from the raw files. ``job``
writes one job's result as Parquet.
"""

from __future__ import annotations

import argparse

from closekit.session import close_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="closekit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("close", help="run the close and write its outputs")
    run.add_argument("--tables", required=True, help="folder of the input tables (<name>.parquet)")
    files = sub.add_parser("close-files", help="run the close from its raw files")
    files.add_argument("--packages", required=True, help="folder of the monthly package CSVs")
    files.add_argument("--scopes", required=True, help="folder of the monthly scope workbooks")
    files.add_argument("--account-map", required=True, help="account map CSV")
    files.add_argument("--scope-labels", required=True, help="CSV with header: scope_name,label")
    files.add_argument("--ledger-csv", required=True, help="folder of the ledger exports, and of converted workbooks")
    files.add_argument("--ledger-workbooks", help="folder of ledger workbooks to convert first")
    for close in (run, files):
        close.add_argument("--out", required=True, help="folder that receives one folder per output")
        close.add_argument("--mode", type=int, default=0, help="0 both and reconciliation, 1 packages, 2 ledger")
        close.add_argument("--months", type=int, default=12, help="last month of the close")
        close.add_argument("--year", type=int, default=2020, help="reporting year")
    ingest = sub.add_parser("ingest", help="convert ledger workbooks that have no CSV yet")
    ingest.add_argument("--workbooks", required=True)
    ingest.add_argument("--csv", required=True)
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = close_session(f"closekit-{args.command}")
    if args.command in ("close", "close-files"):
        from closekit.plans.run import CloseInputs, run_close

        if args.command == "close":
            inputs = CloseInputs.from_folder(spark, args.tables)
        else:
            labels = spark.read.schema("scope_name string, label string").csv(args.scope_labels, header=True)
            inputs = CloseInputs.from_files(
                spark, args.packages, args.scopes, args.account_map, args.ledger_csv, labels, args.ledger_workbooks
            )
        result = run_close(spark, inputs, args.out, args.mode, args.months, args.year)
        for row in result.collect():
            print(f"{row['output']}: {row['rows']} rows")
    elif args.command == "ingest":
        from closekit.sources.workbooks import convert_workbooks

        for row in convert_workbooks(spark, args.workbooks, args.csv).collect():
            print(f"{row['file_name']} -> {row['csv_name']}")
    else:
        from closekit import jobs

        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
