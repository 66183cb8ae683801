"""The close run month by month, resumable after a stop.

Each step closes one month m: it reads month m's package lines, computes
its YTD balances Y(m, ·), takes Y(m−1, ·) from the state kept by the step
before, and writes month m's movements. The state folder holds, per
finished month, its YTD balances and a completion marker, so a run that
stops between months resumes after the last finished month, and rerunning a
finished month replaces that month's rows and reopens the later months.

Writes per step, in order: the month's YTD balances
(``<state>/ytd/month=m``), its movements (``<output>/month=m``, computed
from the written balances, so the month's lines are read once), then its
marker (``<state>/done/month=m``). A stop before the marker leaves the month
unfinished; its rerun overwrites both, so no month appears twice.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit.functions.amounts import MONEY_SQL, round_cents_sql
from closekit.functions.dates import period_start_sql
from closekit.operators.movements import month_pairs, ytd_balances
from closekit.operators.packages import zero_opening_period
from closekit.plans.close import DEFAULT_YEAR, OPENING_PERIOD, dimensions_fit, scoped_packages
from closekit.schemas import CLOSE_KEY, MOVEMENT_COLUMNS


# Error conditions of a folder that has not been written yet.
_NOT_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in _NOT_WRITTEN:
            return None
        raise


def _markers(spark: SparkSession, state: str) -> dict[int, tuple[str, str]]:
    """Per month closed so far: its run, and the run of the month before that it built on."""
    done = _read_or_none(spark, f"{state}/done")
    return {} if done is None else {r["month"]: (r["run"], r["built_on"]) for r in done.collect()}


def finished_months(spark: SparkSession, state: str) -> list[int]:
    """Months 1, 2, ... that are closed and up to date.

    A month that was closed before its predecessor was closed anew has an
    outdated baseline, so it and all later months count as open again.
    """
    markers, months, run = _markers(spark, state), [], ""
    while (month := len(months) + 1) in markers and markers[month][1] == run:
        run = markers[month][0]
        months.append(month)
    return months


def month_movements(
    current_ytd: DataFrame,
    previous_ytd: DataFrame | None,
    month: int,
    year: int,
) -> DataFrame:
    """Movements of ``month`` from its YTD balances and the previous month's.

    Both hold (month, key..., ytd); ``previous_ytd`` is None in the first
    month. One aggregation: the previous balances enter as the prior side.
    """
    rows = current_ytd.selectExpr("month", *CLOSE_KEY, "ytd AS p_amount")
    if previous_ytd is not None:
        rows = rows.unionByName(previous_ytd.selectExpr("month", *CLOSE_KEY, "ytd AS p_amount"))
    pairs = month_pairs(rows, CLOSE_KEY, last_month=month, first_month=month)
    moves = pairs.selectExpr(
        *CLOSE_KEY,
        f"{period_start_sql(year, 'month')} AS pe",
        f"{round_cents_sql(f'CAST(coalesce(cur, 0) - coalesce(prev, 0) AS {MONEY_SQL})')} AS p_amount",
    ).where("p_amount <> 0")
    return moves.select(*MOVEMENT_COLUMNS)


def close_month(
    spark: SparkSession,
    packages: DataFrame,
    scopes: DataFrame,
    labels: DataFrame,
    month: int,
    state: str,
    output: str,
    year: int = DEFAULT_YEAR,
    zeroed_period: date | None = None,
    small: bool | None = None,
) -> None:
    """Close one month from its package lines and the previous month's kept YTD."""
    zeroed_period = OPENING_PERIOD if zeroed_period is None else zeroed_period
    rows = scoped_packages(
        packages.where(f"month = {month}"), scopes.where(f"month = {month}"), labels, max_months=month,
        small=small,
    )
    current = zero_opening_period(rows, year, zeroed_period)
    balances = ytd_balances(current, CLOSE_KEY)
    balances.drop("month").write.mode("overwrite").parquet(f"{state}/ytd/month={month}")
    ytd = _kept_ytd(spark, state, month)
    if ytd is None:  # a month without lines leaves nothing to read back
        ytd = balances
    previous = _kept_ytd(spark, state, month - 1) if month > 1 else None
    month_movements(ytd, previous, month, year).write.mode("overwrite").parquet(f"{output}/month={month}")
    built_on = _markers(spark, state)[month - 1][0] if month > 1 else ""
    marker = spark.range(1).selectExpr("uuid() AS run", f"'{built_on}' AS built_on")
    marker.write.mode("overwrite").parquet(f"{state}/done/month={month}")


def _kept_ytd(spark: SparkSession, state: str, month: int) -> DataFrame | None:
    """The YTD balances kept for ``month``, with the month as a column; None if never written."""
    kept = _read_or_none(spark, f"{state}/ytd/month={month}")
    return None if kept is None else kept.withColumn("month", F.lit(month))


def run_months(
    spark: SparkSession,
    packages: DataFrame,
    scopes: DataFrame,
    labels: DataFrame,
    state: str,
    output: str,
    last_month: int = 12,
    year: int = DEFAULT_YEAR,
    zeroed_period: date | None = None,
) -> DataFrame:
    """Close every month after the last finished one, up to ``last_month``; return all movements."""
    done = finished_months(spark, state)
    small = dimensions_fit(scopes, labels)
    # the month is read from the file name, so only a filter on that name reaches the scan
    files: dict[int, list[str]] = {}
    for row in packages.select("month", "source_file").where("month IS NOT NULL").distinct().collect():
        files.setdefault(row["month"], []).append(row["source_file"])
    for month in range(len(done) + 1, last_month + 1):
        lines = packages.where(F.col("source_file").isin(files.get(month, [])))
        close_month(spark, lines, scopes, labels, month, state, output, year, zeroed_period, small)
    return read_movements(spark, output)


def read_movements(spark: SparkSession, output: str) -> DataFrame:
    """All months' movements written so far."""
    return spark.read.parquet(output).select(*MOVEMENT_COLUMNS)
