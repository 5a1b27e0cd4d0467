"""What late trip files and messages change in the published reports."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostat.operators.cube import ride_count_cube
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir
from velostat.sources.report_csv import PLAN_THREADS

# Columns that order a report's rows, and reports of one row without a label.
ORDER_COLUMNS = {"season_num"}
UNLABELLED = {"hours_total"}


def report_figures(name: str, report: DataFrame) -> DataFrame:
    """A report's figures, one row each: report, row_label, figure, value."""
    columns = [c for c in report.columns if c not in ORDER_COLUMNS]
    label = None if name in UNLABELLED else columns.pop(0)
    figures = F.array(*(F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value")) for c in columns))
    row_label = F.lit(None) if label is None else F.col(label)
    return report.select(F.lit(name).alias("report"), row_label.cast("string").alias("row_label"), F.inline(figures))


def restated_figures(before: DataFrame, after: DataFrame, reports: dict[str, Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Every figure that differs between the reports on two states of the clean table, with both values.

    A figure is NULL where its report lacks the row. Rides are counted once per
    state, and all reports read these counts.
    """
    spark = before.sparkSession

    def figures(clean: DataFrame, value: str) -> DataFrame:
        cube = write_and_read(spark, ride_count_cube(clean), new_run_dir(spark, "restated_cube"))
        with ThreadPoolExecutor(PLAN_THREADS) as pool:
            each = list(pool.map(lambda report: report_figures(report[0], report[1](cube)), reports.items()))
        every = reduce(DataFrame.unionByName, each).withColumnRenamed("value", value)
        return write_and_read(spark, every, new_run_dir(spark, "restated_figures"))

    both = figures(before, "before").unionByName(figures(after, "after"), allowMissingColumns=True)
    # Each state gives a figure once, so the largest of its values is that one.
    both = both.groupBy("report", "row_label", "figure").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return both.where(~F.col("before").eqNullSafe(F.col("after")))
