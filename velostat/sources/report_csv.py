"""Writing reports as CSV: one ordered file with a header per report.

``export_reports`` writes any number of reports in a single Spark job. Each
report's rows become CSV lines with Spark's own ``to_csv`` formatter, numbered
in the report's sorted order; the lines of all reports are then shuffled by
report name, so one task writes each report's file, header first. One job
means one commit: either every file of the export is there or none is.
"""

from __future__ import annotations

import csv
import io
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Formatting of a CSV line: label padding is kept and NULL is an empty field.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": ""}
REPORT_COLUMN = "report"
# Threads that build report plans at once. Building a plan is many small calls
# from Python to Spark's JVM; the plans are independent, and Spark serves each
# Python thread on a JVM thread of its own, so their calls overlap.
PLAN_THREADS = 8


def _scale_of(name: str) -> int | None:
    """Decimal places of a metric column, so a CSV keeps trailing zeros (79.30)."""
    if "percentage" in name:
        return 2
    if "avg" in name or name == "average" or "hours" in name:
        return 1
    return None


def fixed_scale(report: DataFrame) -> DataFrame:
    """Cast each double metric to a decimal of its report scale; other columns stay."""
    cols = []
    for f in report.schema.fields:
        scale = _scale_of(f.name) if isinstance(f.dataType, T.DoubleType) else None
        cols.append(F.col(f.name).cast(T.DecimalType(20, scale)).alias(f.name) if scale else F.col(f.name))
    return report.select(*cols)


def _as_line(columns: list[Column]) -> Column:
    return F.to_csv(F.struct(*columns), CSV_OPTIONS)


def header_line(columns: list[str]) -> str:
    """The CSV header of a report: its column names, quoted where CSV needs it."""
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(columns)
    return out.getvalue()


def csv_body(name: str, report: DataFrame) -> DataFrame:
    """A sorted report's rows as ``(report, seq, line)`` CSV lines.

    A sort leaves its rows in partitions that follow the sort order, and
    ``monotonically_increasing_id`` numbers rows in partition order, so seq
    keeps the report's order through the shuffle that follows.
    """
    return report.select(
        F.lit(name).alias(REPORT_COLUMN),
        F.monotonically_increasing_id().alias("seq"),
        _as_line([F.col(c) for c in report.columns]).alias("line"),
    )


LINE_SCHEMA = T.StructType(
    [
        T.StructField(REPORT_COLUMN, T.StringType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("line", T.StringType(), True),
    ]
)


def export_reports(reports: dict[str, DataFrame], path: str, mode: str = "errorifexists") -> None:
    """Write each small, sorted report as one CSV file under ``path/report=<name>/``.

    The headers form one small table of their own (seq -1, so they sort first).
    Reports are a few dozen rows each; all their lines meet in one shuffle,
    partitioned by report, and each task writes its reports' files in seq order.
    """
    if not reports:
        return

    def lines_of(item: tuple[str, DataFrame]) -> tuple[tuple, DataFrame]:
        name, df = item
        fixed = fixed_scale(df)
        return (name, -1, header_line(fixed.columns)), csv_body(name, fixed)

    with ThreadPoolExecutor(PLAN_THREADS) as pool:
        built = list(pool.map(lines_of, reports.items()))
    spark = built[0][1].sparkSession
    headers = spark.createDataFrame([header for header, _ in built], LINE_SCHEMA)
    bodies = [body for _, body in built]
    lines = reduce(DataFrame.unionByName, bodies, headers)
    (
        lines.repartition(REPORT_COLUMN)
        .sortWithinPartitions(REPORT_COLUMN, "seq")
        .select("line", REPORT_COLUMN)
        .write.mode(mode)
        .partitionBy(REPORT_COLUMN)
        .text(path)
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report's folder read back as text columns, blanks kept."""
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def written_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per written report: its name, its file and the data rows in the file."""
    return (
        spark.read.text(path)
        .groupBy(F.col(REPORT_COLUMN), F.col("_metadata.file_path").alias("file"))
        .agg((F.count(F.lit(1)) - 1).alias("rows"))
    )
