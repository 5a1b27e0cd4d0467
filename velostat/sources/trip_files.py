"""Loading the delivered monthly trip CSV files into typed raw trip rows.

The files arrive as text lines: ``(file_name, line_no, line)``. Parsing them
with Spark's own string functions (instead of the CSV reader) lets every line
be judged on its own: an invalid line is set aside with its file, line number
and the reason, and never stops or shifts the rest of the file.

A line is valid when it has exactly 13 fields, each timestamp is empty or a
real ``yyyy-MM-dd HH:mm:ss`` date-time, and each coordinate is empty or a
plain decimal number. Empty fields become NULL; other text is kept exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from velostat.schema import COORDINATE_COLUMNS, TIMESTAMP_COLUMNS, TRIP_COLUMNS, TRIP_LINE_SCHEMA, TRIP_SCHEMA
from velostat.session import complete_versions, next_version

HEADER = ",".join(TRIP_COLUMNS)
BYTE_ORDER_MARK = "\ufeff"

# One field, and the comma before it, of a line that begins with a comma: a double quote opens a quoted stretch,
# in which commas don't split, up to the next one or the end of the line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_DECIMAL_TEXT = r"^-?\d+(?:\.\d+)?\z"

PARSED_COLUMNS = TRIP_COLUMNS + ["file_name", "line_no"]
# Declared, as a file name of digits only would otherwise be read as a number.
LOADED_SCHEMA = StructType([*TRIP_SCHEMA, *TRIP_LINE_SCHEMA]).add("reason", StringType())
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _text_of(line: Column) -> Column:
    """The line without a trailing carriage return or a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, "^" + BYTE_ORDER_MARK, "")


def _fields(text: Column) -> Column:
    """The text between commas that lie outside double quotes."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def _unquote(field: Column) -> Column:
    """A wholly quoted field loses its quotes, and each doubled quote becomes one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Judge and parse every line; one row per line that is not blank or a header.

    Output columns: the 13 trip columns typed as in trips, ``file_name``,
    ``line_no``, ``line`` (kept only for invalid lines) and ``reason`` (NULL
    for a valid line). All of it is row-local, so it runs in the scan's stage.
    """
    text = _text_of(F.col("line"))
    staged = (
        lines.select("file_name", "line_no", "line", text.alias("_text"))
        .where((F.col("_text") != "") & (F.col("_text") != HEADER))
        .withColumn("_fields", F.transform(_fields(F.col("_text")), lambda x: F.nullif(_unquote(x), F.lit(""))))
    )
    n_fields = F.size("_fields")
    # With an odd number of quotes the line ends inside a quoted stretch, which may have taken in commas.
    unbalanced = (F.length("_text") - F.length(F.regexp_replace("_text", '"', ""))) % 2 == 1
    # An empty field is a NULL, quoted or not; all tests see the text without its quotes.
    fields = {c: F.get("_fields", F.lit(i)) for i, c in enumerate(TRIP_COLUMNS)}

    def timestamp(c: str) -> Column:
        return F.when(fields[c].rlike(_TIMESTAMP_TEXT), fields[c].try_cast("timestamp_ntz"))

    def coordinate(c: str) -> Column:
        return F.when(fields[c].rlike(_DECIMAL_TEXT), fields[c].try_cast("double"))

    miscounted = n_fields != len(TRIP_COLUMNS)
    reason = F.when(miscounted & unbalanced, F.lit("unbalanced quotes")).when(
        miscounted,
        F.format_string("expected %d fields, found %d", F.lit(len(TRIP_COLUMNS)), n_fields),
    )
    for c in TIMESTAMP_COLUMNS:
        reason = reason.when(fields[c].isNotNull() & timestamp(c).isNull(), F.lit(f"bad timestamp in {c}"))
    for c in COORDINATE_COLUMNS:
        reason = reason.when(fields[c].isNotNull() & coordinate(c).isNull(), F.lit(f"bad coordinate in {c}"))

    typed = {}
    for c in TRIP_COLUMNS:
        if c in TIMESTAMP_COLUMNS:
            typed[c] = timestamp(c)
        elif c in COORDINATE_COLUMNS:
            typed[c] = coordinate(c)
        else:
            typed[c] = fields[c]
    judged = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return judged.select(
        *[F.when(valid, typed[f.name]).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields],
        "file_name",
        "line_no",
        F.when(~valid, F.col("line")).alias("line"),
        "reason",
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed trip rows of the valid lines, with their file and line number."""
    return parsed.where(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    """Invalid lines with file, line number, raw text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_delivered_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read raw trip files as ``(file_name, line_no, line)`` rows.

    Large files are read in blocks by many tasks, compressed ones by one task
    each. A line's number is its place in its block after the lines of the
    file's earlier blocks. A line keeps a trailing carriage return, which
    parsing removes; a byte-order mark at the start of a file is not kept.
    """
    block = ["path", "block_start"]
    lines = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
        # Without gaps within a block, as one task reads it from start to end.
        F.monotonically_increasing_id().alias("row"),
    )
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy(*block)
        .agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
        .select(*block, "first_row", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"))
    )
    line_no = F.col("lines_before") + F.col("row") - F.col("first_row") + 1
    return lines.join(F.broadcast(blocks), block).select("file_name", line_no.alias("line_no"), "line")


def load_trip_files(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Parse delivered lines into the table at ``table``, loading each file exactly once.

    Every call adds one version folder, partitioned by file_name, with the valid
    rows and the quarantined lines side by side (``reason`` tells them apart).
    A version counts only once its job has finished, so a stopped load leaves
    nothing behind in the table, and the next call loads its files. Files that
    the table has are skipped. File names are compared on the executors.
    """
    if complete_versions(spark, table):
        lines = lines.join(read_loaded(spark, table).select("file_name").distinct(), "file_name", "left_anti")
    parsed = parse_trip_lines(lines).sortWithinPartitions("file_name")
    parsed.write.partitionBy("file_name").parquet(next_version(spark, table))
    return read_loaded(spark, table)


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The loader's table: parsed columns of every loaded line, valid or not."""
    stored = spark.read.schema(LOADED_SCHEMA)
    parts = [stored.parquet(version) for version in complete_versions(spark, table)]
    return reduce(DataFrame.unionByName, parts).select(*LOADED_SCHEMA.fieldNames())
