"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm import decontamination, language_net, near_duplicates, packing, secret_scan
from velostat.llm.exprs import free_name
from velostat.llm.tokens import read_vocabulary
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir
from velostat.sources.tables import table_path


LEAST_SCORE = 0.4  # of a text's best language


def _with_row(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """docs with a key for each row, and that column's name.

    A doc_id may be NULL or repeated, so decisions on rows are joined back by
    their place: the file and the row in it. Only a table that wasn't read from
    files is stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        docs.select(place["row_index"]).schema
    except AnalysisException:
        docs = write_and_read(spark, docs, new_run_dir(spark, "corpus_rows"))
        place = docs.metadataColumn("_metadata")
    row = free_name(docs, "row_place")
    return docs.withColumn(row, F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row"))), row


def _stored(spark: SparkSession, decisions: DataFrame) -> DataFrame:
    """Decisions written to a table, so that Spark knows how small it is and leaves the texts where they are."""
    return write_and_read(spark, decisions, new_run_dir(spark, "corpus_decisions"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language: those without any letter, or of which no language has LEAST_SCORE."""
    net = language_net.train_on(docs, "text", "lang")
    if net is None:  # no document says its language, so there is nothing to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = language_net.predict_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), net)
    known = (F.col("lang_pred") != language_net.UNKNOWN) & (F.col("score") >= LEAST_SCORE)
    return predicted.where(known).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest doc_id, NULL being the largest."""
    rows, row = _with_row(spark, docs)
    classes = near_duplicates.near_duplicates(rows, row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(row).alias("row"))
    placed = _stored(spark, classes.join(rows.select(row, "doc_id"), row).select("class_id", order.alias("order")))
    first = placed.groupBy("class_id").agg(F.min("order").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    dropped = placed.join(first, "class_id").where("order != first").select(F.col("order.row").alias(row))
    return rows.join(_stored(spark, dropped), row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    rows, row = _with_row(spark, docs)
    leaks = decontamination.find_contaminated(rows, benchmark, row).select(row)
    return rows.join(_stored(spark, leaks), row, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with a mark in place of each credential in its text."""
    rows, row = _with_row(spark, docs)
    found = secret_scan.scan_secrets(rows.select(row, "doc_id", "source", "text"))
    secrets = free_name(rows, "secrets")
    found = _stored(spark, found.where(F.size("findings") > 0).select(row, F.col("findings").alias(secrets)))
    masked = rows.join(found, row, "left").withColumn("text", secret_scan.without_secrets(F.col("text"), F.col(secrets)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens: ids, and the doc_ids and lengths of the pieces in them."""
    return packing.sequences(packing.pack_documents(docs, ["doc_id"], read_vocabulary()), "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of data_dir, each stored before the next one."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, data_dir), new_run_dir(spark, f"corpus_{name}"))
    return docs
