"""The text operators applied to the tables of a data folder: documents, labels, pages, benchmark and embeddings.

Each takes ``(spark, data_dir)`` and returns a DataFrame over the whole table.
Files and tables that a job writes lie in a new folder under the session's
shared folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm import (
    decontamination,
    language_net,
    manifest,
    near_duplicates,
    ngram_scores,
    packing,
    quality_cascade,
    quality_classifier,
    secret_scan,
    shards,
    token_counts,
    vector_codes,
    warc_bundles,
)
from velostat.llm.tokens import read_vocabulary
from velostat.plans.io import write_and_read
from velostat.session import new_run_dir
from velostat.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents in random order into 16 shards of equal row counts; where each went."""
    documents = _table(spark, data_dir, "documents")
    size = lambda text: (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")
    folder = new_run_dir(spark, "shuffled_shards")
    stored = shards.write_shards(documents, folder, ["doc_id"], size(F.col("text")), 16)
    return stored.select(
        "record.doc_id",
        size(F.col("record.text")).alias("size"),
        F.crc32(F.coalesce("record.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, also one with its parts moved about, and the share they hold."""
    documents, benchmark = (_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contaminated(documents, benchmark)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the known forms, and all places."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = secret_scan.scan_secrets(documents, "text", "doc_id", "source")
    known = F.filter("findings", lambda x: x["kind"] != secret_scan.BARE)
    kind = lambda name: F.size(F.filter("findings", lambda x: x["kind"] == name)).cast("long")
    place = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    return found.select(
        "doc_id",
        kind("assign").alias("n_assign"),
        kind("access").alias("n_access"),
        kind("hex").alias("n_hex"),
        F.sha2(F.array_join(F.transform(known, place), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform("findings", place), ",").alias("spans"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document under a unigram model of all documents."""
    documents = _table(spark, data_dir, "documents")
    scores = token_counts.fit_scores(documents, "text", read_vocabulary())
    return documents.select("doc_id", token_counts.token_count(spark, F.col("text"), scores).alias("tokens"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page into WARC bundles, read them back and report each record."""
    folder = new_run_dir(spark, "page_archive")
    index = warc_bundles.write_bundles(_table(spark, data_dir, "pages"), folder)
    records = warc_bundles.read_records(index, folder)
    response = F.col("record_type") == "response"
    return records.select(
        "page_id",
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is under a language model of all documents."""
    return ngram_scores.score_documents(_table(spark, data_dir, "documents"), read_vocabulary())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a network trained on two thirds of them; the rest are held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    net = language_net.train_on(documents.where(~held_out), "text", "lang")
    predicted = language_net.predict_language(documents.select("doc_id", "text"), net)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document's words and lines, and whether it passes the quality rules.

    Documents of fewer than 50 words, or with more than half of their words in
    repeated 3-word windows, never pass.
    """
    judged = quality_cascade.judge_quality(_table(spark, data_dir, "documents").select("doc_id", "text"))
    counted = judged.select("doc_id", "kept", quality_cascade.text_counts(F.col("text")).alias("counts"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id", "counts.*", "kept"
    ).select("*", failed.alias("base_failed")).withColumn("kept", ~F.col("base_failed") & F.col("kept"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into sequences of at most 1024; where each piece went."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(documents, ["doc_id"], read_vocabulary()).drop("ids")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id of the documents nearly equal to it."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to 16 bytes; what that loses per vector and per label."""
    embeddings = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    codes, books = vector_codes.encode_vectors(embeddings)
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    # Stored, so that Spark knows its size and no label is too large to be joined.
    totals = write_and_read(spark, totals, new_run_dir(spark, "label_errors"))
    entries = ",".join(map(str, books.ravel().tolist()))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def check_documents(documents: DataFrame) -> DataFrame:
    """Hold the texts that were received against the manifest of the documents sent.

    documents has the columns of the documents table and received_text. A
    document is verified if its received text leads to the manifest's root.
    """
    leaf = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    rows = documents.select("doc_id", "lang", leaf("text").alias("leaf"), leaf("received_text").alias("received"))
    beside = F.array_join(F.transform("proof", lambda x: F.concat(x["before"], x["after"])), "")
    return (
        manifest.prove_rows(rows)
        .withColumn("folded_root", manifest.folded(F.col("received"), F.col("proof")))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            manifest.digest(beside).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one, learned from the labels of four documents in five; the rest are held out."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    model = quality_classifier.train_quality(documents, labels)
    scored = quality_classifier.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
