"""Shuffled shards, WARC bundles and packed sequences, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velostat.llm import packing, shards, warc_bundles
from velostat.llm.tokens import read_vocabulary
from velostat.session import new_run_dir


def test_shards_hold_every_row_once_in_equal_counts(spark):
    # Clashing column names, NULL keys, repeated rows and NULL texts are all kept.
    rows = [(i % 90 or None, None if i % 7 == 0 else "x" * i, i) for i in range(203)]
    df = spark.createDataFrame(rows, "doc_id int, shard string, slot int")
    out = shards.write_shards(df, new_run_dir(spark, "t"), ["doc_id"], F.lit(10), shards=8, bucket_bytes=100)
    found = out.select("shard", "slot", "record.*").toDF("s", "n", "doc_id", "shard", "slot").collect()
    assert sorted(((r[2], r[3], r[4]) for r in found), key=str) == sorted(rows, key=str)
    slots = {s: sorted(r.n for r in found if r.s == s) for s in range(8)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} == {25, 26}


def test_shards_change_with_the_seed_and_take_an_empty_table(spark):
    df = spark.range(100).withColumnRenamed("id", "doc_id")
    order = lambda seed: [
        r[0]
        for r in shards.write_shards(df, new_run_dir(spark, "t"), ["doc_id"], F.lit(1), 4, seed)
        .orderBy("shard", "slot")
        .select("record.doc_id")
        .collect()
    ]
    assert order(1) == order(1) != order(2)
    assert order(1) != sorted(order(1))
    assert shards.write_shards(df.limit(0), new_run_dir(spark, "t"), ["doc_id"], F.lit(1)).count() == 0


def test_rows_of_one_key_are_spread_over_all_shards(spark):
    df = spark.range(600).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.col("id").alias("row_number"))
    out = shards.write_shards(df, new_run_dir(spark, "t"), ["doc_id"], F.lit(10), shards=8, bucket_bytes=100)
    assert sorted(r[0] for r in out.select("record.row_number").collect()) == list(range(600))
    without_id = {r.shard: r["count"] for r in out.where("record.doc_id IS NULL").groupBy("shard").count().collect()}
    assert len(without_id) == 8 and max(without_id.values()) < 50


def test_archive_round_trip(spark):
    copy = "<p>" + "é" * 80
    rows = [(5, "http://a", copy), (2, None, copy), (9, "http://b\r\nX: y", copy), (3, "u", "short"), (4, "u", "short")]
    rows += [(7, "u", None), (8, "u", ""), (1, "u", "WARC/1.1\r\n\r\n" * 40)]
    folder = new_run_dir(spark, "t")
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    index = warc_bundles.write_bundles(pages, folder, frame_bytes=300)
    found = {r.page_id: r for r in warc_bundles.read_records(index, folder).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        payload, record = (html or "").encode(), found[page]
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert record.payload_bytes == len(payload)
        assert record.refers_to == (2 if page in (5, 9) else None)
        assert record.payload == (None if page in (5, 9) else payload)
    one = warc_bundles.read_records(index.where("page_id = 3"), folder)
    assert 3 in [r.page_id for r in one.collect()]
    assert warc_bundles.write_bundles(pages.limit(0), new_run_dir(spark, "t")).count() == 0


def test_every_document_is_packed_and_can_be_put_together_again(spark):
    words = "one two three four five six seven eight nine ten".split()
    texts = [" ".join(words[i % 10 :] * (i % 23)) for i in range(300)] + ["", None, "a b" * 2000, "<|endoftext|>", "a <|endoftext|> b"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    vocabulary = read_vocabulary()
    packed = packing.pack_documents(spark.createDataFrame(rows, "doc_id int, text string"), ["doc_id"], vocabulary, size=64)
    found = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    for doc_id, text in enumerate(texts):
        pieces = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.piece)
        if doc_id == 3:
            pieces = pieces[::2]
        ids = [int(x) for r in pieces for x in np.frombuffer(r.ids, "<u2")]
        assert ids == encode(text or "") + [2]
        assert all(r.length == 64 for r in pieces[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.frombuffer(r.ids, "<u2").astype("<u4").tobytes()) for r in pieces)
    in_sequence = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == in_sequence.get(r.sequence_id, 0)
        in_sequence[r.sequence_id] = r.offset + r.length
    assert max(in_sequence.values()) <= 64
    assert len(in_sequence) <= sum(r.length for r in found) / 64 * 1.05 + 1
    whole = {(r.sequence_id, r.offset): [int(x) for x in np.frombuffer(r.ids, "<u2")] for r in found}
    for r in packing.sequences(packed, "doc_id").collect():
        assert r.ids == [x for place in sorted(whole) if place[0] == r.sequence_id for x in whole[place]]
        assert sum(r.lengths) == len(r.ids) == in_sequence.pop(r.sequence_id) and len(r.doc_ids) == len(r.lengths)
    assert not in_sequence


@pytest.mark.parametrize("seed", range(5))
def test_plans_use_each_length_as_often_as_it_occurs(seed):
    rng = np.random.default_rng(seed)
    counts = np.append(0, rng.integers(0, 50, 100) * (rng.random(100) < 0.5))
    used = np.zeros(101, int)
    for pattern, times in packing.packing_plan(counts, 100):
        assert sum(pattern) <= 100 and times > 0
        np.add.at(used, list(pattern), times)
    assert (used == counts).all()
