"""Near duplicates, benchmark passages and the whole pipeline, on small made-up texts."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from velostat.llm import decontamination, near_duplicates
from velostat.llm.shingles import WordHashes, shingle_hashes, word_hashes
from velostat.operators.components import connected_components


def _text(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(words)]


def test_copies_share_a_class(spark):
    rng = random.Random(4)
    base, other = _text(rng, 200), _text(rng, 200)
    edited = [[*base[:i], "new", *base[i + 1 :]] for i in range(0, 200, 5)]
    texts = [base, base, *edited, other, other[:100] + base[:100], ["hello"], ["Hello!"], [], []]
    rows = [(100 + i, " ".join(t)) for i, t in enumerate(texts)] + [(None, None), (500, None)]
    df = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(df).collect()}
    assert len(found) == len(rows)
    assert {found[100 + i] for i in range(42)} == {100}
    assert found[142] == 142 and found[143] == 143
    assert found[145] == 144
    assert found[147] == found[500] == 146
    assert near_duplicates.near_duplicates(df.limit(0)).count() == 0


def test_few_pairs_at_the_threshold_share_no_band():
    missed = (1 - 0.8**near_duplicates.ROWS) ** near_duplicates.BANDS
    assert missed < 0.005


def test_classes_of_texts_edited_by_different_amounts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 20_000)  # several blocks in a bucket
    rng = random.Random(8)
    base = _text(rng, 150)
    others = [_text(rng, 150) for _ in range(3)]
    texts = []
    for i in range(200):
        start, words = rng.randrange(150), rng.randrange(90)
        texts.append([rng.choice(others)[k] if 0 <= k - start < words else w for k, w in enumerate(base)])
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(df).collect()}

    sets = near_duplicates.Weights(*near_duplicates.word_weights(df, "text"))
    sets = [sets.of(" ".join(t)) for t in texts]
    expected = list(range(200))
    for i in range(200):
        for j in range(i):
            if expected[i] != expected[j] and near_duplicates.weighted_jaccard(sets[i], sets[j]) >= 0.8:
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    assert 10 < len(set(expected)) < 190
    assert found == dict(enumerate(expected))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a int, b int")).collect())
    assert found == {i: 0 if i < 100 else 100 for i in [*range(61), *range(100, 160)]}


def test_tiling_equals_comparing_all_runs():
    def by_hand(a: list[str], b: list[str]) -> int:
        marks = [0] * len(a), [0] * len(b)
        while True:
            runs = []
            for i in range(len(a)):
                for j in range(len(b)):
                    n = 0
                    while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and not marks[0][i + n] + marks[1][j + n]:
                        n += 1
                    runs.append((n, i, j))
            n = max(runs)[0]
            if n < 5:
                return sum(marks[0])
            for _, i, j in (r for r in runs if r[0] == n):
                if not any(marks[0][i : i + n]) and not any(marks[1][j : j + n]):
                    marks[0][i : i + n] = marks[1][j : j + n] = [1] * n

    rng, known = random.Random(1), decontamination.WordHashes()
    seeds = lambda words: decontamination.shingle_hashes(decontamination.word_hashes(" ".join(words), known), 5)
    for _ in range(150):
        a, b = rng.choices("abc", k=rng.randint(5, 25)), rng.choices("abc", k=rng.randint(5, 40))
        own = seeds(b)
        assert decontamination.tile(seeds(a), decontamination.np.arange(len(own)), own) == by_hand(a, b)


def test_an_item_in_one_piece_is_found_at_once(monkeypatch):
    item = shingle_hashes(np.arange(1, 41, dtype=np.uint64), 5)
    lengths, runs = [], decontamination._Rolling.runs
    monkeypatch.setattr(decontamination._Rolling, "runs", lambda self, length: lengths.append(length) or runs(self, length))
    assert decontamination.tile(item, np.arange(len(item)) + 7, item) == 40
    assert set(lengths) == {len(item)}


def test_passages_are_found_whole_and_reordered(spark):
    rng = random.Random(2)
    item, noise = _text(rng, 40), _text(rng, 300)
    texts = {
        1: noise + item + noise,
        2: item[20:] + noise + item[:20],
        3: item[:20] + noise,
        4: noise,
        5: [],
        6: [w.upper() + "," for w in item],
    }
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(7, None)], "doc_id int, text string")
    items = [(1, " ".join(item)), (2, "too short"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.find_contaminated(docs, benchmark)
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in found.collect()) == [(i, 1, 1.0) for i in (1, 2, 6)]
    assert decontamination.find_contaminated(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_contaminated(docs.limit(0), benchmark).count() == 0


def test_words_are_the_same_in_ascii_and_other_text():
    letters = "".join(f"aB{c}1_{c}{c}c " for c in map(chr, range(128)))
    for text in (letters, letters + "\u00e9", "\u00c9t\u00e9\u2014\u00e0\u3000\u0130x", "", None):
        hashes = [xxhash.xxh3_64_intdigest(w) for w in re.findall(r"\w+", (text or "").lower())]
        assert word_hashes(text, WordHashes()).tolist() == hashes


def test_short_texts_are_searched_for_seeds_together(monkeypatch):
    rng, calls = random.Random(5), []
    texts = [" ".join(_text(rng, rng.choice([0, 1, 4, 5, 6, 30]))) for _ in range(500)] + [None, "", " ".join(_text(rng, 70_000)), "a b c d e"]
    alone = [shingle_hashes(word_hashes(t, WordHashes()), 5).view(np.int64).tolist() for t in texts]
    monkeypatch.setattr(decontamination, "shingle_hashes", lambda *x: calls.append(1) or shingle_hashes(*x))
    batch = pa.RecordBatch.from_pydict({"id": range(len(texts)), "text": texts})
    names = ["id", "words", "places", "seeds"]
    found = pa.Table.from_batches(decontamination._seeds(5, None, "text", names)([batch])).to_pydict()
    # No seed runs from one text into the next, and texts without any are there too.
    assert found["id"] == [*range(len(texts))] and found["seeds"] == alone
    assert found["places"] == [[*range(len(x))] for x in alone]
    assert found["words"] == [len((t or "").split()) for t in texts]
    assert len(calls) < 5


def test_items_with_a_common_phrase_are_found_by_the_rest(spark):
    rng = random.Random(4)
    phrase = _text(rng, 9)
    items = [_text(rng, n) + phrase + _text(rng, n) for n in (0, 1, 3, 8, 20, 40)]
    # Documents with the phrase alone, and with the first part of an item that is just long enough or just too short.
    texts = [_text(rng, 20) + phrase for _ in range(40)]
    texts += [item[: math.ceil(len(item) * 0.8) - less] + _text(rng, 10) for item in items for less in (0, 1)]
    texts += [phrase + item[:-1] + phrase for item in items]
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{key} int, text string")
    found = decontamination.find_contaminated(table(texts, "doc_id"), table(items, "item_id"))
    holds = lambda text, item: any(text[i : i + 5] == item[j : j + 5] for i in range(len(text)) for j in range(len(item) - 4))
    hashed = lambda words: shingle_hashes(word_hashes(" ".join(words), WordHashes()), 5)
    wanted = []
    for d, text in enumerate(texts):
        seeds = hashed(text)
        for i, item in enumerate(items):
            if holds(text, item) and decontamination.tile(hashed(item), np.arange(len(seeds)), seeds) >= 0.8 * len(item):
                wanted.append((d, i))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == wanted and len(wanted) > len(items)


def test_the_pipeline_keeps_clean_documents(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{root}/sf0.001")
    kept = {i for r in packed.select("doc_ids").collect() for i in r.doc_ids}
    assert kept <= {r.doc_id for r in docs.collect()} and len(kept) > 0.8 * docs.count()


@pytest.fixture
def documents(spark):
    schema = "doc_id long, source string, text string, n_chars long"
    return lambda rows: spark.createDataFrame([(i, "s", t, len(t)) for i, t in rows], schema)


def test_documents_without_any_language_label_stay(spark):
    rows = [(1, "a clean text", None), (2, "日本語", None), (3, "12 + 3", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_texts_in_no_language_go_and_other_columns_stay(spark):
    rng = random.Random(8)
    alphabets = {"a": "abcdefg", "b": "αβγδεζη", "c": "бвгджзи", "d": "אבגדהוז"}  # made-up languages
    text = lambda lang, words: " ".join("".join(rng.choices(alphabets[lang], k=4)) for _ in range(words))
    rows = [(i, text(lang, 60), lang, "own", i) for i, lang in enumerate(list(alphabets) * 15)]
    mixed = "".join(text(lang, 500)[:n] for lang, n in zip(alphabets, (2048, 1138, 1138, 1138)))
    rows += [(100, mixed, "a", "own", 1), (101, "12 + 3", "a", "own", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, lang_pred string, score int")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows[:60]


def test_one_of_each_group_stays_with_repeated_and_null_ids(spark, documents):
    rng = random.Random(5)
    a, b, c, d = (" ".join(_text(rng, 60)) for _ in range(4))
    docs = documents([(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (1, d), (3, d), (0, c)])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, None), (c, 0), (d, 1)])


def test_leaks_go_and_clean_texts_stay_with_repeated_and_null_ids(spark, documents, tmp_path):
    rng = random.Random(6)
    item, clean = " ".join(_text(rng, 40)), " ".join(_text(rng, 60))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(1, item), (1, clean), (None, item), (None, clean), (2, item), (2, item)])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted((r.text, r.doc_id or 0) for r in kept.collect()) == [(clean, 0), (clean, 1)]


def test_secrets_are_masked_in_their_own_row_with_repeated_and_null_ids(spark, documents):
    secret = "password=" + "abcdefgh12"  # made up for this test
    clean = "nothing to hide in this text"
    docs = documents([(1, secret), (1, clean), (1, f"my {secret}"), (None, secret), (None, clean)])
    docs = docs.withColumns({"findings": F.lit(1), "secrets": F.lit(2)})
    found = corpus_pipeline.mask_secrets(spark, docs, "").where("findings = 1 and secrets = 2").collect()
    masked = "[secret]"
    expected = [(1, masked), (1, clean), (1, f"my {masked}"), (None, masked), (None, clean)]
    without_name = lambda t: t.replace("password=", "")
    assert sorted((str(r.doc_id), without_name(r.text)) for r in found) == sorted((str(i), t) for i, t in expected)
    assert all(r.n_chars == len(r.text) for r in found)
