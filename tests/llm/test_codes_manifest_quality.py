"""Vector codes, manifests and quality scores against plain Python, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F

from velostat.llm import jobs, manifest, quality_classifier, vector_codes

NAN, INF = float("nan"), float("inf")


def plain_codes(rows: list[tuple], parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[dict, np.ndarray]:
    """Code and error by id, and the codebooks, with every part held against every entry."""
    kept = sorted((i, v) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([[math.floor(256 * x) for x in v] for _, v in kept]).reshape(len(kept), parts, -1)
    books = whole[:entries].swapaxes(0, 1).copy()
    for step in range(rounds + 1):
        far = np.array([np.square(whole[:, p, None] - books[p]).sum(axis=2) for p in range(parts)])
        codes = far.argmin(axis=2)
        if step < rounds:
            for p in range(parts):
                for e in set(codes[p].tolist()):
                    books[p, e] = np.floor_divide(whole[codes[p] == e, p].sum(axis=0), (codes[p] == e).sum())
    return {i: (bytes(codes[:, n].tolist()), int(far.min(axis=2)[:, n].sum())) for n, (i, _) in enumerate(kept)}, books


def test_nearest_entries_like_a_full_search():
    rng = np.random.default_rng(1)
    for entries, width, spread in ((64, 4, 50), (64, 2, 2), (5, 1, 3), (1, 3, 9)):  # few values make many ties
        points, book = rng.integers(-spread, spread, (700, width)), rng.integers(-spread, spread, (entries, width))
        far = np.square(points[:, None] - book).sum(axis=2)
        for own in (np.zeros(700, int), rng.integers(0, entries, 700), far.argmin(axis=1)):
            found, least = vector_codes.nearest_entries(points, own, book)
            assert (found == far.argmin(axis=1)).all() and (least == far.min(axis=1)).all()


def test_vector_codes_like_plain_k_means(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(0, 0.2, 32) + i % 3).round(3).tolist()) for i in range(150)]
    rows += [(200, None), (201, []), (202, [None] * 32), (203, [NAN] * 32), (204, [INF] + [0.0] * 31), (-5, [-INF] * 32), (205, [0.5] * 32)]
    df = spark.createDataFrame([(i, v, "x", i) for i, v in rows], "vec_id long, embedding array<double>, code string, vector int")
    codes, books = vector_codes.encode_vectors(df)
    want, want_books = plain_codes(rows)
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == want and (books == want_books).all()
    assert set(codes.columns) == {"vec_id", "vector", "code", "error"}
    few = df.where("vec_id between 3 and 7").unionByName(df.where("vec_id = 3"))  # fewer rows than entries, one repeated
    codes, books = vector_codes.encode_vectors(few)
    assert codes.count() == 6 and codes.agg(F.sum("error")).first()[0] == 0
    codes, books = vector_codes.encode_vectors(df.limit(0))
    assert codes.count() == 0 and books.size == 0


def test_embedding_codes_columns(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.2, 64).round(3).tolist(), None if i % 5 == 0 else i % 3) for i in range(90)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = plain_codes([r[:2] for r in rows])
    totals = {label: sum(want[i][1] for i, _, own in rows if own == label) for label in (None, 0, 1, 2)}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    found = {tuple(r) for r in jobs.embedding_codes(spark, str(tmp_path)).collect()}
    assert found == {(i, want[i][0].hex(), want[i][1], totals[label], digest) for i, _, label in rows}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[str], fanout: int = 8) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of some nodes, and what lies before and after each one on the way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                beside = ("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i))
                for leaf in owners[i]:
                    paths[leaf].append(beside)
        owners = [[leaf for i in run for leaf in owners[i]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def plain_checks(rows: list[tuple]) -> list[tuple]:
    """What check_documents returns for (doc_id, source, lang, n_chars, text, received_text)."""
    place = lambda r: ((r[2] is not None, (r[2] or "").encode()), (r[0] is not None, r[0] or 0), plain_leaf(*r[:5]))
    groups = [list(g) for _, g in groupby(sorted(rows, key=place), lambda r: r[2])]
    trees = [plain_tree([plain_leaf(*r[:5]) for r in g]) for g in groups]
    root, upper = plain_tree([top for top, _ in trees])
    out = []
    for group, (subroot, paths), rest in zip(groups, trees, upper):
        for row, path in zip(group, paths):
            node = plain_leaf(*row[:4], row[5])
            for before, after in path + rest:
                node = sha(before + node + after)
            out.append((row[0], plain_leaf(*row[:5]), subroot, root, sha("".join(b + a for b, a in path + rest)), node, node == root))
    return out


def test_manifest_like_a_plain_tree(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, received_text string"
    random.seed(3)
    langs = ["en"] * 70 + ["de"] * 9 + ["fr", None, None, "zz", "É"]  # groups of one row, and a run of one node
    rows = [(i, "s", lang, i % 7, f"Text {i}", f"text {i}" if i % 3 == 0 else f"Text {i}") for i, lang in enumerate(langs)]
    rows += [(5, None, "de", None, None, None), (5, None, "de", None, None, None), (None, "s", "en", 1, "", ""), (None, None, None, None, "é𝒳" * 4000, "")]
    random.shuffle(rows)
    for some in (rows, rows[:1], [r for r in rows if r[2] == "en"]):
        found = jobs.check_documents(spark.createDataFrame(some, schema)).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_checks(some)))
    assert jobs.check_documents(spark.createDataFrame([], schema)).count() == 0


def test_manifest_keeps_other_columns(spark):
    df = spark.range(20).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("lang"), F.lit("own").alias("tree"), F.lit("own").alias("slot_0"), F.lit(1).alias("root"),
        manifest.row_digest(F.col("id")).alias("leaf"),
    )
    proved = manifest.prove_rows(df, fanout=3).withColumn("top", manifest.folded(F.col("leaf"), F.col("proof")))
    assert proved.where("top = root and tree = 'own' and slot_0 = 'own'").count() == 20
    assert proved.select("root").distinct().collect()[0][0] == plain_tree([plain_leaf(i) for i in range(20)], 3)[0]


def invented_texts(count: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up texts: good ones are plain words, bad ones have symbols, capitals or each word many times."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("ab de fi go ku lo mi nu re sa to".split()) for _ in range(rng.randint(1, 4)))
    spoil = [lambda w: w + rng.choice(["$$$", "###"]), lambda w: w.upper() + "!!", lambda w: " ".join([w] * 6)]
    rows = []
    for i in range(count):
        words, kind = [word() for _ in range(rng.randint(8, 60))], i % 6
        rows.append((seed * 1000 + i, " ".join(map(spoil[kind], words)) if kind < 3 else " ".join(words), int(kind >= 3)))
    return rows


def test_quality_is_told_on_held_out_texts(spark):
    schema = "doc_id long, text string, quality int"
    labelled = invented_texts(240, 1) + [(1, None, 1), (2, "", 0), (3, "x", None), (4, "y", 7), (None, "z", 1)]
    table = spark.createDataFrame(labelled, schema)
    model = quality_classifier.train_quality(table.drop("quality"), table.drop("text"))
    others = spark.createDataFrame([(i, t, q, "x") for i, t, q in invented_texts(120, 2)], f"{schema}, score string")
    found = quality_classifier.score_quality(others, model).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in found) >= 114
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("\U0001d4b3" * 700_000,), ("ab " * 700_000,)], "text string")
    scores = [r.score for r in quality_classifier.score_quality(odd, model).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]
    nothing = quality_classifier.train_quality(table, table.drop("text").where("quality = 1"))
    assert nothing is None and quality_classifier.score_quality(others, nothing).where("score = 0.5").count() == 120


def test_ratios_and_multipliers():
    good, bad = np.array([3, 0, 1]), np.array([0, 0, 4])
    assert np.allclose(quality_classifier.log_count_ratios(good, bad), np.log(np.array([4, 1, 2]) / 7 / (np.array([1, 1, 5]) / 7)))
    rng = np.random.default_rng(6)
    rows = [np.flatnonzero(rng.random(30) < 0.3) for _ in range(60)]
    sides, ratios = rng.random(60) < 0.5, rng.normal(0, 1, 30)
    weights, offset, multipliers = quality_classifier.dual_coordinate_descent(rows, sides, ratios, rounds=3000)
    # At the best solution the primal and the dual value are equal.
    y = np.where(sides, 1, -1)
    x = np.array([np.append(np.where(np.isin(np.arange(30), r), ratios, 0) / (np.linalg.norm(ratios[r]) or 1), 1) for r in rows])
    w = np.append(weights, offset)
    assert np.allclose(w, (multipliers * y) @ x)
    primal = w @ w / 2 + np.maximum(0, 1 - y * (x @ w)).sum()
    assert abs(primal - (multipliers.sum() - w @ w / 2)) < 1e-3 * primal


def test_long_texts_have_all_their_features():
    text = "".join(random.Random(1).choice("abcdefgh ") for _ in range(5000))
    whole = quality_classifier.features(text)
    block, quality_classifier.BLOCK = quality_classifier.BLOCK, 700
    try:
        assert (quality_classifier.features(text) == whole).all()
    finally:
        quality_classifier.BLOCK = block
