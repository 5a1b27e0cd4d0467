"""Secrets, quality, language, tokens and scores against plain Python, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velostat.llm import language_net, ngram_scores, quality_cascade, secret_scan, token_counts
from velostat.llm.tokens import END_OF_TEXT, SPLIT, Encoder, encoder, read_vocabulary

ODD = [None, "", " ", "\n\n", "a", "ß𝒳 é", "1234 5678", "a b c a b c a b", "x\ny\nx\n \nx", "#$% | <b>", "w " * 3000]

# Credentials made up for this test.
KEY, HEX, BARE = "AKIA" + "ABCD1234EFGH5678", "0f" * 20, "Zx9Zx9Zx9Zx9Zx9Zx9Zx9"


def test_secrets_by_owner_and_place(spark):
    texts = [f"𝒳é {KEY} and Token = 'abcdefgh12' x", f"api_key:{HEX}", f"see {BARE}.", "secret: short", None]
    rows = [(i, f"s{i}", t) for i, t in enumerate(texts)]
    rows += [(10 + i, f"o{i}", "example Aa1Aa1Aa1Aa1Aa1Aa1Aa1") for i in range(3)]
    df = spark.createDataFrame(rows, "doc_id int, source string, text string")
    found = {r.doc_id: r.findings for r in secret_scan.scan_secrets(df).collect()}
    place = lambda f: (f.kind, f.start, f.end)
    assert [place(f) for f in found[0]] == [("access", 3, 23), ("assign", 28, 47)]
    assert [place(f) for f in found[1]] == [("assign", 0, 48), ("hex", 8, 48)]
    assert [place(f) for f in found[2]] == [("bare", 4, 25)] and found[2][0].live
    assert all(found[i] == [] for i in (3, 4, 10, 11, 12))  # three owners: an example
    joined = df.join(secret_scan.scan_secrets(df).select("doc_id", "findings"), "doc_id")
    masked = dict(joined.select("doc_id", secret_scan.without_secrets(F.col("text"), F.col("findings"))).collect())
    assert masked[0] == "𝒳é [secret] and Token = '[secret]' x"
    assert masked[1] == "api_key:[secret]" and masked[3] == "secret: short" and masked[4] is None
    assert secret_scan.scan_secrets(df.limit(0)).count() == 0


def _plain_secrets(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern, group, least in secret_scan.KNOWN_FORMS:
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    for m in re.finditer(secret_scan.BARE_FORM, text):
        mixed = all(re.search(c, m[0]) for c in ("[0-9]", "[a-z]", "[A-Z]"))
        if mixed and not any(start < m.end() and m.start() < end for start, kind, end in found if kind != "bare"):
            found.append((m.start(), "bare", m.end()))
    order = [form[0] for form in secret_scan.KNOWN_FORMS] + ["bare"]
    return [(kind, a, b) for a, kind, b in sorted(found, key=lambda x: (x[0], order.index(x[1])))]


def test_secrets_equal_a_plain_scan(spark):
    rng = random.Random(12)  # made-up credentials between other words, with and without blanks
    parts = ["token=", "Api_key: '", KEY, HEX, BARE, "zz", " ", "\n", "é𝒳", "=", "AKIA", "0123456789abcdef" * 2, "password", "A1b", '" : "']
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(400)] + [" ".join([HEX, BARE] * 400)]
    df = spark.createDataFrame(enumerate(texts), "doc_id int, text string").withColumn("source", F.lit("one owner"))
    for row in secret_scan.scan_secrets(df, example_owners=2).collect():
        assert [(f.kind, f.start, f.end) for f in row.findings] == _plain_secrets(texts[row.doc_id]), texts[row.doc_id]


def test_thousands_of_secrets_in_a_text_are_masked(spark):
    rng = random.Random(3)  # credentials made up for this test
    text = "".join(rng.choice([f" {HEX}", f"é𝒳 {KEY}\n", f"; token={HEX}", f"<{BARE}>"]) for _ in range(2000))
    df = spark.createDataFrame([(1, "a", text)], "doc_id int, source string, text string")
    found = df.join(secret_scan.scan_secrets(df).select("doc_id", "findings"), "doc_id")
    masked = found.select(secret_scan.without_secrets(F.col("text"), F.col("findings"))).first()[0]
    assert masked == text.replace(HEX, "[secret]").replace(KEY, "[secret]").replace(BARE, "[secret]")


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = len(re.findall("[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_order_of_rules(spark):
    df = spark.createDataFrame([(i, t, True) for i, t in enumerate(ODD)], "id int, text string, kept boolean")
    for row in df.select("text", quality_cascade.text_counts(F.col("text")).alias("c")).collect():
        assert tuple(row.c) == _counts(row.text)
    whole = lambda rules: [r.kept for r in quality_cascade.judge_quality(df, rules=rules).orderBy("id").collect()]
    rules = quality_cascade.RULES
    expected = [not any(r) for r in df.orderBy("id").select(*(f(F.coalesce("text", F.lit(""))) for f in rules.values())).collect()]
    assert whole(rules) == whole(dict(reversed(rules.items()))) == expected
    assert quality_cascade.judge_quality(df.limit(0)).count() == 0


def test_blank_lines_do_not_hide_repeated_ones(spark):
    texts = ["same\n\nsame\n\nsame", "same\n\nsame\n\nother", "one\n\n\ntwo", "\n\n", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    rejected = df.where(quality_cascade.RULES["duplicate_lines"](F.col("text")))
    assert [r.id for r in rejected.collect()] == [0]


def test_language_of_unseen_texts(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    unseen = F.col("doc_id") % 4 == 0
    net = language_net.train_on(docs.where(~unseen), "text", "lang")
    found = language_net.predict_language(docs.where(unseen), net).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert found.first()[0] > 0.97
    odd = spark.createDataFrame([(t, "x") for t in ODD], "text string, score string")
    for row in language_net.predict_language(odd, net).collect():
        lettered = any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred in net.languages) == lettered and 0 <= row.score <= 1
    assert language_net.train_on(docs.limit(0), "text", "lang") is None
    assert {r.lang_pred for r in language_net.predict_language(odd, None).collect()} == {"und"}


def test_tokens_equal_those_of_the_tokenizers_library():
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    own = encoder(read_vocabulary())
    for text in [*filter(None, ODD), "don't  stop\r\n\t  now", "<|endoftext|>", "日本語 ½ ²", "  x​", "é" * 9]:
        assert own.encode_ordinary(text) == other.encode(text, add_special_tokens=False).ids


def test_the_end_marker_is_one_token_as_in_the_tokenizers_library():
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = encoder(read_vocabulary())
    assert own.encode(END_OF_TEXT, allowed_special={END_OF_TEXT}) == [50256]
    for text in [*filter(None, ODD), "a <|endoftext|> b", "a  <|endoftext|><|endoftext|>\n\n b", "<|endoftext|", "x<|endoftext|>"]:
        assert own.encode(text, allowed_special={END_OF_TEXT}) == other.encode(text, add_special_tokens=False).ids


def test_very_long_runs_are_encoded():
    own, other = Encoder(read_vocabulary()), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for run in (" ", "\n", "x"):
        text = f"a{END_OF_TEXT}é{run * 1_000_000}b{END_OF_TEXT}"
        assert own(text, end_marker=True).tolist() == other.encode(text, add_special_tokens=False).ids
    assert own(END_OF_TEXT + " " * 1_000_000 + "b")[:2].tolist() == own(END_OF_TEXT)[:2].tolist() and len(own(None)) == 0


def test_piece_counts_equal_a_search_over_all_cuts():
    scores = {b"a": -3.0, b"b": -3.5, b"ab": -4.0, b"aba": -5.0, b"ba": -9.0, b"bab": -4.5}

    def best(word: bytes) -> tuple[float, int]:
        cuts = [(0.0, 0)] if not word else []
        for n in range(1, len(word) + 1):
            if word[-n:] in scores:
                score, pieces = best(word[:-n])
                cuts.append((score + scores[word[-n:]], pieces + 1))
        return max(cuts, key=lambda x: x[0], default=(-math.inf, 0))

    words = [f"{i:b}".replace("0", "a").replace("1", "b") for i in range(300)]
    assert dict(token_counts.count_pieces(words, scores)) == {w: best(w.encode())[1] for w in words}


def test_long_pieces_do_not_slow_the_cuts_of_other_words():
    class Counted(dict):
        lookups = 0

        def get(self, *given):
            self.lookups += 1
            return super().get(*given)

    scores = Counted({b"a": -3.0, b"b": -3.5, b"ab": -4.0, b"x" * 100: -5.0})
    assert dict(token_counts.count_pieces(["ab" * 1000], scores)) == {"ab" * 1000: 1000}
    assert scores.lookups < 2000  # one a byte


def test_all_characters_are_split_as_the_vocabulary_has_it():
    exact = regex.compile(SPLIT).findall
    for c in map(chr, [*range(0xD800), *range(0xE000, 0x10000), *range(0x10000, 0x110000, 99)]):
        text = f"a{c}1{c}_ {c}{c}'s  {c}"
        assert token_counts.split(text) == exact(text)
    assert token_counts.split(None) == []


def test_pieces_are_as_likely_as_they_are_used(spark):
    first = token_counts.first_scores(read_vocabulary())
    df = spark.createDataFrame([("the cat",), ("the cat the dog",), (None,), ("",)], "text string")
    scores = token_counts.fit_scores(df, "text", read_vocabulary())
    assert abs(sum(map(math.exp, scores.values())) - 1) < 1e-9 and scores.keys() == first.keys()
    words = Counter({"the": 2, " cat": 2, " the": 1, " dog": 1})
    used = token_counts.pieces_used(words, first)
    assert sum(len(p) * n for p, n in used.items()) == sum(len(w) * n for w, n in words.items())
    assert all(math.isclose(scores[p] - scores[b"zebra" if b"zebra" in scores else b"\x00"], math.log(n + 1)) for p, n in used.items())


def test_token_counts_of_odd_texts(spark):
    df = spark.createDataFrame([(t,) for t in [*ODD, " " * 100_000]], "text string")
    scores = token_counts.fit_scores(df, "text", read_vocabulary())
    counts = [r[0] for r in df.select(token_counts.token_count(spark, F.col("text"), scores)).collect()]
    assert counts[:2] == [0, 0] and all(c > 0 for c in counts[2:])


@pytest.mark.parametrize("given", [{}, {"order": 2}])
@pytest.mark.parametrize("frequent", [1e-6, 0.02, 2.0])
def test_scores_equal_plain_counting(spark, monkeypatch, frequent, given):
    monkeypatch.setattr(ngram_scores, "FREQUENT", frequent)  # few or all n-grams go through the join
    monkeypatch.setattr(ngram_scores, "BLOCK", 5)
    texts = ["the cat sat", "the cat ran", "the cat sat", "a dog", "a cat sat", None, ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    encode, order = encoder(read_vocabulary()).encode_ordinary, given.get("order", 3)
    tokens = [encode(t or "") for t in texts]

    def grams(t: list[int], size: int) -> list[tuple[int, ...]]:
        padded = [-1] * (size - 1) + t
        return [tuple(padded[i : i + size]) for i in range(len(t))]

    counts, held, after = Counter(), Counter(), Counter()
    for t in tokens:
        for size in range(1, order + 1):
            counts.update(grams(t, size))
            held.update(set(grams(t, size)))
            after.update(g[:-1] for g in grams(t, size))

    def score(gram: tuple[int, ...]) -> float:
        known = len(gram) == 1 or held[gram] > 1
        return counts[gram] / after[gram[:-1]] if known else 0.4 * score(gram[1:])

    for row in ngram_scores.score_documents(df, read_vocabulary(), **given).collect():
        t = tokens[row.doc_id]
        assert row.tokens == len(t)
        assert row.log_score == pytest.approx(sum(math.log(score(g)) for g in grams(t, order)))
        assert (row.mean_score is None) == (row.tokens == 0)
    assert ngram_scores.score_documents(df.limit(0), read_vocabulary(), **given).count() == 0
