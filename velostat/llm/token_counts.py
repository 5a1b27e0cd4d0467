"""Token counts of texts under a unigram model, worked out once per shared prefix.

A text is split into pre-tokens, and each is cut into the vocabulary's pieces so
that their probabilities have the largest product. The best score of a prefix is
the same in every pre-token that starts with it. So the distinct pre-tokens of a
batch form a trie, walked in sorted order: only the letters below the branch from
the last one are new. The piece count at the end of each pre-token is kept for
the texts.

The vocabulary is given; the probabilities are those of the texts themselves. All
texts are cut once under a first guess, and each piece's share of the pieces used
is its probability in the model that counts.
"""

from __future__ import annotations

import base64
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.llm.tokens import SPLIT


Scores = dict[bytes, float]  # log probability of each piece
State = tuple[bytes, list[tuple[int, float]], dict[int, "State"]]  # see PieceEnds
_CLASSES = {r"[^\s\p{L}\p{N}]": r"(?:[^\s\w]|_)", r"\p{L}": r"[^\W\d_]", r"\p{N}": r"\d"}  # in SPLIT and as re has them


@cache
def _splitters() -> tuple[Callable[[str], object], Callable[[str], list[str]], Callable[[str], list[str]]]:
    """A search for characters that re may class otherwise than SPLIT does, and the splits for texts with and without any."""
    characters, quick = "".join(map(chr, range(0x10000))), SPLIT
    unlike = set(regex.findall(r"\s", characters)) ^ set(re.findall(r"\s", characters))
    for given, own in _CLASSES.items():
        unlike |= set(regex.findall(given, characters)) ^ set(re.findall(own, characters))
        quick = quick.replace(given, own)
    search = re.compile(f"[{re.escape(''.join(sorted(unlike)))}\U00010000-\U0010ffff]").search
    return search, regex.compile(SPLIT).findall, re.compile(quick).findall


def split(text: str | None) -> list[str]:
    """The pre-tokens of a text, as SPLIT has them; re takes half the time of regex, so it splits all texts that it can."""
    unlike, exact, quick = _splitters()
    return (exact if unlike(text or "") else quick)(text or "")


def first_scores(vocabulary: bytes) -> Scores:
    """A first guess: the file has the pieces by rank, so Zipf's law gives their probabilities."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class PieceEnds:
    """Finds the pieces that end at each byte of a word in one pass, as an Aho-Corasick automaton.

    A state has the longest end of the bytes so far that some piece starts with,
    the length and score of each piece that ends there, shortest first, and the
    states that follow by next byte. States are made when they are first met.
    """

    def __init__(self, scores: Scores):
        self.scores, self.states = scores, {}
        self.begun = {b"", *(piece[:n] for piece in scores for n in range(1, len(piece) + 1))}
        self.root = self.state(b"")

    def state(self, read: bytes) -> State:
        while read not in self.begun:
            read = read[1:]
        if read not in self.states:
            ends = ((n, self.scores.get(read[-n:])) for n in range(1, len(read) + 1))
            self.states[read] = read, [(n, score) for n, score in ends if score is not None], {}
        return self.states[read]


def _best_cuts(pretokens: Iterable[str], ends: PieceEnds) -> Iterator[tuple[str, bytes, list[int], list[int]]]:
    """Each distinct pre-token with its bytes and, for every prefix, the pieces of its best cut and where the last one starts.

    Of equally good cuts, that with the shortest last piece is taken. The lists
    are those of the path from the root and change with the next pre-token.
    """
    best, counts, starts, states, last = [0.0], [0], [0], [ends.root], b""
    for pretoken in sorted(set(pretokens)):  # their bytes have the same order
        word, shared = pretoken.encode(), 0
        for a, b in zip(last, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], counts[shared + 1 :], starts[shared + 1 :], states[shared + 1 :]
        state = states[-1]
        for end, byte in enumerate(word[shared:], shared + 1):
            after = state[2].get(byte)
            if after is None:
                after = state[2][byte] = ends.state(state[0] + word[end - 1 : end])
            state, top, size = after, -math.inf, 0
            for length, score in state[1]:
                score += best[-length]
                if score > top:
                    top, size = score, length
            best.append(top)
            counts.append(counts[-size] + 1 if size else 0)
            starts.append(end - size)
            states.append(state)
        last = word
        yield pretoken, word, counts, starts


def count_pieces(pretokens: Iterable[str], scores: Scores, ends: PieceEnds | None = None) -> Iterator[tuple[str, int]]:
    """Each distinct pre-token with the number of pieces of its best cut; ends is that of the scores, if made before."""
    return ((pretoken, counts[-1]) for pretoken, _, counts, _ in _best_cuts(pretokens, ends or PieceEnds(scores)))


def pieces_used(pretokens: Counter[str], scores: Scores, ends: PieceEnds | None = None) -> Counter[bytes]:
    """How often the best cuts of all pre-tokens use each piece; ends is that of the scores, if made before."""
    used: Counter[bytes] = Counter()
    for pretoken, word, _, starts in _best_cuts(pretokens, ends or PieceEnds(scores)):
        end, times = len(word), pretokens[pretoken]
        while end:
            start = min(starts[end], end - 1)  # a byte that no piece has stands for itself
            used[word[start:end]] += times
            end = start
    return used


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pre-tokens of a task's texts and how often each occurs."""
    waiting: Counter[str] = Counter()
    out = lambda: pa.RecordBatch.from_arrays([pa.array(waiting.keys(), pa.string()), pa.array(waiting.values(), pa.int64())], ["pretoken", "times"])
    for batch in batches:
        for value in batch.column(0):
            waiting.update(split(value.as_py()))
            if len(waiting) >= 1_000_000:
                yield out()
                waiting.clear()
    yield out()


def fit_scores(texts: DataFrame, text: str, vocabulary: bytes) -> Scores:
    """The log probability of every piece among those that all texts use; one more of each is counted, so none is impossible.

    Pre-tokens are counted over all texts first, so each is cut only once.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, used = first_scores(shared.value), Counter()
        ends = PieceEnds(scores)
        for batch in batches:
            used.update(pieces_used(Counter(dict(zip(*(column.to_pylist() for column in batch.columns)))), scores, ends))
        yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.binary()), pa.array(used.values(), pa.int64())], ["piece", "used"])

    counted = texts.select(F.col(text).cast("string")).mapInArrow(_distinct, "pretoken string, times bigint")
    counted = counted.groupBy("pretoken").agg(F.sum("times").alias("times")).mapInArrow(cut, "piece binary, used bigint")
    rows = counted.groupBy("piece").agg(F.sum("used").alias("used")).toArrow()  # at most as many as the vocabulary has
    used = dict(zip(rows.column("piece").to_pylist(), rows.column("used").to_pylist()))
    pieces = first_scores(vocabulary)
    total = math.log(sum(used.get(piece, 0) + 1 for piece in pieces))
    return {piece: math.log(used.get(piece, 0) + 1) - total for piece in pieces}


def token_count(spark: SparkSession, text: Column, scores: Scores, most_kept: int = 500_000) -> Column:
    """The number of tokens of each whole text; 0 for a NULL or empty one.

    A task keeps the counts of up to most_kept pre-tokens for its next batches.
    """
    shared = spark.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores, known = shared.value, {}
        ends = PieceEnds(scores)
        for batch in batches:
            totals = []
            for at in range(0, len(batch), 500):  # long texts make many pre-tokens
                texts = [split(t.as_py()) for t in batch[at : at + 500]]
                new = set().union(*texts).difference(known)
                if len(known) + len(new) > most_kept:
                    known, new = {}, set().union(*texts)
                known.update(count_pieces(new, scores, ends))
                totals += [sum(map(known.__getitem__, t)) for t in texts]
            yield pa.array(totals, pa.int64())

    return F.arrow_udf(count, "bigint")(text)
