"""Byte-level BPE tokens from a public vocabulary file."""

from __future__ import annotations

import base64
import os

import numpy as np
import regex
import tiktoken

# How the vocabulary's makers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"  # has the id that follows those of the vocabulary file


def read_vocabulary(folder: str | None = None) -> bytes:
    """The vocabulary file (under 1 MB) in folder, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """END_OF_TEXT is a single token to it where a call allows that, and ordinary text elsewhere."""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class Encoder:
    """Turns texts of any length into token ids."""

    def __init__(self, vocabulary: bytes):
        self.vocabulary, self.whole, self.pieces = vocabulary, encoder(vocabulary), None

    def __call__(self, text: str | None, end_marker: bool = False) -> np.ndarray:
        """The ids of a text, none for a NULL. END_OF_TEXT is a single token if end_marker is set."""
        try:
            return self.whole.encode_to_numpy(text or "", allowed_special={END_OF_TEXT} if end_marker else set(), disallowed_special=())
        except ValueError:  # the library's pattern engine gives up where about a million blanks follow each other
            return self._by_pieces(text.split(END_OF_TEXT) if end_marker else [text])

    def _by_pieces(self, parts: list[str]) -> np.ndarray:
        if self.pieces is None:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.vocabulary.splitlines())}
            self.pieces = tiktoken.Encoding("byte_bpe_pieces", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        ids: list[int] = []
        for i, part in enumerate(parts):
            ids += [self.whole.eot_token] if i else []
            for piece in regex.finditer(SPLIT, part):
                ids += self.pieces.encode_ordinary(piece[0])
        return np.array(ids, np.uint32)
