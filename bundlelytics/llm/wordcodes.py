"""Byte-level BPE of whole texts through the words that the texts share.

Byte-level tokenizers first cut a text into words by a fixed pattern and then merge bytes
inside each word, so equal words always give equal ids. :func:`piece_starts` finds those
words in an array of code points, and :class:`WordEncoder` lets the ``tokenizers`` library
encode each distinct word once and looks the others up.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from bundlelytics.llm import textarrays as ta

SPACE, LETTER, NUMBER, OTHER = 0, 1, 2, 3
#: White space as Unicode defines it, which the split pattern calls \s.
WHITE_SPACE = "[\t-\r \x85\xa0  -     　]+"


@functools.cache
def symbol_classes() -> np.ndarray:
    """The class of every code point in the split pattern."""
    import regex

    classes = np.full(0x110000, OTHER, np.uint8)
    text = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (WHITE_SPACE, SPACE)):
        for m in regex.finditer(pattern, text):
            classes[m.start():m.end()] = kind
    return classes


def piece_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the matches of the byte-level BPE split pattern start in each text.

    The pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|
    \\s+(?!\\S)|\\s+``. Its matches cover a text without gaps, and where one begins follows
    from the neighbouring symbols alone: a change of class, a single blank that joins the
    word after it, and the contractions."""
    n = len(points)
    if not n:
        return np.zeros(0, np.int64)
    kind = symbol_classes()[points]
    first = np.zeros(n + 1, bool)
    first[bounds] = True
    space = kind == SPACE
    start = first[:n].copy()
    after_space = np.zeros(n, bool)
    after_space[1:] = space[:-1]
    changed = np.ones(n, bool)
    changed[1:] = kind[1:] != kind[:-1]
    blank_before = np.zeros(n, bool)
    blank_before[1:] = points[:-1] == 32
    last_space = space & ~first[1:]
    last_space[:-1] &= ~space[1:]
    last_space[-1] = False
    start |= np.where(space, ~after_space | last_space, changed & ~blank_before)
    for c in np.flatnonzero(start & (points == 39)).tolist():
        tail = "".join(map(chr, points[c + 1:c + 3]))
        size = 1 if tail[:1] in ("s", "t", "m", "d") else 2 if tail in ("re", "ve", "ll") else 0
        if tail and size and not first[c + 1:c + 1 + size].any():
            start[c + 1] = False
            if c + 1 + size < n:
                start[c + 1 + size] = True
    return np.flatnonzero(start)


class WordEncoder:
    """Encodes columns of texts with a byte-level tokenizer file of the ``tokenizers``
    library, without special tokens; strings of special tokens are ordinary text.

    Ids of words already seen are kept, up to ``keep`` words; then the memory is emptied
    and fills anew. Words are told apart by a 64-bit hash."""

    def __init__(self, path: str, keep: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.keep = keep
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.piece_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for piece, i in vocabulary.items():
            self.piece_bytes[i] = len(piece)  # one character of a piece stands for a byte
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new words, many in one call: a line break between two words keeps them
        apart, for every word that holds no other white space than a leading blank."""
        spaced = symbol_classes()[points[ends - 1]] == SPACE
        order = np.argsort(spaced, kind="stable")
        hashes, starts, ends = hashes[order], starts[order], ends[order]
        plain = int((~spaced).sum())
        ids, sizes = [], []
        for k in range(0, plain, 4096):
            s, e = starts[k:min(k + 4096, plain)], ends[k:min(k + 4096, plain)]
            lengths = e - s + 1
            closes = np.cumsum(lengths) - 1
            text = ta.gather(points, s, lengths - 1)
            joined = np.full(closes[-1] + 1, 10, np.uint32)
            inside = np.ones(len(joined), bool)
            inside[closes] = False
            joined[inside] = text
            found = np.array(self.tokenizer.encode_batch_fast(
                [joined.tobytes().decode("utf-32-le")], add_special_tokens=False)[0].ids, np.uint32)
            wide = 1 + (joined > 0x7F) + (joined > 0x7FF) + (joined > 0xFFFF)
            breaks = np.searchsorted(np.cumsum(self.piece_bytes[found]), np.cumsum(wide)[closes])
            sizes.append(np.diff(breaks, prepend=-1) - 1)
            ids.append(np.delete(found, breaks))
        for s, e in zip(starts[plain:].tolist(), ends[plain:].tolist()):
            text = points[s:e].tobytes().decode("utf-32-le")
            ids.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32))
            sizes.append(np.array([len(ids[-1])]))
        sizes = np.concatenate(sizes)
        at = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, *ids])
        self.words = np.concatenate([self.words, hashes])
        order = np.argsort(self.words)
        self.words = self.words[order]
        self.at = np.concatenate([self.at, at])[order]
        self.size = np.concatenate([self.size, sizes])[order]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of rows as ``(first, end, ids, bounds)``; the ids of the run's text ``k``
        are ``ids[bounds[k]:bounds[k + 1]]``."""
        for first, end in ta.runs(column):
            points, bounds = ta.code_points(column.slice(first, end - first))
            starts = piece_starts(points, bounds)
            ends = np.append(starts[1:], len(points)).astype(np.int64)
            hashes = ta.span_hashes(points, starts, ends)
            distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.words) > self.keep:
                self._forget()
            place = np.searchsorted(self.words, distinct)
            known = place < len(self.words)
            known[known] = self.words[place[known]] == distinct[known]
            if not known.all():
                new = example[~known]
                self._learn(hashes[new], points, starts[new], ends[new])
                place = np.searchsorted(self.words, distinct)
            place = place[word]
            sizes = self.size[place]
            ids = ta.gather(self.ids, self.at[place], sizes)
            before = np.concatenate(([0], np.cumsum(sizes)))
            yield first, end, ids, before[np.searchsorted(starts, bounds)]


@functools.cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one for each worker process."""
    return WordEncoder(path)


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
