"""Byte-level BPE encoding and decoding of whole text columns.

A vocabulary is a file of ranks: one line per token, its bytes in base64 and
its id. The tokenizers library works on characters, so every byte is shown as
one printable character and the table is reversed when ids are decoded.

Texts are encoded in Arrow batches inside the tasks, word by word through a
table of words met before, so a long text needs no large encoding in memory.

NULL counts as an empty text: no ids, no bytes. A NULL or unknown id decodes
to no bytes. Decoded bytes are exact for a whole sequence; in a slice of one,
a character that was cut apart becomes U+FFFD when read as text.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalgrid.llm.text_arrays import utf8

# The published split pattern of the rank files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"
BATCH_CHARS = 1 << 20
MAX_WORDS = 100_000
_NEXT_TO_SPACE = re.compile(r" \s|\s |^ | $")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def byte_characters() -> list[str]:
    """The character that stands for each byte.

    Printable Latin-1 bytes stand for themselves; the others, in order, take
    the characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


_MATCHES = regex.compile(SPLIT)
_SHOWN = dict(enumerate(byte_characters()))


def spell(token: bytes) -> str:
    """``token`` with one printable character per byte."""
    return token.decode("latin-1").translate(_SHOWN)


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        pairs = (line.split() for line in f if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


@lru_cache(maxsize=4)
def tokenizer(path: str):
    """A tokenizer that merges, at each step, the pair whose joint bytes rank lowest."""
    from tokenizers import Tokenizer, models

    ranks = load_ranks(path)
    shown = {token: spell(token) for token in ranks}
    merges = [
        (shown[token[:i]], shown[token[i:]])
        for token in sorted(ranks, key=ranks.get)
        for i in range(len(token) - 1, 0, -1)
        if token[:i] in ranks and token[i:] in ranks
    ]
    vocab = {shown[token]: rank for token, rank in ranks.items()}
    return Tokenizer(models.BPE(vocab=vocab, merges=merges, ignore_merges=True))


@lru_cache(maxsize=4)
def token_bytes(path: str) -> pa.Array:
    """The bytes of each id, read back through the reversed character table; the last is empty.

    This needs no tokenizer, so a task that only decodes stays small.
    """
    byte_of = str.maketrans({c: chr(b) for b, c in _SHOWN.items()})
    shown = {rank: spell(token) for token, rank in load_ranks(path).items()}
    return pa.array(
        [shown.get(i, "").translate(byte_of).encode("latin-1") for i in range(max(shown) + 2)], pa.binary())


class WordTable:
    """Encodings of the words met so far, as flat arrays.

    A text is cut at every single space between two other characters. The
    split pattern always starts a new match there, so each word with its space
    encodes as it does in the whole text, and a repeated word is looked up.
    The table starts anew when it holds ``max_words``; that only costs time.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        self.tokenizer = tokenizer(path)
        self.max_words = max_words
        self.clear()

    def clear(self) -> None:
        self.inner: dict[str, int] = {}  # words after a space
        self.first: dict[str, int] = {}  # starts of texts
        self.ids = np.zeros(0, dtype=np.int32)
        self.bounds = np.zeros(1, dtype=np.int64)

    def add(self, words: list[str], known: dict[str, int], space: str) -> None:
        merge, ids, sizes = self.tokenizer.model.tokenize, [], []
        shown_space = space.translate(_SHOWN)
        for word in words:
            held = len(ids)
            if word.isascii() and word.isalpha():  # one match, and letters stand for themselves
                ids += [t.id for t in merge(shown_space + word)]
            else:
                for match in _MATCHES.findall(space + word):
                    ids += [t.id for t in merge(spell(match.encode()))]
            sizes.append(len(ids) - held)
        at = len(self.bounds) - 1
        self.ids = np.concatenate([self.ids, np.array(ids, dtype=np.int32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64)])
        known.update(zip(words, range(at, at + len(words))))

    def rows(self, words: list[str], known: dict[str, int], space: str) -> list[int]:
        found = list(map(known.get, words))
        if None in found:
            self.add(list({w for w, i in zip(words, found) if i is None}), known, space)
            found = list(map(known.get, words))
        return found

    def look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(table row per word, words per text)."""
        if len(self.bounds) > self.max_words:
            self.clear()
        cut = [t.split(" ") if _NEXT_TO_SPACE.search(t) is None else _LONE_SPACE.split(t) for t in texts]
        counts = np.fromiter(map(len, cut), dtype=np.int64, count=len(cut))
        found = np.array(self.rows([w for c in cut for w in c], self.inner, " "), dtype=np.int64)
        found[np.cumsum(counts) - counts] = self.rows([c[0] for c in cut], self.first, "")
        return found, counts


@lru_cache(maxsize=4)
def word_table(path: str) -> WordTable:
    return WordTable(path)


def _batches(texts: pa.Array):
    """Lists of texts of about BATCH_CHARS characters; NULL counts as empty."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _encoded(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """(all ids in order, where each text's ids begin and end)."""
    table, values, sizes = word_table(path), [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
    for batch in _batches(texts):
        found, counts = table.look_up(batch)
        size = table.bounds[found + 1] - table.bounds[found]
        ends = np.cumsum(size)
        values.append(table.ids[np.arange(ends[-1]) + np.repeat(table.bounds[found] - (ends - size), size)])
        sizes.append(np.add.reduceat(size, np.cumsum(counts) - counts))
    return np.concatenate(values), np.concatenate(sizes).cumsum()


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(np.int32, copy=False)))


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids of each whole text, as ``array<int>``."""
    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        ids, bounds = _encoded(texts, ranks_path)
        return _lists(bounds, ids)

    # Otherwise the optimizer may copy the call into every expression that uses the ids.
    return token_ids.asNondeterministic()(text)


def count_tokens(text: Column, ranks_path: str) -> Column:
    """Number of tokens of each whole text."""
    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(_encoded(texts, ranks_path)[1]))

    return counted(text)


def token_starts(text: Column, ranks_path: str) -> Column:
    """Where each token starts, in characters; parts of one character share a start."""
    @F.arrow_udf("array<int>")
    def starts(texts: pa.Array) -> pa.Array:
        ids, bounds = _encoded(texts, ranks_path)
        lengths = pc.binary_length(token_bytes(ranks_path)).to_numpy()[ids]
        raw, offsets = utf8(texts)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        first = np.append(character, len(character))[offsets[:-1]]
        return _lists(bounds, character[np.cumsum(lengths) - lengths] - np.repeat(first, np.diff(bounds)))

    return starts(text)


def _decoded(sequences: pa.Array, path: str) -> pa.Array:
    """The bytes of each sequence of ids."""
    if sequences.null_count:
        sequences = pa.array([s or [] for s in sequences.to_pylist()], pa.list_(pa.int32()))
    table = token_bytes(path)
    nothing = len(table) - 1
    flat = sequences.flatten().fill_null(nothing).to_numpy()
    joined = table.take(pa.array(np.where((flat < 0) | (flat > nothing), nothing, flat)))
    bounds = sequences.offsets.to_numpy()
    edges = np.frombuffer(joined.buffers()[1], np.int32)[bounds - bounds[0]]
    return pa.Array.from_buffers(pa.binary(), len(sequences), [None, pa.py_buffer(edges), joined.buffers()[2]])


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that a sequence of ids stands for."""
    @F.arrow_udf("binary")
    def decoded(sequences: pa.Array) -> pa.Array:
        return _decoded(sequences, ranks_path)

    return decoded(ids)


def round_trip(text: Column, ranks_path: str) -> Column:
    """Struct (ids, decoded): token ids of each whole text, and the bytes that these decode to.

    One pass through Python does both, so the ids cross to the workers only once.
    """
    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids, bounds = _encoded(texts, ranks_path)
        made = _lists(bounds, ids)
        return pa.StructArray.from_arrays([made, _decoded(made, ranks_path)], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def decode_text(ids: Column, ranks_path: str) -> Column:
    """Decoded text; bytes of a character that was cut apart become U+FFFD."""
    @F.arrow_udf("string")
    def readable(raw: pa.Array) -> pa.Array:
        return pa.array([(b.as_py() or b"").decode("utf-8", "replace") for b in raw], pa.string())

    return readable(decode(ids, ranks_path))
