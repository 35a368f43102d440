"""Byte-pair encoding with a table of last tokens, and decoding.

Byte-pair encoding has the property that every prefix of a word has one last
token. It is found left to right: an Aho-Corasick automaton gives the
vocabulary entries that end at each position, and an entry is the last token
if the last token before it would not merge with a part of it. Following
the last tokens back from the end of the word gives the ids, in time that
grows with the word's length however long it is.

``Encoder`` reads the JSON file of a BPE model with word ends
(``end_of_word_suffix``), lower-casing and byte symbols. Texts are normalised
and split in the way that the file states, so ids equal those of the
``tokenizers`` library, special tokens in the text included.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
from functools import lru_cache
from threading import Timer
from typing import Iterator

import ahocorasick
import pyarrow as pa
import regex
import unicodedata
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from nogood.llm import words as W

# Chunks of text, words and pairs of tokens that a worker remembers, in about
# 350 MB; a table is emptied when it is full.
CHUNKS, WORDS, PAIRS = 600_000, 300_000, 600_000
# A worker without work for so long gives this memory back.
IDLE_SECONDS = 4
_END = "\n"  # stands for the word end; no byte symbol is a newline
_NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    printable Latin-1 bytes stand for themselves, the others for the
    characters from 256 on."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class Encoder:
    def __init__(self, model_json: str):
        spec = json.loads(model_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.strings = {i: s for s, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings.update({i: s for s, i in self.special.items()})
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"), regex.V1).findall
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self._symbols = dict(enumerate(byte_symbols()))
        self._find = ahocorasick.Automaton()
        for s, i in model["vocab"].items():
            s = s[: -len(suffix)] + _END if s.endswith(suffix) and s != suffix else s
            self._find.add_word(s, (len(s), i))
        self._find.make_automaton()
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            a, b, both = model["vocab"][a], model["vocab"][b], model["vocab"][a + b]
            self._rank[a, b] = rank
            self._parts.setdefault(both, (a, b, rank))
        self._rules = Tokenizer.from_str(model_json)
        self._edges: tuple[dict, dict] = ({}, {})
        self._apart: dict[int, bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}
        self.chunks = _Chunks(self)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand in turn at the left (0) or right (1) edge
        while ``token`` is built, each with the rank of the merge that ends it."""
        if (got := self._edges[side].get(token)) is None:
            got, t, until = [], token, _NEVER
            while True:
                got.append((t, until))
                if t not in self._parts:
                    break
                until = self._parts[t][2]
                t = self._parts[t][side]
            got.reverse()
            self._edges[side][token] = got
        return got

    def stay_apart(self, left: int, right: int) -> bool:
        """True if no merge across the border comes before those that build
        the two tokens. Of equal merges the leftmost comes first."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            across = self._rank.get((x, y), _NEVER)
            if across < x_until and across <= y_until and across < _NEVER:
                return False
            if x_until == y_until == _NEVER:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def encode_word(self, symbols: str) -> list[int]:
        """Ids of one word, given as byte symbols without the word end."""
        apart, n = self._apart, len(symbols) + 1
        last = [-1] * (n + 1)  # last token of each prefix, by the prefix's length
        size = [0] * (n + 1)
        for at, (length, token) in self._find.iter(symbols + _END):
            end = at + 1
            if last[end] >= 0:
                continue
            if length < end:
                before = last[end - length]
                if before < 0:
                    continue
                pair = before << 20 | token
                if (fits := apart.get(pair)) is None:
                    if len(apart) >= PAIRS:
                        apart.clear()
                    fits = apart[pair] = self.stay_apart(before, token)
                if not fits:
                    continue
            last[end], size[end] = token, length
        if last[n] < 0:
            raise ValueError(f"the vocabulary has no encoding of {symbols!r}")
        ids, end = [], n
        while end:
            ids.append(last[end])
            end -= size[end]
        ids.reverse()
        return ids

    def encode_chunk(self, raw: bytes) -> list[int]:
        """Ids of a text (in UTF-8) without ASCII white space."""
        chunk = raw.decode()
        if self._split_special and "<|" in chunk:
            parts = self._split_special(chunk)
            if len(parts) > 1:
                return [i for p in parts if p for i in ([self.special[p]] if p in self.special else self.encode_chunk(p.encode()))]
        ids: list[int] = []
        for piece in self.pieces(chunk):
            if (known := self._known.get(piece)) is None:
                if len(self._known) >= WORDS:
                    self._known.clear()
                known = self._known[piece] = tuple(self.encode_word(piece))
            ids += known
        return ids

    def pieces(self, chunk: str) -> list[str]:
        """The words of a chunk as byte symbols. Outside Latin script the
        tokenizer's own Unicode tables decide what is a letter."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        if max(chunk) >= "\u0250":
            return [s for s, _ in self._rules.pre_tokenizer.pre_tokenize_str(self._rules.normalizer.normalize_str(chunk))]
        small = unicodedata.normalize("NFC", chunk).lower()
        found = self._words(small)
        if small.isascii() and small.isprintable():
            return found
        return ["".join(map(self._symbols.__getitem__, s.encode())) for s in found]

    def encode(self, text: str) -> list[int]:
        return [i for chunk in text.encode().split() for i in self.encode_chunk(chunk)]

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings joined by spaces: the model states no decoder."""
        return " ".join([self.strings[i] for i in ids if i in self.strings])


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    with open(path, encoding="utf-8") as f:
        return Encoder(f.read())


def _forget() -> None:
    load_encoder.cache_clear()
    gc.collect()


_timers: list[Timer] = []  # the one that runs while this worker encodes nothing


def _forget_later() -> None:
    _timers.append(Timer(IDLE_SECONDS, _forget))
    _timers[-1].daemon = True
    _timers[-1].start()


def model_file(name: str) -> str:
    """A model file sent to the executors with ``SparkContext.addFile``."""
    return SparkFiles.get(name)


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    Returns one row per input row: the id column, ``n_tokens``, ``ids``
    (decimal ids joined by one space) and ``decoded``. Null texts count as
    empty and give no ids. Memory is bounded by the longest text.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, n_tokens bigint, ids string, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in encoded_batches(batches, model_file(name)):
            n, tokens, decoded = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(tokens, pa.string()), pa.array(decoded, pa.string())],
                [id_column, "n_tokens", "ids", "decoded"],
            )

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def encode_digests(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As ``encode_texts``, with the SHA-256 of ids and decoded text in their place."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in encoded_batches(batches, model_file(name)):
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([n for n, _, _ in rows], pa.int64()),
                    pa.array([digest(t) for _, t, _ in rows], pa.string()),
                    pa.array([digest(d) for _, _, d in rows], pa.string()),
                ],
                [id_column, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(id_column, text_column).mapInArrow(run, schema)


class _Chunks(dict):
    """Chunk -> position in ``ids`` and ``decoded``, filled at first sight."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder, self.ids, self.decoded = encoder, [""], [""]
        self.names = {i: str(i) for i in encoder.strings}

    def __missing__(self, chunk: str) -> int:
        ids = self.encoder.encode_chunk(chunk)
        if ids:
            self.ids.append(" ".join(map(self.names.__getitem__, ids)))
            self.decoded.append(" ".join(map(self.encoder.strings.__getitem__, ids)))
        self[chunk] = at = len(self.ids) - 1 if ids else 0
        return at


def encoded_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple[pa.Array, list[tuple[int, str, str]]]]:
    """For each run of rows its ids and, per row, the number of tokens, the
    ids as text and the decoded text. A chunk's ids are looked up while it is
    remembered."""
    while _timers:
        _timers.pop().cancel()
    try:
        yield from _encoded_batches(batches, load_encoder(path))
    finally:
        _forget_later()


def _encoded_batches(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[tuple[pa.Array, list[tuple[int, str, str]]]]:
    known = encoder.chunks
    for batch in batches:
        for part in W.slices(batch, batch.schema.names[1]):
            if len(known) >= CHUNKS:
                known = encoder.chunks = _Chunks(encoder)
            rows = []
            for text in part.column(1).to_pylist():
                # Bytes split at ASCII white space alone.
                at = [i for c in (text or "").encode().split() if (i := known[c])]
                ids = " ".join([known.ids[i] for i in at])
                rows.append((ids.count(" ") + 1 if ids else 0, ids, " ".join([known.decoded[i] for i in at])))
            yield part.column(0), rows
