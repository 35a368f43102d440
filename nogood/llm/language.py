"""Language of documents by sparse logistic regression on character n-grams.

Texts become TF-IDF weights of their hashed runs of one to three letters (a
break between words counts as one character). A multinomial logistic
regression is trained with follow-the-regularised-leader steps under an
elastic-net penalty, which leaves most weights at zero. A temperature fitted
on examples kept back from training then makes its scores honest.

Document frequencies come from all labelled rows. The regression is fitted on
about ``SAMPLE`` different texts of each language, chosen by a hash, as more do
not improve it; the sample and the ``N_BUCKETS`` weights of each language
are all that meets on Spark's driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nogood.llm import words as W

N_BUCKETS = 1 << 15
SAMPLE = 1000
EPOCHS = 3
STEP, SMOOTH, L1, L2 = 0.5, 1.0, 0.02, 0.1
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams and how often each comes; none without a letter."""
    code = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[code]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gap = ~letter
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of several breaks in a row the first stays
    code = np.concatenate([[0], np.where(gap, 0, code)[keep], [0]]).astype(np.uint32)
    one = code * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + one[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE3D) + one[2:]
    shift = np.uint32(33 - N_BUCKETS.bit_length())
    count = sum(np.bincount((h * np.uint32(0x27D4EB2F)) >> shift, minlength=N_BUCKETS) for h in (one, two, three))
    at = np.flatnonzero(count)
    return at, count[at]


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # bucket x language; the last row is the bias
    temperature: float = 1.0

    def features(self, at: np.ndarray, count: np.ndarray) -> np.ndarray:
        x = (1 + np.log(count)) * self.idf[at]
        return x / max(np.sqrt(x @ x), 1e-12)

    def scores(self, at: np.ndarray, count: np.ndarray) -> np.ndarray:
        return _softmax((self.features(at, count) @ self.weights[at] + self.weights[-1]) / self.temperature)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(languages: list[str], idf: np.ndarray, examples: list[tuple[int, np.ndarray, np.ndarray]]) -> Model:
    """Fit on ``examples`` (index of the language, buckets, counts). Every
    fifth is kept back for the temperature."""
    model = Model(languages, idf, np.zeros((N_BUCKETS + 1, len(languages))))
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((SMOOTH + np.sqrt(n[at])) / STEP + L2)

    fit = [(y, np.append(at, N_BUCKETS), np.append(model.features(at, c), 1.0)) for i, (y, at, c) in enumerate(examples) if i % 5]
    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(fit)):
            y, at, x = fit[i]
            w = weights(at)
            miss = _softmax(x @ w)
            miss[y] -= 1
            g = x[:, None] * miss
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / STEP * w
            n[at] += g * g
    model.weights = weights(np.arange(N_BUCKETS + 1))
    back = [(y, model.features(at, c) @ model.weights[at] + model.weights[-1]) for y, at, c in examples[::5]]
    if back:
        y, logits = np.array([b[0] for b in back]), np.array([b[1] for b in back])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean()
        model.temperature = float(min(np.geomspace(0.05, 5, 60), key=loss))
    return model


def learn(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> Model | None:
    """Train on the rows of ``docs`` that have a language; None if there are none."""
    rows = docs.where(F.col(lang_column).isNotNull()).select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    sizes, texts = {}, {}
    for lang, n, different in rows.groupBy("lang").agg(F.count("*"), F.approx_count_distinct("text")).collect():
        sizes[lang], texts[lang] = n, different
    if not sizes:
        return None
    languages = sorted(sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(N_BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngrams(text.as_py())[0]] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["bucket", "n"])

    frequency = rows.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(N_BUCKETS)
    df[frequency["bucket"]] = frequency["n"]

    def example(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngrams(t.as_py()) for t in batch.column(0)]
            at, n = ([f[k] for f in found] for k in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(at, pa.list_(pa.int64())), pa.array(n, pa.list_(pa.int64()))], ["lang", "at", "n"])

    share = F.create_map(*(F.lit(x) for lang, n in texts.items() for x in (lang, min(1.0, SAMPLE / max(n, 1)))))
    draw = F.xxhash64(F.lit("sample"), "text") / 2.0**64 + 0.5
    drawn = rows.where(draw < share[F.col("lang")]).dropDuplicates(["lang", "text"])
    sample = drawn.mapInArrow(example, "lang string, at array<bigint>, n array<bigint>").toArrow()
    rank = {lang: i for i, lang in enumerate(languages)}
    examples = [
        (rank[lang.as_py()], at.values.to_numpy(), n.values.to_numpy()) for lang, at, n in zip(*sample.columns) if len(at.values)
    ]
    # The order must not depend on which task ended first.
    examples.sort(key=lambda e: (e[0], e[1].tobytes(), e[2].tobytes()))
    order = np.random.default_rng(0).permutation(len(examples))
    return train(languages, np.log((1 + sum(sizes.values())) / (1 + df)) + 1, [examples[i] for i in order])


def _guess(text: str | None, model: Model | None) -> tuple[str, float] | None:
    """Language and score of a text; None if it has no letter."""
    at, n = ngrams(text)
    if not len(at):
        return None
    if model is None:
        return UNKNOWN, 0.0
    p = model.scores(at, n)
    return model.languages[int(p.argmax())], float(p.max())


def in_known_language(docs: DataFrame, model: Model | None, least_score: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is recognised with ``least_score``.

    Texts that are null or have no letter go. Without a model (no row had a
    language to learn from) all others stay. Each row is judged by its text
    alone, whatever its id; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in W.slices(batch, text_column):
                found = (_guess(t.as_py(), model) for t in part.column(part.schema.get_field_index(text_column)))
                yield part.filter(pa.array([f is not None and (model is None or f[1] >= least_score) for f in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def predict(docs: DataFrame, model: Model | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` (0 to 1) of every row, beside its id.

    Texts that are null or have no letter get ``und`` and score 0, and so does
    every row without a model.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in W.slices(batch, "text"):
                lang, score = zip(*(_guess(t.as_py(), model) or (UNKNOWN, 0.0) for t in part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    out = rows.mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, lang_pred string, score double")
    return out.withColumnRenamed("id", id_column)
