"""A small corpus made up for the tests, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

# Names that operators may use inside; inputs can have them as well.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, id string, key int, size string, line int, fp string, words string, score string"
LETTERS = {"en": "etaoinshr", "de": "enisratdhü", "fr": "esaitnrulé"}


def sentence(rnd: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rnd.choice(LETTERS[lang]) for _ in range(rnd.randint(2, 8))) for _ in range(n))


def rows() -> list[tuple]:
    rnd = random.Random(11)
    shared = sentence(rnd, "en", 60)
    out = []
    for i in range(60):
        lang = rnd.choice(list(LETTERS))
        text = "\n".join(sentence(rnd, lang, rnd.randint(5, 40)) for _ in range(4))
        out.append([i, text, lang, f"s{i % 4}" if i % 9 else None])
    out[5][1] = out[4][1]  # an exact copy
    out[7][1] = out[6][1] + " also"  # a near copy
    for i in (10, 11, 12):
        out[i][1] = f"{sentence(rnd, 'en', 20)}\n{shared}\n{sentence(rnd, 'en', 20)}"
    out[13][1] = " ".join(["again"] * 80)
    out[14][1], out[15][1], out[16][1], out[17][1] = None, "", " \n\t ", "one"
    out[18][1] = "ÄÖ ß \x1c\x85 naïve x 日本語 12 🙂 <|endoftext|>"
    out[19][1] = sentence(rnd, "en", 20_000)
    out[20][2] = None
    out.append(list(out[3]))  # a repeated row
    return [(*r, None if r[1] is None else len(r[1]), "x", 1, "y", 2, "z", "w", "v") for r in out]


def documents(spark: SparkSession, only=lambda r: True) -> DataFrame:
    return spark.createDataFrame([r for r in rows() if only(r)], SCHEMA).repartition(3)


def words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().split()]
