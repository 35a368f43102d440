"""Quality rules whose cutoffs limit how many good documents they reject.

A rule rejects documents whose rate of something (symbols per word, share of
capitals, share of repeated lines) lies above a cutoff. Cutoffs are learned
from labelled documents, for short and long documents apart. A cutoff is
allowed if an exact binomial test shows that it rejects at most a stated share
of good documents. The stated share and error chance of a stratum are divided
among its rules, and cutoffs are tested from the mildest on, up to the first
that fails, so all guarantees hold together. Among the allowed cutoffs the one
that separates good from bad labels best is used, with good ones weighing more; a rule without an allowed
cutoff rejects nothing.

Everything here is built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nogood.llm.stored import stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
RULES = ("symbols", "capitals", "repeated_lines")
FIRST_CUTOFF, CUTOFF_STEP, CUTOFFS = 0.01, 1.2, 32
# Among the allowed cutoffs, losing a share of the good documents weighs as much
# as keeping so many times that share of the bad ones.
GOOD_COSTS = 10
# Documents of fewer words than this make up the first stratum, the others the second.
SHORT_WORDS = 150


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column, window: int = 5) -> Column:
    """Number of words in windows of ``window`` words that stand twice or more
    in the array ``words``, the first occurrence included."""
    n = F.size(words)
    starts = F.slice(words, 1, F.greatest(n - (window - 1), F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, window))))

    def covered(h: Column) -> Column:
        # Equal windows come side by side once sorted; the words covered by
        # their starts are counted up to the next start.
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        repeated = _let(
            pairs,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            p,
                            lambda x, i: F.struct(
                                x["at"].alias("at"),
                                (
                                    F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                                    | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
                                ).alias("twice"),
                            ),
                        ),
                        lambda x: x["twice"],
                    ),
                    lambda x: x["at"],
                )
            ),
        )
        return _let(
            repeated,
            lambda r: F.aggregate(
                F.transform(r, lambda x, i: F.least(F.coalesce(F.get(r, i + 1) - x, F.lit(window)), F.lit(window))),
                F.lit(0).cast("bigint"),
                lambda total, x: total + x,
            ),
        )

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(covered(h)))


def measure(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of every document's whole text; a null text counts as empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    long = lambda c: c.cast("bigint")
    split = docs.select(
        F.col(id_column),
        text.alias("_text"),
        F.array_remove(F.split(text, WORD_BREAK), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    return split.select(
        id_column,
        long(F.size("_words")).alias("n_words"),
        long(F.length(F.array_join("_words", ""))).alias("word_chars"),
        long(F.length(F.regexp_replace("_text", r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        repeated_words(F.col("_words")).alias("n_repeat_words"),
        long(F.length(F.regexp_replace("_text", r"[^\p{Lu}]+", ""))).alias("n_capitals"),
        long(F.size("_lines")).alias("n_lines"),
    )


def _level(part: str, whole: str) -> Column:
    """How many cutoffs the rate ``part / whole`` lies above."""
    rate = F.col(part) / F.greatest(F.col(whole), F.lit(1))
    steps = F.floor(F.log(F.greatest(rate, F.lit(1e-9)) / FIRST_CUTOFF) / math.log(CUTOFF_STEP)) + 1
    return F.least(F.greatest(steps, F.lit(0)), F.lit(CUTOFFS)).cast("int")


def _log_gamma(x: Column) -> Column:
    """Stirling's series at x + 8, where it is exact to double precision."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, 5))
    shift = F.log(x)
    for k in range(1, 8):
        shift = shift + F.log(x + k)
    return series - shift


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) and k below the mean; 1 from the mean on."""
    k, n = k.cast("double"), n.cast("double")
    log_first = (
        _log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    )
    # Terms fall faster the further they lie below the mean; ten standard
    # deviations down they no longer change the sum.
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p)) + 40).cast("int")
    down = F.aggregate(
        F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total")),
        lambda s, i: _let(
            s["term"] * (k - i + 1) / (n - k + i) * ((1 - p) / p), lambda t: F.struct(t.alias("term"), (s["total"] + t).alias("total"))
        ),
        lambda s: s["total"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.exp(log_first) * down))


def learn_cutoffs(levels: DataFrame, risk: float, error: float) -> DataFrame:
    """Per stratum (0, 1) the level above which each rule rejects, null if none.

    ``levels`` has a labelled document a row: ``stratum``, ``good`` and one
    level a rule. In each stratum all rules together reject more than ``risk``
    of the good documents with a chance of at most ``error``.
    """
    share, chance = risk / len(RULES), error / len(RULES) / 2
    each = levels.select(
        "stratum", "good", F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("level")) for r in RULES))).alias("x")
    )
    counts = each.groupBy("stratum", F.col("x.rule").alias("rule"), F.col("x.level").alias("level")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    cutoffs = (
        counts.select("stratum", "rule")
        .distinct()
        .select("stratum", "rule", F.explode(F.sequence(F.lit(0), F.lit(CUTOFFS))).alias("level"))
    )
    one = Window.partitionBy("stratum", "rule")
    from_mild = one.orderBy(F.desc("level"))
    above = from_mild.rowsBetween(Window.unboundedPreceding, -1)
    tested = (
        cutoffs.join(counts, ["stratum", "rule", "level"], "left")
        .select(
            "stratum",
            "rule",
            "level",
            F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_out"),
            F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_out"),
            F.sum("good").over(one).alias("all_good"),
            F.sum("bad").over(one).alias("all_bad"),
        )
        .withColumn("p", binomial_at_most(F.col("good_out"), F.col("all_good"), share))
        .withColumn("worst", F.max("p").over(from_mild))
        .where((F.col("worst") <= chance) & (F.col("all_bad") > 0))
        .withColumn("gain", F.col("bad_out") / F.col("all_bad") - GOOD_COSTS * F.col("good_out") / F.col("all_good"))
    )
    best = tested.where("gain > 0").groupBy("stratum", "rule").agg(F.max(F.struct("gain", "level"))["level"].alias("level"))
    return best.groupBy("stratum").agg(*(F.max(F.when(F.col("rule") == r, F.col("level"))).alias(f"{r}_limit") for r in RULES))


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    risk: float = 0.05,
    error: float = 0.1,
    min_words: int = 10,
    max_repeated: float = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad; rows with a
    null label are not used). A document fails the base rules if it has fewer
    than ``min_words`` words or more than ``max_repeated`` percent of its
    words in repeated windows of five words. One row per input row: the id,
    the counts of ``measure``, ``base_failed`` and ``kept``. Without labels,
    or with too few for any guarantee, only the base rules reject.
    """
    measured = stored(
        measure(docs, id_column, text_column).select(
            "*",
            (F.col("n_words") >= SHORT_WORDS).cast("int").alias("stratum"),
            _level("n_symbols", "n_words").alias("symbols"),
            _level("n_capitals", "word_chars").alias("capitals"),
            _level("n_dup_lines", "n_lines").alias("repeated_lines"),
            ((F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))).alias("base_failed"),
        ),
        "measured-documents",
    )
    labelled = labels.where("quality is not null").select(F.col(id_column), (F.col("quality") == 1).alias("good")).distinct()
    # At most one row a stratum.
    limits = F.broadcast(stored(learn_cutoffs(measured.where("not base_failed").join(labelled, id_column), risk, error), "cutoffs"))
    broken = F.lit(False)
    for r in RULES:
        broken = broken | F.coalesce(F.col(r) > F.col(f"{r}_limit"), F.lit(False))
    judged = measured.join(limits, "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~broken)
    return judged.select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
