"""Distributed ingest of rule text files (DIMACS-like lines).

Lines come as rows ``(path, line_no, value)`` -- from ``rule_lines`` or from
``read_rule_files`` over raw files. Tokens are split on runs of ASCII space,
tab and CR. A header line starts with token ``p``: ``p cnf <n> <declared>``;
the last header of a file counts. A rule line starts with an optional ``-``
then a digit and must end with ``0``; every other line (comments, ``%``,
blanks) is ignored. A lone ``0`` is an empty rule and is skipped.

Malformed rule lines are not silently mangled: each gets the first reason that
applies, in this order: ``no_header`` (no feature count for the set),
``not_integer``, ``no_terminator``, ``inner_zero``, ``out_of_range``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nogood.functions.literals import tokens
from nogood.functions.once import computed_once

INTEGER_TOKEN = "^-?[0-9]+$"
RULE_LINE_START = r"^[ \t\r]*-?[0-9]"
HEADER_LINE_START = r"^[ \t\r]*p(?![^ \t\r])"


def read_rule_files(spark: SparkSession, paths) -> DataFrame:
    """Raw text files as ``(path, line_no, value)`` rows, one per line.

    ``path`` is the plain file path, without a scheme such as ``file:``, as rule
    sets name their files. Line feeds and carriage returns end a line. Line
    numbers come from the position in the file, so each file is read whole by one
    task (``wholetext``) and split on the executors.
    """
    # The metadata column holds a URI, in which a plus sign is no blank.
    plain = F.regexp_replace(F.regexp_replace("_metadata.file_path", r"^[a-z0-9]+:(//[^/]*)?", ""), r"\+", "%2B")
    files = spark.read.text(paths, wholetext=True).select(F.url_decode(plain).alias("path"), F.col("value"))
    return files.select(
        "path", F.posexplode(F.split(F.col("value"), "\r\n|[\r\n]")).alias("pos", "value")
    ).select("path", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def headers(rule_lines: DataFrame) -> DataFrame:
    """Last ``p`` header per file: ``path, header_n, declared``."""
    heads = rule_lines.where(F.col("value").rlike(HEADER_LINE_START)).select("path", "line_no", tokens(F.col("value")).alias("t"))
    last = heads.groupBy("path").agg(F.max_by(F.col("t"), F.col("line_no")).alias("t"))
    return last.select(
        "path",
        F.try_element_at(F.col("t"), F.lit(3)).try_cast("int").alias("header_n"),
        F.try_element_at(F.col("t"), F.lit(4)).try_cast("bigint").alias("declared"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Tag every rule line of text sets.

    ``lines`` must carry ``path, line_no, value, problem_id, n, semantics`` (``n`` may be
    null). Returns the rule lines only, with ``lits array<int>`` (the
    distinct literals of a valid line, as written), ``empty`` (lone zero) and
    ``reason`` (null when usable).
    """
    rl = computed_once(lines.where(F.col("value").rlike(RULE_LINE_START)), t=tokens(F.col("value")))
    all_int = F.forall(F.col("t"), lambda x: x.rlike(INTEGER_TOKEN))
    rl = computed_once(rl, ints=F.when(all_int, F.transform(F.col("t"), lambda x: x.try_cast("bigint"))))
    all_int = F.col("ints").isNotNull()
    size = F.size(F.col("t"))
    last = F.try_element_at(F.col("ints"), F.lit(-1))
    body = F.slice(F.col("ints"), 1, size - 1)
    empty = F.coalesce(all_int & (size == 1) & (last == 0), F.lit(False))
    reason = (
        F.when(empty, F.lit(None).cast("string"))
        .when(F.col("n").isNull(), "no_header")
        .when(~all_int, "not_integer")
        .when(F.coalesce(last != 0, F.lit(True)), "no_terminator")
        .when(F.exists(body, lambda x: x == 0), "inner_zero")
        .when(F.exists(body, lambda x: x.isNull() | (F.abs(x) > F.col("n"))), "out_of_range")
    )
    rl = computed_once(rl, empty=empty, reason=reason)
    usable = F.col("reason").isNull() & ~F.col("empty")
    rl = computed_once(rl, lits=F.when(usable, F.array_distinct(body.cast("array<int>"))))
    return rl.select("problem_id", "semantics", "path", "line_no", "value", "empty", "reason", "lits")
