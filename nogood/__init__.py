"""nogood: rule sets of forbidden feature combinations, on Spark.

A rule set lists *nogoods*: combinations of signed features (``7`` = feature 7
present, ``-7`` = absent) that may not occur together. The library loads rule
sets from text files and long-form tables, screens tables of observed records
against them, and enumerates every allowed profile of many rule sets at once by
growing a distributed frontier one feature at a time.

Layout:

* ``nogood.sources``   -- table readers, rule text / long-form ingest, snapshots,
  latest-record upserts.
* ``nogood.functions`` -- Column expressions (bit masks, literal arrays, tokens).
* ``nogood.operators`` -- DataFrame operators (rules, frontier steps, screening,
  feature order, solution analytics, word count).
* ``nogood.plans``     -- the iterative enumeration jobs and end-to-end runs.
* ``nogood.streaming`` -- Structured Streaming versions of the record jobs.
* ``nogood.queries``   -- one function per named query, ``(spark, folder)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
