"""Named jobs over a data folder.

Every public function here takes ``(spark, folder)`` -- a folder holding one
Parquet file per input table -- and returns a DataFrame. Jobs whose purpose
is to persist something (clean rules, quarantine tables, solutions,
snapshots, reports) write it below a fresh run folder inside the session's
checkpoint directory and return what they wrote, read back.

Modules: ``rule_jobs`` (loading and describing rules), ``enumeration_jobs``
(frontier search), ``pattern_jobs`` (short forms, counts and marginals of
allowed profiles, wide sets, gains of dropped rules), ``record_jobs`` (latest
records and screening), ``extra_jobs`` (minimal cores), ``text_jobs`` (document word count). The Structured Streaming record
jobs live in ``nogood.streaming``.
"""
