"""Jobs over observed records: latest versions, quarantine, screening against
the clean rules, violation analytics, and record-versus-solution questions.

Records are screened with their set's rules broadcast (count-checked; a salted
shuffle beyond the bound), so records never move and a set that owns a large
share of them is still spread over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nogood.functions.bits import MAX_MASK_FEATURES
from nogood.operators import history as H
from nogood.operators import screen as SC
from nogood.operators import solutions as S
from nogood.operators.joins import join_small
from nogood.queries.common import job, reused, rule_load, run_dir, table, write_and_read
from nogood.queries.enumeration_jobs import ENUMERATION_CTES, mask_inputs, _solutions
from nogood.queries.rule_jobs import CLEAN_RULES_CTES
from nogood.sources import profiles as P

# DuckDB: latest record versions, their quarantine reason, and the screening
# verdict of every usable record (a rule is broken when all its literals are
# among the record's distinct literals).
RECORD_CTES = r"""
latest AS (
  SELECT record_id, problem_id, site, observed_at, ingested_at, lits FROM profiles
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, observed_at DESC, coalesce(site, '') DESC, problem_id DESC, coalesce(CAST(to_json(lits) AS VARCHAR), 'null') DESC) = 1),
classified AS (
  SELECT l.*, r.n,
    CASE WHEN r.n IS NULL THEN 'unknown_set'
         WHEN l.lits IS NULL THEN 'null_lits'
         WHEN len(l.lits) = 0 THEN 'empty_lits'
         WHEN list_bool_or(list_transform(l.lits, lambda x: x IS NULL OR x = 0 OR abs(x) > r.n)) THEN 'bad_literal'
         WHEN list_bool_or(list_transform(l.lits, lambda x: list_contains(l.lits, -x))) THEN 'contradiction'
    END AS reason
  FROM latest l LEFT JOIN resolved r ON r.problem_id = l.problem_id),
usable AS (SELECT record_id, problem_id, site, observed_at, n, list_distinct(lits) AS lits FROM classified WHERE reason IS NULL),
viol AS (
  SELECT u.record_id, u.problem_id, c.lits FROM usable u JOIN clean c ON c.problem_id = u.problem_id
  WHERE list_has_all(u.lits, c.lits)),
screened AS (
  SELECT u.record_id, u.problem_id, u.site, u.observed_at, u.n, u.lits,
         CAST(count(v.lits) AS INTEGER) AS broken, count(v.lits) > 0 AS blocked
  FROM usable u LEFT JOIN viol v ON v.record_id = u.record_id
  GROUP BY u.record_id, u.problem_id, u.site, u.observed_at, u.n, u.lits)
"""


def _rw(body: str) -> str:
    return "WITH " + CLEAN_RULES_CTES + "," + RECORD_CTES + body


PROFILES_LATEST_SQL = (
    "SELECT record_id, problem_id, site, observed_at, ingested_at, lits FROM profiles "
    "QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, observed_at DESC, coalesce(site, '') DESC, problem_id DESC, coalesce(CAST(to_json(lits) AS VARCHAR), 'null') DESC) = 1"
)
BAD_PROFILES_SQL = _rw("SELECT record_id, problem_id, reason FROM classified WHERE reason IS NOT NULL")
SCREEN_PROFILES_SQL = _rw("SELECT record_id, problem_id, broken, blocked FROM screened")
STREAM_SCREEN_PROFILES_SQL = SCREEN_PROFILES_SQL
PROFILE_VIOLATIONS_SQL = _rw("SELECT record_id, problem_id, lits FROM viol")
PROFILE_VIOLATIONS_LONGFORM_SQL = PROFILE_VIOLATIONS_SQL
RULE_HIT_COUNTS_SQL = _rw(
    """
SELECT c.problem_id, c.lits, count(v.record_id) AS hits FROM clean c
LEFT JOIN viol v ON v.problem_id = c.problem_id AND v.lits = c.lits GROUP BY c.problem_id, c.lits
"""
)
TOP_VIOLATED_RULES_SQL = (
    "WITH h AS (" + RULE_HIT_COUNTS_SQL + "), r AS (SELECT problem_id, CAST(row_number() OVER "
    "(PARTITION BY problem_id ORDER BY hits DESC, lits ASC) AS INTEGER) AS rank, lits, hits FROM h WHERE hits > 0) "
    "SELECT problem_id, rank, lits, hits FROM r WHERE rank <= 10"
)
VIOLATION_RATES_BY_SITE_SQL = _rw(
    """
SELECT problem_id, site, count(*) AS records, count(*) FILTER (WHERE blocked) AS blocked,
       (count(*) FILTER (WHERE blocked))::DOUBLE / count(*) AS rate
FROM screened GROUP BY problem_id, site
"""
)
VIOLATION_DAILY_SQL = _rw(
    """
SELECT problem_id, CAST(observed_at AS DATE) AS day, count(*) AS records, count(*) FILTER (WHERE blocked) AS blocked
FROM screened GROUP BY 1, 2
"""
)
STREAM_VIOLATION_COUNTS_SQL = _rw(
    """
SELECT problem_id, date_trunc('hour', observed_at) AS hour, count(*) AS records, count(*) FILTER (WHERE blocked) AS blocked
FROM screened GROUP BY 1, 2
"""
)
APPROX_VIOLATORS_BY_SITE_SQL = _rw(
    """
, sites AS (SELECT DISTINCT site FROM latest)
SELECT s.site, CAST(count(DISTINCT x.record_id) AS DOUBLE) AS blocked_records
FROM sites s LEFT JOIN screened x ON x.site IS NOT DISTINCT FROM s.site AND x.blocked GROUP BY s.site
"""
)
PROFILE_MASKS_SQL = _rw(
    """
SELECT record_id, problem_id,
  CAST(coalesce(list_sum(list_transform(list_filter(lits, lambda x: x > 0), lambda x: (1::BIGINT << (x - 1)))), 0) AS BIGINT) AS pos,
  CAST(coalesce(list_sum(list_transform(list_filter(lits, lambda x: x < 0), lambda x: (1::BIGINT << (-x - 1)))), 0) AS BIGINT) AS neg
FROM screened WHERE n <= 62
"""
)
_MASKED = (
    "WITH RECURSIVE "
    + ENUMERATION_CTES
    + ","
    + RECORD_CTES
    + """,
pm AS (SELECT record_id, problem_id, n,
  CAST(coalesce(list_sum(list_transform(list_filter(lits, lambda x: x > 0), lambda x: (1::BIGINT << (x - 1)))), 0) AS BIGINT) AS pos,
  CAST(coalesce(list_sum(list_transform(list_filter(lits, lambda x: x < 0), lambda x: (1::BIGINT << (-x - 1)))), 0) AS BIGINT) AS neg
  FROM screened WHERE n <= 62),
agree AS (SELECT p.record_id, p.problem_id, p.n, p.pos, p.neg, s.id FROM pm p JOIN sol s ON s.problem_id = p.problem_id
          AND (s.id & p.pos) = p.pos AND (s.id & p.neg) = 0)
"""
)
PROFILE_COMPLETIONS_SQL = _MASKED + (
    "SELECT p.record_id, p.problem_id, count(a.id) AS completions FROM pm p LEFT JOIN agree a ON a.record_id = p.record_id "
    "GROUP BY p.record_id, p.problem_id"
)
PROFILE_IMPLIED_FEATURES_SQL = _MASKED + """
, ag AS (SELECT record_id, n, pos, neg, bit_and(id) AS a, bit_or(id) AS o FROM agree GROUP BY record_id, n, pos, neg),
  g AS (SELECT record_id, pos, neg, a, o, CAST(unnest(range(1, n + 1)) AS INTEGER) AS var FROM ag)
SELECT record_id, var, (a >> (var - 1)) & 1 = 1 AS present FROM g
WHERE ((pos | neg) >> (var - 1)) & 1 = 0 AND ((a >> (var - 1)) & 1 = 1 OR (o >> (var - 1)) & 1 = 0)
"""
REPAIR_PROFILES_SQL = _MASKED + """
, full_blocked AS (SELECT x.record_id, x.problem_id, p.pos AS code FROM screened x JOIN pm p ON p.record_id = x.record_id
                   WHERE x.blocked AND len(x.lits) = x.n)
SELECT f.record_id, f.problem_id, CAST(min(bit_count(xor(f.code, s.id))) AS INTEGER) AS min_flips
FROM full_blocked f LEFT JOIN sol s ON s.problem_id = f.problem_id GROUP BY f.record_id, f.problem_id
"""


# --------------------------------------------------------------------------
# records


def _latest(spark: SparkSession, folder: str, stored: bool = False) -> DataFrame:
    """Latest record versions; a job that needs them twice asks for them
    ``stored`` first and so shuffles the profiles table once."""
    return reused(spark, ("latest_profiles", folder), lambda: P.latest(table(spark, folder, "profiles")), stored)


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    load = rule_load(spark, folder, stored=True)
    return P.classify(_latest(spark, folder), load.sets.select("problem_id", "n"))


def _screened(spark: SparkSession, folder: str) -> DataFrame:
    """Usable latest records with ``broken`` and ``blocked`` (all record columns kept)."""
    load = rule_load(spark, folder, stored=True)
    records = P.screenable(_classified(spark, folder))
    max_n = load.sets.agg(F.max("n")).collect()[0][0] or 1
    return SC.broken_counts(records, load.clean, SC.word_count(max_n))


@job
def profiles_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every record, upserted into a record table."""
    return P.upsert_latest(spark, table(spark, folder, "profiles"), run_dir(spark, "profiles-latest"))


@job
def bad_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Latest record versions that cannot be screened, with the reason."""
    return _classified(spark, folder).where(F.col("reason").isNotNull()).select("record_id", "problem_id", "reason")


@job
def screen_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable latest record with the number of clean rules it breaks.

    Writes the screened records and the quarantined ones.
    """
    out = run_dir(spark, "screen")
    _latest(spark, folder, stored=True)
    bad_profiles(spark, folder).write.parquet(f"{out}/quarantine")
    screened = _screened(spark, folder).select("record_id", "problem_id", "broken", "blocked")
    return write_and_read(screened, f"{out}/screened")


@job
def profile_violations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (record, broken clean rule)."""
    load = rule_load(spark, folder, stored=True)
    records = P.screenable(_classified(spark, folder))
    max_n = load.sets.agg(F.max("n")).collect()[0][0] or 1
    return SC.violations(records, load.clean, SC.word_count(max_n))


@job
def profile_violations_longform(spark: SparkSession, folder: str) -> DataFrame:
    """``profile_violations`` by long-form set containment (rules looked up by
    literal, then a count of matched literals per record and rule)."""
    load = rule_load(spark, folder, stored=True)
    records = P.screenable(_classified(spark, folder))
    return SC.violations_longform(records, load.clean)


@job
def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean rule with the number of screened records breaking it."""
    load = rule_load(spark, folder, stored=True)
    hits = profile_violations(spark, folder).groupBy("problem_id", "lits").agg(F.count(F.lit(1)).alias("hits"))
    return load.clean.select("problem_id", "lits").join(hits, ["problem_id", "lits"], "left").select(
        "problem_id", "lits", F.coalesce("hits", F.lit(0).cast("bigint")).alias("hits")
    )


@job
def top_violated_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most broken rules of each set (ties by literal list)."""
    hits = rule_hit_counts(spark, folder).where(F.col("hits") > 0)
    w = Window.partitionBy("problem_id").orderBy(F.desc("hits"), F.asc("lits"))
    return (
        hits.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= 10)
        .select("problem_id", "rank", "lits", "hits")
    )


@job
def violation_rates_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Screened and blocked records and their share per set and site."""
    s = _screened(spark, folder)
    g = s.groupBy("problem_id", "site").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("blocked"), 1)).alias("blocked")
    )
    return g.withColumn("rate", F.col("blocked").cast("double") / F.col("records"))


def _utc_day(df: DataFrame, name: str):
    """UTC calendar date of a timestamp column, whatever the session time zone."""
    if dict(df.dtypes)[name] == "timestamp_ntz":
        return F.to_date(F.col(name))
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(name)) / F.lit(86_400_000_000)).cast("int"))


@job
def overturned_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Records of table sets that are blocked by the rules known when they
    arrived but not by today's, or the other way round."""
    load = rule_load(spark, folder, stored=True)
    sets = load.sets.where((F.col("origin") == "table") & F.col("n").isNotNull()).select("problem_id", "n", "semantics")
    records = join_small(_screened(spark, folder), sets.select("problem_id"), ["problem_id"], "left_semi", salt_by=["record_id"])
    records = records.select("record_id", "problem_id", "lits", "blocked", H.utc_micros(records, "ingested_at").alias("arrived"))
    records = write_and_read(records, f"{run_dir(spark, 'overturned')}/records")
    max_n = load.sets.agg(F.max("n")).collect()[0][0] or 1
    versions = H.rule_versions(table(spark, folder, "rule_literals"), sets)
    then = H.blocked_at(records, versions, "arrived", SC.word_count(max_n)).withColumn("blocked_then", F.lit(True))
    both = records.join(then, "record_id", "left").select(
        "record_id", "problem_id", F.coalesce("blocked_then", F.lit(False)).alias("blocked_then"), F.col("blocked").alias("blocked_now")
    )
    return both.where(F.col("blocked_then") != F.col("blocked_now"))


@job
def violation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Screened and blocked records per set and UTC observation day."""
    s = _screened(spark, folder)
    return s.groupBy("problem_id", _utc_day(s, "observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("blocked"), 1)).alias("blocked")
    )


@job
def approx_violators_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct blocked records per site. Rows are one per record here, so a
    plain count is exact and costs less than a sketch."""
    sites = _latest(spark, folder, stored=True).select("site").distinct()
    s = _screened(spark, folder).where(F.col("blocked"))
    est = s.groupBy("site").agg(F.count("record_id").cast("double").alias("blocked_records"))
    return sites.join(est, sites["site"].eqNullSafe(est["site"]), "left").select(
        sites["site"], F.coalesce(est["blocked_records"], F.lit(0.0)).alias("blocked_records")
    )


# --------------------------------------------------------------------------
# records against solutions


def _masked_records(spark: SparkSession, folder: str) -> DataFrame:
    """Usable latest records of sets with n <= 62, with masks ``pos`` and ``neg``."""
    return S.record_masks(P.screenable(_classified(spark, folder)).where(F.col("n") <= MAX_MASK_FEATURES))


@job
def profile_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Known-present and known-absent masks of every screened record (n <= 62)."""
    return _masked_records(spark, folder).select("record_id", "problem_id", "pos", "neg")


@job
def profile_completions(spark: SparkSession, folder: str) -> DataFrame:
    """Solutions of the set agreeing with each screened record (n <= 62)."""
    recs = _masked_records(spark, folder).select("record_id", "problem_id", "pos", "neg", "n")
    return S.completions(recs, _solutions(spark, folder)).select("record_id", "problem_id", "completions")


@job
def profile_implied_features(spark: SparkSession, folder: str) -> DataFrame:
    """Unlisted features fixed in every agreeing solution."""
    _, _, sets = mask_inputs(spark, folder)
    recs = _masked_records(spark, folder).select("record_id", "problem_id", "pos", "neg", "n")
    return S.implied(S.completions(recs, _solutions(spark, folder)), sets)


@job
def profile_completable(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each screened record can be completed without breaking a rule."""
    from nogood.operators.complete import completable

    load = rule_load(spark, folder, stored=True)
    screened = _screened(spark, folder)
    return completable(spark, screened, load, _solutions(spark, folder), run_dir(spark, "completable"))


@job
def repair_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest feature changes that make each blocked complete record allowed."""
    complete = _screened(spark, folder).where((F.col("n") <= MAX_MASK_FEATURES) & F.col("blocked") & (F.size("lits") == F.col("n")))
    codes = S.record_masks(complete).select("record_id", "problem_id", F.col("pos").alias("code"), "n")
    return S.repair(codes, _solutions(spark, folder))


__all__ = [
    "profiles_latest",
    "bad_profiles",
    "screen_profiles",
    "profile_violations",
    "rule_hit_counts",
    "top_violated_rules",
    "violation_rates_by_site",
    "violation_daily",
    "overturned_verdicts",
    "approx_violators_by_site",
    "profile_masks",
    "profile_completions",
    "profile_implied_features",
    "profile_completable",
    "repair_profiles",
]
