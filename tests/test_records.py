"""Record jobs without reference SQL, cross-checked against jobs that have it."""

from __future__ import annotations

from pyspark.sql import functions as F

from nogood.queries import record_jobs as RJ


def test_completable_agrees_with_completion_counts(spark, odd_dir):
    flags = RJ.profile_completable(spark, odd_dir)
    counts = RJ.profile_completions(spark, odd_dir)
    j = counts.join(flags, ["record_id", "problem_id"], "inner")
    assert j.count() == counts.count()
    assert j.where(F.col("completable") != (F.col("completions") > 0)).count() == 0


def test_approx_violators_close_to_exact(spark, small_dir):
    est = {r.site: r.blocked_records for r in RJ.approx_violators_by_site(spark, small_dir).collect()}
    exact = {}
    screened = RJ.screen_profiles(spark, small_dir).where("blocked")
    latest = RJ.profiles_latest(spark, small_dir).select("record_id", "site")
    for r in screened.join(latest, "record_id").groupBy("site").count().collect():
        exact[r.site] = r["count"]
    for site, n in exact.items():
        assert abs(est[site] - n) <= max(2.0, 0.05 * n)
