"""Tables that a job uses more than once are made from the raw tables only once."""

from nogood.queries import record_jobs as RJ
from nogood.queries.common import job
from nogood.queries.enumeration_jobs import mask_inputs, snapshot_check


def _reads(rows, table):
    return any(f"/{table}.parquet" in path for path in rows.inputFiles())


def test_rules_are_read_back_and_not_parsed_again(spark, small_dir):
    _, masks, sets = mask_inputs(spark, small_dir)
    assert masks.count() > 0 and sets.count() > 0
    assert not _reads(masks, "rule_lines") and not _reads(masks, "rule_literals")
    assert not _reads(sets, "rule_lines")


def test_stored_records_are_read_back_from_the_first_use_on(spark, small_dir):
    @job
    def twice(spark, folder):
        first = RJ._latest(spark, folder, stored=True)
        assert not _reads(first, "profiles")
        assert RJ._latest(spark, folder).inputFiles() == first.inputFiles()
        return first

    assert twice(spark, small_dir).count() == RJ.profiles_latest(spark, small_dir).count()


def test_overturned_verdicts_screen_the_records_once(spark, small_dir):
    assert not _reads(RJ.overturned_verdicts(spark, small_dir), "profiles")


def test_saved_frontier_rows_are_checked_against_stored_rules(spark, small_dir):
    assert not _reads(snapshot_check(spark, small_dir), "rule_lines")
