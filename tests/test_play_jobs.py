"""Every read-only job agrees with its DuckDB statement, on the regular and the odd tables."""

import pytest

from support import assert_same, duck
from datecull.plans import play_jobs as J

PAIRS = [
    (J.entry_orders_purge, J.ORDERS_SURVIVORS_SQL),
    (J.scan_plays, J.PLAYS_AS_STORED_SQL),
    (J.match_campaign_day, J.CAMPAIGN_DAY_ROWS_SQL),
    (J.delete_campaign_day, J.WITHOUT_CAMPAIGN_DAY_SQL),
    (J.album_match_range, J.ALBUM_MATCHED_SQL),
    (J.album_purge_range, J.ALBUM_SURVIVORS_SQL),
    (J.plays_purge_whole_day, J.PLAYS_WHOLE_DAY_SURVIVORS_SQL),
    (J.plays_purge_exact, J.PLAYS_EXACT_SURVIVORS_SQL),
    (J.plays_purge_by_arrival, J.PLAYS_ARRIVAL_SURVIVORS_SQL),
    (J.track_purge_range, J.TRACK_SURVIVORS_SQL),
    (J.replay_deleted_days, J.ALBUM_WITHOUT_DELETED_DAYS_SQL),
    (J.album_purge_report, J.ALBUM_REPORT_SQL),
    (J.album_approx_report, J.ALBUM_REPORT_ESTIMATE_SQL),
    (J.track_purge_report, J.TRACK_REPORT_SQL),
    (J.plays_exact_vs_day_gap, J.PLAYS_GAP_SQL),
    (J.album_rows_per_day, J.ALBUM_ROWS_PER_DAY_SQL),
    (J.album_purge_reconcile, J.ALBUM_RECONCILE_SQL),
    (J.play_date_profile, J.PLAY_DATE_PROFILE_SQL),
    (J.track_date_anomalies, J.TRACK_DATE_ANOMALIES_SQL),
    (J.play_tables_dry_run, J.PLAY_TABLES_DRY_RUN_SQL),
    (J.audit_run_summary, J.AUDIT_RUN_SUMMARY_SQL),
    (J.audit_day_status, J.AUDIT_DAY_STATUS_SQL),
    (J.interrupted_runs, J.INTERRUPTED_RUNS_SQL),
    (J.purged_day_coverage, J.PURGED_DAY_COVERAGE_SQL),
    (J.late_plays_after_purge, J.LATE_PLAYS_SQL),
    (J.rollup_purge_residue, J.PURGE_RESIDUE_SQL),
    (J.validate_purge_requests, J.VALIDATE_REQUESTS_SQL),
    (J.album_day_scalars, J.ALBUM_DAY_SCALARS_SQL),
    (J.audit_predicate_drift, J.AUDIT_PREDICATE_DRIFT_SQL),
    (J.late_album_loads_after_purge, J.LATE_ALBUM_LOADS_SQL),
    (J.plays_purge_sessions, J.PLAYS_SESSION_SURVIVORS_SQL),
    (J.merged_purge_requests, J.MERGED_REQUESTS_SQL),
    (J.album_suspect_days, J.ALBUM_SUSPECT_DAYS_SQL),
    (J.album_request_impact, J.ALBUM_REQUEST_IMPACT_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_flagship_row_counts(spark):
    import os
    root = os.environ["TEST_DATA_DIR"]
    assert J.entry_orders_purge(spark, os.path.join(root, "sf0.001")).count() == 1320
    assert J.entry_orders_purge(spark, os.path.join(root, "sf0.01")).count() == 13154


def test_reports_keep_empty_days(spark, folder):
    report = J.album_purge_report(spark, folder)
    assert report.count() == 294
    total = report.groupBy().sum("rows_matched").first()[0]
    removed = J.album_match_range(spark, folder).count()
    assert total == removed
