"""Each query against its DuckDB reference SQL, on the regular tables and on the odd copy."""

from __future__ import annotations

import pytest

from tabcourier.plans import bucket, dependencies, extracts, fragments, profiles, reconcile, replies, reports, views
from tests.compare import assert_same

CASES = [
    ("classify_response", replies.classify_response_job, replies.CLASSIFIED_REPLIES_SQL),
    ("delivery_summary", replies.delivery_summary_job, replies.RUN_SUMMARY_SQL),
    ("split_delivery_summary", replies.split_delivery_summary_job, replies.SPLIT_SUMMARY_SQL),
    ("resend_candidates", replies.resend_candidates_job, replies.RESEND_CANDIDATES_SQL),
    ("sync_coverage", replies.sync_coverage_job, replies.SYNC_COVERAGE_SQL),
    ("latest_table_status", dependencies.latest_table_status_job, dependencies.LATEST_TABLE_STATUS_SQL),
    ("table_uri", dependencies.table_uri_job, dependencies.TABLE_URI_SQL),
    ("measure_order", views.measure_order_job, views.MEASURE_ORDER_SQL),
    ("parse_formatted_number", views.parse_formatted_number_job, views.PARSED_NUMBERS_SQL),
    ("slugify", views.slugify_job, views.SLUGS_SQL),
    ("date_spine", extracts.date_spine_job, extracts.DATE_SPINE_SQL),
    ("export_reconciliation", reconcile.export_reconciliation_job, reconcile.ONE_SIDED_LINES_SQL),
    ("path_parts", bucket.path_parts_job, bucket.PATH_PARTS_SQL),
    ("join_recipients", reports.join_recipients_job, reports.JOINED_RECIPIENTS_SQL),
    ("partner_description_cleanup", fragments.partner_description_cleanup_job, fragments.CLEAN_DESCRIPTIONS_SQL),
    ("late_rows_by_account", fragments.late_rows_by_account_job, fragments.LATE_ROWS_SQL),
    ("previous_sunday", fragments.previous_sunday_job, fragments.WEEK_FOLDERS_SQL),
    ("pick_per_group", fragments.pick_per_group_job, fragments.FIRST_AND_LAST_SQL),
    ("profile_upsert", profiles.profile_upsert_job, profiles.MERGED_PROFILES_SQL),
    ("profile_lookup", profiles.profile_lookup_job, profiles.REPLIED_PROFILES_SQL),
    ("number_rows", profiles.number_rows_job, profiles.NUMBERED_CELLS_SQL),
    ("split_even", profiles.split_even_job, profiles.EVEN_SPLITS_SQL),
    ("burst_by_audience", reports.burst_by_audience_job, reports.BURST_SQL),
    ("audience_coverage", reports.audience_coverage_job, reports.COVERAGE_SQL),
    ("apply_filter_set", reports.apply_filter_set_job, reports.FILTER_SET_SQL),
    ("filter_suffix", reports.filter_suffix_job, reports.FILTER_SUFFIX_SQL),
    ("group_dependencies", dependencies.group_dependencies_job, dependencies.GROUPED_DEPENDENCIES_SQL),
    ("readiness_gate", dependencies.readiness_gate_job, dependencies.READINESS_SQL),
    ("measure_cell_conflicts", views.measure_cell_conflicts_job, views.CELL_CONFLICTS_SQL),
    ("reconciliation_summary", reconcile.reconciliation_summary_job, reconcile.RECONCILIATION_SUMMARY_SQL),
    ("export_field_changes", reconcile.export_field_changes_job, reconcile.FIELD_CHANGES_SQL),
    ("format_run_time", replies.format_run_time_job, replies.RUN_FINISH_TIMES_SQL),
    ("filter_by_extension", bucket.filter_by_extension_job, bucket.ATTACHMENT_SELECTION_SQL),
    ("fragment_quarantine", fragments.fragment_quarantine_job, fragments.QUARANTINE_SQL),
    ("account_order", fragments.account_order_job, fragments.ACCOUNT_ORDER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, duck, name, job, sql):
    assert_same(job(spark, sf), duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, name, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
