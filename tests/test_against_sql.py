"""Compare each job that can be expressed in SQL with its reference query, row by row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhall.catalogue import jobs
from tallyhall.plans import sql
from tallyhall.streaming import sql as streaming
from tests.support import assert_same_rows, query

STATEMENTS = {
    "programme_report": sql.PROGRAMME_REPORT_CHECKS,
    "event_headlines": sql.EVENT_HEADLINES,
    "weekly_engagement": sql.WEEKLY_ENGAGEMENT,
    "entity_engagement_counts": sql.ENGAGEMENTS_BY_SCHOOL,
    "area_coverage": sql.AREA_COVERAGE,
    "engagement_headlines": sql.ENGAGEMENT_HEADLINES,
    "volunteers_by_area": sql.VOLUNTEERS_BY_AREA,
    "volunteer_headlines": sql.VOLUNTEER_HEADLINES,
    "media_by_medium": sql.ARTICLES_BY_MEDIUM,
    "media_monthly_tags": sql.MONTHLY_TAGS,
    "media_headlines": sql.MEDIA_HEADLINES,
    "social_headlines": sql.SOCIAL_HEADLINES,
    "clean_metric_sheets": sql.CLEAN_METRICS,
    "theme_tables": sql.THEME_TABLES,
    "area_metrics": sql.AREA_METRICS,
    "strand_summary": sql.STRAND_SUMMARY,
    "applied_vs_funded": sql.APPLIED_VS_FUNDED,
    "scheme_scorecard": sql.SCHEME_SCORECARD,
    "strand_scorecard": sql.STRAND_SCORECARD,
    "site_data_build": sql.SCHEME_PANELS,
    "area_map_table": sql.VOLUNTEER_MAP,
    "school_engagement_map": sql.SCHOOL_ENGAGEMENT_MAP,
    "grant_ward_maps": sql.GRANT_WARD_MAPS,
    "labelled_kpis": sql.LABELLED_MEDIA_FIGURES,
    "labelled_series": sql.LABELLED_PUPIL_SERIES,
    "kpi_lookup": sql.KPI_LOOKUP,
    "labelled_dates": sql.LABELLED_DATES,
    "labelled_cells": sql.LABELLED_CELLS,
    "funded_art_forms": sql.FUNDED_ART_FORMS,
    "theme_csv_export": sql.THEME_CSV_LINES,
    "layout_scan": sql.LAYOUT_ROWS,
    "media_export": sql.MEDIA_EXPORT,
    "metrics_dataset": sql.METRICS_BY_FOLDER,
    "sheet_usage": sql.SHEET_USAGE,
    "theme_catalogue": sql.THEME_CATALOGUE,
    "decode_list_column": sql.DECODED_LISTS,
    "media_union_sorted": sql.TIMELINE,
    "fuzzy_canonicalize": sql.CANONICAL_WARDS,
    "fuzzy_school_match": sql.SCHOOL_MATCHES,
    "spine_join": sql.SPINE_SUMMARY,
    "label_join": sql.SUMMARY_BY_METRIC,
    "paired_inner_join": sql.STAGE_PAIRS,
    "resample_weekly": sql.WEEKLY_SERIES_BY_PROGRAMME,
    "reconcile_totals": sql.RECONCILED_TOTALS,
    "unassigned_residual": sql.UNASSIGNED_RESIDUAL,
    "grant_quarterly_upsert": sql.CURRENT_METRICS,
    "social_weekly_upsert": sql.CURRENT_WEEKS,
    "media_monthly_refresh": sql.MONTHLY_SUMMARY,
    "grant_revision_diff": sql.REVISION_DIFF,
    "grant_cell_validation": sql.FAULTY_CELLS,
    "subtotal_audit": sql.SUBTOTAL_AUDIT,
    "ward_match_review": sql.WARD_MATCH_REVIEW,
    "school_event_validation": sql.ENTRY_PROBLEMS,
    "volunteer_cumulative_audit": sql.CUMULATIVE_AUDIT,
    "media_feed_overlap": sql.FEED_OVERLAP,
    "grant_quarterly_accrual": sql.QUARTERLY_ACCRUAL,
    "diversity_success_rates": sql.SUCCESS_RATES,
    "diversity_safe_release": sql.SAFE_RELEASE,
    "latest_value_headlines": sql.LATEST_VALUE_HEADLINES,
    "ticket_monthly_flows": sql.TICKET_MONTHLY_FLOWS,
    "social_weekly_combined": sql.COMBINED_WEEKS,
    "ward_profile": sql.WARD_PROFILE,
    "volunteer_funnel": sql.VOLUNTEER_FUNNEL,
    "unengaged_schools": sql.UNENGAGED_SCHOOLS,
    "unique_schools_by_week": sql.UNIQUE_SCHOOLS_BY_WEEK,
    "media_top_outlets": sql.TOP_OUTLETS,
    "stream_weekly_engagement": streaming.WEEKLY_TOTALS,
    "stream_media_monthly_tags": streaming.REGION_TAG_COUNTS,
    "stream_media_distinct_articles": streaming.DISTINCT_ARTICLES,
    "stream_social_latest": streaming.LATEST_AUDIENCE,
    "stream_ward_engagement": streaming.WARD_TOTALS,
    "stream_school_spells": streaming.SCHOOL_SPELLS,
    "stream_event_coverage": streaming.EVENT_COVERAGE,
    "metric_alias_groups": sql.METRIC_ALIAS_GROUPS,
    "configured_reports": sql.CORRECTED_REPORT_CHECKS,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because one small job leaves most cores idle."""

    def run_job(job):
        result_df = jobs()[job](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected = dict.fromkeys(
        test.callspec.params["job"]
        for test in request.session.items
        if test.path == request.path
    )
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(results, data_dir, job):
    columns, rows = results[job].result()
    expected = query(data_dir, STATEMENTS[job])
    assert columns == expected.columns
    assert_same_rows(rows, expected.fetchall())
