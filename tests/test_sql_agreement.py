"""Every query with a SQL statement returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same
from encore.plans import (
    approx, audits, drift, listeners, listening, model_tables, overlaps, payouts, plan_changes, reconciliation, restatements,
    subscriptions, taste,
)

CASES = [
    (subscriptions.subscription_survival, subscriptions.SUBSCRIPTION_SURVIVAL_SQL),
    (payouts.artist_payout_shares, payouts.ARTIST_PAYOUT_SHARES_SQL),
    (overlaps.simultaneous_listens, overlaps.SIMULTANEOUS_LISTENS_SQL),
    (reconciliation.layer_reconciliation, reconciliation.LAYER_RECONCILIATION_SQL),
    (restatements.monthly_restatements, restatements.MONTHLY_RESTATEMENTS_SQL),
    (plan_changes.plan_change_effect, plan_changes.PLAN_CHANGE_EFFECT_SQL),
    (listening.listening_by_genre_and_plan, listening.LISTENING_BY_GENRE_AND_PLAN_SQL),
    (listening.daily_listening_summary, listening.DAILY_LISTENING_SUMMARY_SQL),
    (listening.top_tracks_by_month, listening.TOP_TRACKS_BY_MONTH_SQL),
    (listening.top_artists_by_country, listening.TOP_ARTISTS_BY_COUNTRY_SQL),
    (listening.device_mix_by_country, listening.DEVICE_MIX_BY_COUNTRY_SQL),
    (listening.carryable_share_by_month, listening.CARRYABLE_SHARE_BY_MONTH_SQL),
    (listening.listener_profiles, listening.LISTENER_PROFILES_SQL),
    (listening.artist_monthly_listeners, listening.ARTIST_MONTHLY_LISTENERS_SQL),
    (listening.track_completion_rates, listening.TRACK_COMPLETION_RATES_SQL),
    (listening.track_skip_rates, listening.TRACK_SKIP_RATES_SQL),
    (listening.weekend_vs_weekday_listening, listening.WEEKEND_VS_WEEKDAY_LISTENING_SQL),
    (listening.listener_cohort_retention, listening.LISTENER_COHORT_RETENTION_SQL),
    (listening.rolling_active_listeners, listening.ROLLING_ACTIVE_LISTENERS_SQL),
    (listening.listen_gap_stats, listening.LISTEN_GAP_STATS_SQL),
    (listening.release_era_listening, listening.RELEASE_ERA_LISTENING_SQL),
    (listening.album_category_popularity, listening.ALBUM_CATEGORY_POPULARITY_SQL),
    (listening.country_genre_matrix, listening.COUNTRY_GENRE_MATRIX_SQL),
    (listening.listening_cube, listening.LISTENING_CUBE_SQL),
    (listening.listener_genre_diversity, listening.LISTENER_GENRE_DIVERSITY_SQL),
    (listening.artist_country_reach, listening.ARTIST_COUNTRY_REACH_SQL),
    (listening.weekly_track_trend, listening.WEEKLY_TRACK_TREND_SQL),
    (model_tables.clean_listens, model_tables.SILVER_LISTENS_SQL),
    (model_tables.clean_tracks, model_tables.SILVER_TRACKS_SQL),
    (model_tables.clean_artists, model_tables.SILVER_ARTISTS_SQL),
    (model_tables.clean_listeners, model_tables.SILVER_LISTENERS_SQL),
    (model_tables.clean_calendar, model_tables.SILVER_CALENDAR_SQL),
    (model_tables.calendar_week_numbers, model_tables.CALENDAR_WEEK_NUMBERS_SQL),
    (model_tables.track_recent_flags, model_tables.TRACK_RECENT_FLAGS_SQL),
    (model_tables.expectation_report, model_tables.EXPECTATION_REPORT_SQL),
    (model_tables.change_rejects, model_tables.CHANGE_REJECTS_SQL),
    (model_tables.listen_history, model_tables.LISTEN_HISTORY_SQL),
    (model_tables.track_history, model_tables.TRACK_HISTORY_SQL),
    (model_tables.artist_history, model_tables.ARTIST_HISTORY_SQL),
    (model_tables.listener_history, model_tables.LISTENER_HISTORY_SQL),
    (model_tables.calendar_current, model_tables.CALENDAR_CURRENT_SQL),
    (model_tables.listen_wide_all_versions, model_tables.LISTEN_WIDE_ALL_VERSIONS_SQL),
    (model_tables.listen_wide_current, model_tables.LISTEN_WIDE_CURRENT_SQL),
    (model_tables.listen_wide_as_of, model_tables.LISTEN_WIDE_AS_OF_SQL),
    (audits.feed_redelivery_audit, audits.FEED_REDELIVERY_AUDIT_SQL),
    (audits.late_change_audit, audits.LATE_CHANGE_AUDIT_SQL),
    (audits.feed_arrival_lag, audits.FEED_ARRIVAL_LAG_SQL),
    (audits.column_null_profile, audits.COLUMN_NULL_PROFILE_SQL),
    (audits.date_key_mismatch_check, audits.DATE_KEY_MISMATCH_CHECK_SQL),
    (audits.history_version_counts, audits.HISTORY_VERSION_COUNTS_SQL),
    (audits.orphan_listen_report, audits.ORPHAN_LISTEN_REPORT_SQL),
    (audits.orphan_track_artists, audits.ORPHAN_TRACK_ARTISTS_SQL),
    (audits.calendar_gap_check, audits.CALENDAR_GAP_CHECK_SQL),
    (listeners.listener_snapshot_as_of, listeners.LISTENER_SNAPSHOT_AS_OF_SQL),
    (listeners.listener_changes_between, listeners.LISTENER_CHANGES_BETWEEN_SQL),
    (listeners.plan_transitions, listeners.PLAN_TRANSITIONS_SQL),
    (listeners.subscription_daily_counts, listeners.SUBSCRIPTION_DAILY_COUNTS_SQL),
    (listeners.listener_current_mix, listeners.LISTENER_CURRENT_MIX_SQL),
    (listeners.listener_email_check, listeners.LISTENER_EMAIL_CHECK_SQL),
    (listeners.email_failures_by_channel, listeners.EMAIL_FAILURES_BY_CHANNEL_SQL),
    (listeners.listener_latest_email, listeners.LISTENER_LATEST_EMAIL_SQL),
    (approx.approx_top_tracks, approx.APPROX_TOP_TRACKS_SQL),
    (drift.wide_table_drift, drift.WIDE_TABLE_DRIFT_SQL),
    (taste.listener_similarity_components, taste.LISTENER_SIMILARITY_COMPONENTS_SQL),
    (taste.artist_listener_overlap, taste.ARTIST_LISTENER_OVERLAP_SQL),
    (taste.co_listened_track_pairs, taste.CO_LISTENED_TRACK_PAIRS_SQL),
    (taste.artist_similarity_neighbours, taste.ARTIST_SIMILARITY_NEIGHBOURS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same(query(spark, root), root, sql)


def test_tracks_sorted_by_id(spark, odd):
    assert_same(model_tables.tracks_sorted_by_id(spark, odd), odd, model_tables.TRACKS_SORTED_BY_ID_SQL,
                ordered=True)
