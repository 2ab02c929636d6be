"""Every job of the library by name, for the command line and for tests."""

from __future__ import annotations

from teamlens.plans import metric_jobs, quality_jobs, refresh, report_jobs, staging_jobs, upkeep

JOBS = {
    "stage_teams": staging_jobs.stage_teams,
    "stage_memberships": staging_jobs.stage_memberships,
    "stage_memberships_strict": staging_jobs.stage_memberships_strict,
    "stage_events": staging_jobs.stage_events,
    "stage_event_rsvps": staging_jobs.stage_event_rsvps,
    "quarantine_rejected_rows": staging_jobs.quarantine_rejected_rows,
    "staging_row_counts": staging_jobs.staging_row_counts,
    "orphan_references": staging_jobs.orphan_references,
    "daily_active_teams": metric_jobs.daily_active_teams,
    "rsvp_summary": metric_jobs.rsvp_summary,
    "attendance_rate_30_days": metric_jobs.attendance_rate_30_days,
    "new_vs_returning_members": metric_jobs.new_vs_returning_members,
    "events_per_region": metric_jobs.events_per_region,
    "check_not_null": quality_jobs.check_not_null,
    "check_unique": quality_jobs.check_unique,
    "check_accepted_values": quality_jobs.check_accepted_values,
    "check_attendance_rate": quality_jobs.check_attendance_rate,
    "check_daily_active_teams": quality_jobs.check_daily_active_teams,
    "check_events_per_region": quality_jobs.check_events_per_region,
    "check_member_counts": quality_jobs.check_member_counts,
    "reconcile_rsvp_summary": quality_jobs.reconcile_rsvp_summary,
    "reconcile_rsvp_summary_reverse": quality_jobs.reconcile_rsvp_summary_reverse,
    "audit_checks": quality_jobs.audit_checks,
    "load_raw_tables": refresh.load_raw_tables,
    "refresh_all": refresh.refresh_all,
    "refresh_from_csv": refresh.refresh_from_csv,
    "repair_raw_tables": upkeep.repair_raw_tables,
    "refresh_selected": refresh.refresh_selected,
    "publish_marts_views": refresh.publish_marts_views,
    "export_marts_jdbc": refresh.export_marts_jdbc,
    "daily_active_teams_by_country": report_jobs.daily_active_teams_by_country,
    "monthly_active_teams": report_jobs.monthly_active_teams,
    "weekly_active_members": report_jobs.weekly_active_members,
    "approx_daily_active_teams": report_jobs.approx_daily_active_teams,
    "approx_weekly_active_members": report_jobs.approx_weekly_active_members,
    "approx_distinct_invitees_per_event": report_jobs.approx_distinct_invitees_per_event,
    "member_retention_cohorts": report_jobs.member_retention_cohorts,
    "member_answer_streaks": report_jobs.member_answer_streaks,
    "hosting_gaps_per_team": report_jobs.hosting_gaps_per_team,
    "membership_growth_weekly": report_jobs.membership_growth_weekly,
    "join_week_cohorts": report_jobs.join_week_cohorts,
    "dormant_teams": report_jobs.dormant_teams,
    "first_event_lag_per_team": report_jobs.first_event_lag_per_team,
    "latest_rsvp_answers": report_jobs.latest_rsvp_answers,
    "event_attendance_latest": report_jobs.event_attendance_latest,
    "unanswered_upcoming_invites": report_jobs.unanswered_upcoming_invites,
    "rsvp_running_totals": report_jobs.rsvp_running_totals,
    "attendance_rate_by_team_30_days": report_jobs.attendance_rate_by_team_30_days,
    "invite_acceptance_rate_30_days": report_jobs.invite_acceptance_rate_30_days,
    "trailing_attendance_rate_daily": report_jobs.trailing_attendance_rate_daily,
    "response_lead_time_stats": report_jobs.response_lead_time_stats,
    "approx_response_lead_time_quantiles": report_jobs.approx_response_lead_time_quantiles,
    "team_engagement_summary": report_jobs.team_engagement_summary,
    "top_teams_per_country": report_jobs.top_teams_per_country,
    "cross_team_rsvps": report_jobs.cross_team_rsvps,
    "teams_per_activity": report_jobs.teams_per_activity,
    "silent_teams": report_jobs.silent_teams,
    "members_without_rsvps": report_jobs.members_without_rsvps,
    "admin_share_per_team": report_jobs.admin_share_per_team,
    "events_per_country_month": report_jobs.events_per_country_month,
    "events_per_country_activity": report_jobs.events_per_country_activity,
    "events_per_region_rollup": report_jobs.events_per_region_rollup,
    "event_time_anomalies": report_jobs.event_time_anomalies,
    "coordinate_anomalies": report_jobs.coordinate_anomalies,
    "duplicate_raw_rows": report_jobs.duplicate_raw_rows,
    "conflicting_rsvp_answers": report_jobs.conflicting_rsvp_answers,
    "rsvp_answer_history": report_jobs.rsvp_answer_history,
    "cross_team_components": report_jobs.cross_team_components,
    "rsvp_acceptance_model": report_jobs.rsvp_acceptance_model,
    "weekly_rsvp_forecast": report_jobs.weekly_rsvp_forecast,
    "event_no_show_risk": report_jobs.event_no_show_risk,
    "team_dormancy_risk": report_jobs.team_dormancy_risk,
    "activity_variants": report_jobs.activity_variants,
    "invitation_answer_speed": report_jobs.invitation_answer_speed,
    "member_reliability": report_jobs.member_reliability,
    "double_booked_people": report_jobs.double_booked_people,
}
