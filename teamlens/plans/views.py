"""The five metrics as SQL views over the staged tables' names.

Views created from SQL text are analyzed again on every read, so a metric view
always reads the staged tables current at read time; re-registering a staged
table is enough to refresh every metric built on it.  The statements mirror
the DataFrame operators in ``teamlens.operators.metrics``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from teamlens.functions.time import day_start_seconds, monday_of

_DAY = "date_from_unix_date(CAST(floor({col} / 86400) AS INT))"


def metric_view_sql(as_of: dt.date) -> dict[str, str]:
    lo, hi = day_start_seconds(as_of, -30), day_start_seconds(as_of, 1)
    last_week = monday_of(as_of).isoformat()
    start_day = _DAY.format(col="event_start")
    created_day = _DAY.format(col="created_at")
    response_day = _DAY.format(col="responded_at")
    return {
        "daily_active_teams": f"""
            SELECT event_date, count(DISTINCT team_id) AS distinct_active_teams
            FROM (SELECT team_id, explode(array({start_day}, {created_day})) AS event_date
                  FROM stg_events)
            WHERE event_date IS NOT NULL
            GROUP BY event_date""",
        "rsvp_summary": f"""
            SELECT event_id, {response_day} AS rsvp_date,
                   count_if(rsvp_status = 1) AS accepted_rsvps,
                   count_if(rsvp_status = 2) AS declined_rsvps,
                   count_if(rsvp_status = 0) AS no_response_rsvps
            FROM stg_event_rsvps
            WHERE responded_at IS NOT NULL
            GROUP BY event_id, {response_day}""",
        "attendance_rate_30_days": f"""
            SELECT CAST(round(try_divide(CAST(accepted AS DECIMAL(20,0)) * 100,
                                         CAST(answered AS DECIMAL(20,0))), 2) AS DECIMAL(5,2))
                   AS overall_attendance_rate_percentage_last_30_days
            FROM (SELECT count_if(rsvp_status = 1) AS accepted, count(1) AS answered
                  FROM stg_event_rsvps
                  WHERE responded_at >= {lo} AND responded_at < {hi})
            WHERE answered > 0""",
        "new_vs_returning_members": f"""
            WITH per_member AS (
              SELECT membership_id, min(wk) AS first_week, collect_set(wk) AS weeks
              FROM (SELECT membership_id, trunc({response_day}, 'week') AS wk
                    FROM stg_event_rsvps WHERE responded_at IS NOT NULL)
              WHERE wk <= DATE'{last_week}'
              GROUP BY membership_id
            ), weekly AS (
              SELECT week_start_date,
                     count_if(week_start_date = first_week) AS new_members,
                     count(1) AS active_members
              FROM (SELECT explode(weeks) AS week_start_date, first_week FROM per_member)
              GROUP BY week_start_date
            ), folded AS (
              SELECT min(week_start_date) AS first,
                     map_from_entries(collect_list(struct(week_start_date,
                                                          struct(new_members, active_members)))) AS by_week
              FROM weekly
            ), series AS (
              SELECT explode(CASE WHEN first <= DATE'{last_week}'
                                  THEN transform(sequence(unix_date(first), unix_date(DATE'{last_week}'), 7),
                                                 n -> date_from_unix_date(n)) END)
                     AS week_start_date, by_week
              FROM folded
            )
            SELECT week_start_date,
                   coalesce(by_week[week_start_date].new_members, 0) AS new_event_participants_this_week,
                   coalesce(by_week[week_start_date].active_members - by_week[week_start_date].new_members, 0)
                     AS returning_event_participants_this_week
            FROM series""",
        "events_per_region": """
            SELECT t.country_code, CAST(sum(e.team_event_rows) AS BIGINT) AS events_hosted
            FROM (SELECT team_id, count(1) AS team_event_rows FROM stg_events GROUP BY team_id) e
            JOIN stg_teams t ON e.team_id = t.team_id
            GROUP BY t.country_code""",
    }


def publish_metric_views(
    spark: SparkSession, as_of: dt.date, names: list[str] | None = None
) -> dict[str, DataFrame]:
    """Create or replace metric views (all five by default) over the registered staged names."""
    out = {}
    for name, sql in metric_view_sql(as_of).items():
        if names is None or name in names:
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")
            out[name] = spark.table(name)
    return out
