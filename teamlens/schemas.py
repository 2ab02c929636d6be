"""Declared schemas of the raw inputs, staged tables and metrics.

Raw inputs are enforced by name and type when loaded; nothing is inferred from
the data.  Staged times are epoch seconds (``bigint``).
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TABLES = ("country_codes", "teams", "memberships", "team_events", "event_rsvps")
ENTITY_TABLES = ("teams", "memberships", "team_events", "event_rsvps")
STAGED_TABLES = ("stg_teams", "stg_memberships", "stg_events", "stg_event_rsvps")
METRICS = (
    "daily_active_teams",
    "rsvp_summary",
    "attendance_rate_30_days",
    "new_vs_returning_members",
    "events_per_region",
)


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP": T.TimestampType(),
}


def _struct(ddl: str) -> T.StructType:
    """StructType of a flat ``name TYPE, ...`` list of the types above."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


COUNTRY_CODES_DDL = (
    "name STRING, alpha_two STRING, alpha_three STRING, country_code INT, iso STRING, "
    "region STRING, sub_region STRING, intermediate_region STRING, region_code INT, "
    "sub_region_code INT, intermediate_region_code INT"
)
TEAMS_DDL = "team_id STRING, team_activity STRING, country_code STRING, created_at TIMESTAMP"
MEMBERSHIPS_DDL = "membership_id STRING, team_id STRING, role_title STRING, joined_at TIMESTAMP"
TEAM_EVENTS_DDL = (
    "event_id STRING, team_id STRING, event_start TIMESTAMP, event_end TIMESTAMP, "
    "latitude DOUBLE, longitude DOUBLE, created_at TIMESTAMP"
)
EVENT_RSVPS_DDL = (
    "event_rsvp_id STRING, event_id STRING, membership_id STRING, rsvp_status INT, "
    "responded_at TIMESTAMP"
)

INVITATION_SENDS_DDL = "send_id BIGINT, event_rsvp_id STRING, sent_at TIMESTAMP"
PERSON_MEMBERSHIPS_DDL = "person_id BIGINT, membership_id STRING"

RAW_DDL = {
    "country_codes": COUNTRY_CODES_DDL,
    "teams": TEAMS_DDL,
    "memberships": MEMBERSHIPS_DDL,
    "team_events": TEAM_EVENTS_DDL,
    "event_rsvps": EVENT_RSVPS_DDL,
}
RAW_SCHEMAS = {name: _struct(ddl) for name, ddl in RAW_DDL.items()}

# Inputs that single reports read beside the five raw tables.
EXTRA_SCHEMAS = {
    "invitation_sends": _struct(INVITATION_SENDS_DDL),
    "person_memberships": _struct(PERSON_MEMBERSHIPS_DDL),
}

STAGED_DDL = {
    "stg_teams": "team_id STRING, team_activity STRING, country_code STRING, created_at BIGINT",
    "stg_memberships": "membership_id STRING, team_id STRING, role_title STRING, joined_at BIGINT",
    "stg_events": (
        "event_id STRING, team_id STRING, event_start BIGINT, event_end BIGINT, "
        "latitude DOUBLE, longitude DOUBLE, created_at BIGINT"
    ),
    "stg_event_rsvps": (
        "event_rsvp_id STRING, event_id STRING, membership_id STRING, rsvp_status INT, "
        "responded_at BIGINT"
    ),
}
STAGED_SCHEMAS = {name: _struct(ddl) for name, ddl in STAGED_DDL.items()}
