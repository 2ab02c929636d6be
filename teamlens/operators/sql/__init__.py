"""DuckDB SQL stating, independently of Spark, what the operators return.

Each ``<name>.sql`` computes one result from the raw tables registered as views
under their own names (``country_codes``, ``teams``, ``memberships``,
``team_events``, ``event_rsvps``).  The staged tables are common table
expressions prepended by :func:`with_staging`, followed by the five metrics,
so that a check can read a metric by its name.  The SQL serves as an
independent statement of each result for tests; the library never runs it.
"""

from __future__ import annotations

from importlib import resources

STAGED = ("stg_teams", "stg_memberships", "stg_events", "stg_event_rsvps")
METRICS = (
    "daily_active_teams",
    "rsvp_summary",
    "attendance_rate_30_days",
    "new_vs_returning_members",
    "events_per_region",
)


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def with_staging(body: str) -> str:
    """``body`` evaluated with the staged tables defined as common table expressions."""
    ctes = ",\n".join(f"{name} AS (\n{load(name).strip()}\n)" for name in STAGED + METRICS)
    return f"WITH {ctes}\nSELECT * FROM (\n{body.strip()}\n)"


def query(name: str) -> str:
    return with_staging(load(name))


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[: -len(".sql")] not in STAGED
    )
