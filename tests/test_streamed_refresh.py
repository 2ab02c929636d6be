"""All tables kept from streams equal the full refresh, whatever arrives first."""

import tempfile
from pathlib import Path

from teamlens.plans.inputs import Inputs, resolve_as_of
from teamlens.plans.checks import metric_tables
from teamlens.schemas import ENTITY_TABLES, METRICS, STAGED_TABLES
from teamlens.streaming.jobs import maintain_all_tables


def assert_equal_to_refresh(inp, tables):
    staged = {name: inp.staged(name) for name in STAGED_TABLES}
    expected = {**staged, **metric_tables(staged, tables.as_of)}
    for name in (*STAGED_TABLES, *METRICS):
        want = expected[name]
        got = tables.read(name).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name


def test_rows_take_effect_once_what_they_refer_to_has_arrived(spark, odd):
    inp, first = Inputs(spark, odd), ("event_rsvps", "team_events")
    folder = tempfile.mkdtemp(prefix="teamlens-arriving-")
    sources = {name: f"{folder}/{name}" for name in ENTITY_TABLES}

    def arrive(name, half):
        rows = inp.raw(name)
        rows.where(f"coalesce(pmod(xxhash64({rows.columns[0]}), 2), 0) = {half}").coalesce(1).write.mode("append").parquet(sources[name])

    for name in ENTITY_TABLES:
        inp.raw(name).limit(0).write.parquet(sources[name])
    for names, half in ((first, 0), (set(ENTITY_TABLES) - set(first), 0), (ENTITY_TABLES, 1)):
        for name in names:
            arrive(name, half)
        tables = maintain_all_tables(spark, odd, sources, f"{folder}/work", "2024-06-30")
    assert tables.as_of == resolve_as_of(spark, "2024-06-30")
    assert_equal_to_refresh(inp, tables)
    assert tables.read("stg_event_rsvps").count() > 0
    assert not Path(f"{folder}/work/_checkpoints/stg_event_rsvps/state").exists(), "RSVPs wait in a table, not in a join's state"
    before = tables.store.versions("rsvp_summary__changes")
    tables = maintain_all_tables(spark, odd, sources, f"{folder}/work", "2024-06-30")
    assert tables.store.versions("rsvp_summary__changes") == before
    assert_equal_to_refresh(inp, tables)
