"""The physical plans have the shape the operators are written for."""

from __future__ import annotations

import contextlib
import io

import pytest

from basketlens.operators import activity, sessions
from basketlens.sources.tables import read_events, table_path
from conftest import data_dir

SF = data_dir("sf0.01")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def events(spark):
    return read_events(spark, table_path(SF, "user_behavior"))


def test_scan_reads_only_needed_columns(events):
    p = plan(activity.action_counts(events))
    assert "ReadSchema: struct<action:string>" in p


def test_conversion_has_no_join(events):
    for df in (activity.purchase_conversion(events), activity.conversion_cross_join(events)):
        p = plan(df)
        assert "Join" not in p and "NestedLoop" not in p


def test_sessions_order_slices_not_events(events):
    # The only window sorts per-user slice summaries, which come out of an aggregate.
    p = plan(sessions.user_sessions(events))
    assert p.count("Window ") <= 2 and "HashAggregate" in p
