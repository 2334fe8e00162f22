"""Physical plan shapes: pruning, join strategies, shuffles and no Python evaluation."""

import contextlib
import io
import os

import pytest
from clickflow.plans import topic_reports


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_region_lookup_is_a_hash_join(spark, tables_dir):
    plan = _plan(topic_reports.order_events_with_region(spark, tables_dir))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
