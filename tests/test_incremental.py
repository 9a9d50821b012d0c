"""The incremental summary equals the full summary, whatever the merge order,
and re-merging a window changes nothing."""

from __future__ import annotations

import math
import tempfile
import uuid

from variantlab.operators.mergeable import partial_state
from variantlab.operators.metrics import variant_summary
from variantlab.plans.incremental import IncrementalSummary, load_windows, loaded_between
from variantlab.sources.tables import read_feed


def _rows(df):
    return {(r["experiment_id"], r["user_group"]): r.asDict() for r in df.collect()}


def test_merge_any_order_equals_full_summary(spark, odd):
    feed = read_feed(spark, odd)
    root = f"{tempfile.gettempdir()}/variantlab-incremental-{uuid.uuid4().hex}"
    store = IncrementalSummary(spark, root)
    windows = load_windows(feed, 3)
    assert store.merge(feed, *windows[2]) and store.merge(feed, *windows[0])
    assert not store.merge(feed, *windows[0])
    assert store.merge(feed, *windows[1])
    got, full = _rows(store.summary()), _rows(variant_summary(feed))
    assert got.keys() == full.keys()
    for k, expected in full.items():
        for col, value in expected.items():
            if isinstance(value, float):
                assert math.isclose(got[k][col], value, rel_tol=1e-9, abs_tol=1e-9), (k, col)
            else:
                assert got[k][col] == value, (k, col)


def test_a_window_merged_twice_at_once_counts_once(spark, tiny):
    feed = read_feed(spark, tiny)
    root = f"{tempfile.gettempdir()}/variantlab-incremental-{uuid.uuid4().hex}"
    store = IncrementalSummary(spark, root)
    (start, end), other = load_windows(feed, 2)
    store.merge(feed, start, end)
    store.merge(feed, *other)
    once = sorted(store.summary().collect(), key=str)
    partial_state(loaded_between(feed, start, end)).write.parquet(f"{root}/window={start}_{end}/attempt=of-another-run")
    assert store.merged_windows() == {(start, end), other}
    assert [r[:3] for r in sorted(store.summary().collect(), key=str)] == [r[:3] for r in once]
