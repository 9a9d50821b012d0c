"""Changed decisions, previous experiments and late figures against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest

from variantlab import jobs
from variantlab.sources.tables import read_feed
from variantlab.streaming import feed_stream

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["tiny", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def by_experiment(spark, tables):
    found = defaultdict(list)
    for r in read_feed(spark, tables).collect():
        found[r.experiment_id].append(r)
    return found


@pytest.fixture(scope="module")
def decided(spark, tables):
    return {r.experiment_id: (r.recommendation, r.winning_variant) for r in jobs.recommend(spark, tables).collect()}


def plain(label):
    return None if label is None else re.sub(r"\s+", " ", label.lower()).strip()


def moment(value):
    """A collected timestamp as an aware one (Spark returns the machine's local time)."""
    return value.astimezone(UTC)


def due_at(rows):
    latest = max(r.date for r in rows if r.date)
    return dt.datetime(latest.year, latest.month, latest.day, tzinfo=UTC) + dt.timedelta(days=2)


def test_overturned(spark, tables, by_experiment, decided):
    got = {r.experiment_id: r for r in jobs.overturned_decisions(spark, tables).collect()}
    dated = {e: rows for e, rows in by_experiment.items() if e in decided and any(r.date for r in rows)}
    assert got.keys() == dated.keys() and any(r.n_late_rows for r in got.values())
    for e, rows in dated.items():
        r, due = got[e], due_at(rows)
        assert moment(r.decided_at) == due and r.n_late_rows == sum(moment(x.loaded_at) >= due for x in rows)
        assert (r.recommendation, r.winning_variant) == decided[e]
        first = (r.first_recommendation, r.first_winner)
        assert r.n_late_rows or first == decided[e]
        assert r.overturned == (first[0] is not None and first != decided[e])


def test_first_decisions_are_those_of_the_rows_in_time(spark, tiny, tmp_path):
    feed = read_feed(spark, tiny)
    got = {r.experiment_id: (r.first_recommendation, r.first_winner) for r in jobs.overturned_decisions(spark, tiny).collect()}
    found = defaultdict(list)
    for r in feed.collect():
        found[r.experiment_id].append(r)
    in_time = [r for rows in found.values() if any(r.date for r in rows) for r in rows if moment(r.loaded_at) < due_at(rows)]
    spark.createDataFrame(in_time, feed.schema).write.parquet(f"{tmp_path}/variant_days.parquet")
    early = {r.experiment_id: (r.recommendation, r.winning_variant) for r in jobs.recommend(spark, str(tmp_path)).collect()}
    assert got == {e: early.get(e, (None, None)) for e in got}


def test_previous_experiments(spark, tables, by_experiment, decided):
    rates = {(r.experiment_id, r.user_group): r for r in jobs.variant_rates(spark, tables).collect()}
    buyers = {(r.experiment_id, r.user_group): r for r in jobs.variant_per_buyer(spark, tables).collect()}
    runs = {}
    for e, rows in by_experiment.items():
        partners = {"".join(r.partner.lower().split()) for r in rows if r.partner is not None}
        dates = [r.date for r in rows if r.date]
        if e in decided and dates and len(partners) == 1:
            runs[e] = (partners.pop(), min(dates), max(dates))
    got = {r.experiment_id: r for r in jobs.compare_with_previous(spark, tables).collect()}
    assert got.keys() == runs.keys()
    for e, (partner, first, last) in runs.items():
        r = got[e]
        earlier = [(end, other) for other, (p, _, end) in runs.items() if p == partner and end < first]
        previous = max(earlier)[1] if earlier else None
        assert tuple(r)[1:7] == (partner, first, last, decided[e][0], previous, decided[previous][0] if previous is not None else None)
        for table, name, digits in ((rates, "cashback_rate", 4), (rates, "net_margin", 4), (buyers, "net_revenue_per_buyer", 2)):
            now, then = (None if x is None else getattr(table[x, decided[x][1]], name) for x in (e, previous))
            change = getattr(r, f"{name}_change")
            assert change == (None if now is None or then is None else pytest.approx(round(now - then, digits), abs=1e-9))
    assert any(r.previous_experiment_id is not None for r in got.values()) or len(runs) < 10


def overdue(by_experiment, clock, patience=dt.timedelta(hours=36)):
    """Waits followed through each experiment's deliveries, one at a time."""
    found = set()
    for e, rows in by_experiment.items():
        known, advances = None, []
        for at in sorted({r.loaded_at for r in rows}):
            dates = [r.date for r in rows if r.loaded_at == at and r.date]
            if dates and (known is None or max(dates) > known):
                known = max(dates)
                advances.append((known, at))
        for (date, at), after in zip(advances, [*advances[1:], None]):
            if (after[1] if after else clock) > at + patience:
                found.add((e, date, at, at + patience))
    return found


def test_late_figures_are_reported_once_over_restarts(spark, tables, by_experiment, tmp_path):
    rows = sorted((r for rows in by_experiment.values() for r in rows), key=lambda r: r.loaded_at)
    times = sorted({r.loaded_at for r in rows})
    cuts = [times[0], times[len(times) // 3], times[len(times) // 2], times[-1] + dt.timedelta(seconds=1)]
    where = [f"{tmp_path}/{name}" for name in ("landing", "checkpoint", "waits")]
    for start, end in zip(cuts, cuts[1:]):
        part = [r for r in rows if start <= r.loaded_at < end]
        spark.createDataFrame(part, read_feed(spark, tables).schema).write.mode("append").parquet(where[0])
        feed_stream.start_overdue_feeds(spark, *where).awaitTermination()
        seen = defaultdict(list)
        for r in (r for r in rows if r.loaded_at < end):
            seen[r.experiment_id].append(r)
        got = [tuple(r) for r in feed_stream.overdue_feeds(spark, where[2]).collect()]
        assert len(got) == len(set(got)) and set(got) == overdue(seen, part[-1].loaded_at)
    assert got
