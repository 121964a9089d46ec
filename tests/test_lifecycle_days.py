"""Stage histories against a walk over every single day, on the given tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

import pytest

from excursio.jobs import lifecycle as jobs
from excursio.plans import lifecycle as L

DAY = dt.timedelta(days=1)


def _runs(rows, state):
    """Stretches of neighbouring rows with equal ``state``."""
    return [list(group) for _, group in itertools.groupby(rows, key=state)]


def _tour_runs(online, activation):
    """Every tour's stage runs as (tour, owner, stage, from, to, activated), from its days in order."""
    found = set()
    for tour, rows in itertools.groupby(sorted(online, key=lambda r: (r.tour_id, r.date, r.supplier_id is not None, r.supplier_id)), key=lambda r: r.tour_id):
        last, owners = None, collections.defaultdict(list)
        for r in rows:
            last = r.date if r.is_online else last
            idle, active = last and (r.date - last).days, tour in activation and r.date >= activation[tour]
            stage = (L.CREATED if last is None else L.CHURNED if idle >= 365 else L.DORMANT if idle >= 90
                     else L.ACTIVATED if active else L.PRE_ACTIVATED)
            owners[r.supplier_id].append((stage, r.date, active))
        for owner, days in owners.items():
            found |= {(tour, owner, run[0][0], run[0][1], run[-1][1], any(d[2] for d in run), i + 1)
                      for i, run in enumerate(_runs(days, lambda d: d[0]))}
    return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def history(spark, root):
    return jobs.tour_history(spark, root).collect()


def test_tour_history_matches_its_days(spark, root, history):
    activation = {r.tour_id: r.activation_date for r in jobs.tour_activation_dates(spark, root).collect() if r.activation_date}
    expected = _tour_runs(jobs.online_daily(spark, root).collect(), activation)
    got = [(r.tour_id, r.supplier_id, r.lifecycle_stage, r.valid_from, r.valid_to, r.is_ever_activated, r.stage_run_id) for r in history]
    assert len(got) == len(expected) and set(got) == expected


def test_supplier_stages_match_their_days(spark, root, history):
    order = {stage: i for i, stage in enumerate(L.ROLLUP_PRIORITY)}
    stages, activated, away = collections.defaultdict(set), set(), set()
    days = lambda first, last: (first + i * DAY for i in range((last - first).days + 1))
    for r in history:
        for day in days(r.valid_from, r.valid_to):
            stages[r.supplier_id, day].add(r.lifecycle_stage)
            activated |= {(r.supplier_id, day)} if r.is_ever_activated else set()
    for r in jobs.supplier_deactivation_windows(spark, root).collect():
        away |= {(r.supplier_id, day) for day in days(max(r.deactivated_from, jobs.YEAR_START), min(r.deactivated_to - DAY, jobs.YEAR_END))}
    expected = set()
    for r in jobs.supplier_universe(spark, root).collect():
        moved = active = False
        for day in days(max(r.registration_date, jobs.YEAR_START), jobs.YEAR_END):
            at = (r.supplier_id, day)
            stage = L.CHURNED if at in away else min(stages.get(at, {L.CREATED}), key=order.get)
            vanished, active = stage == L.CREATED and moved, active or at in activated
            moved = moved or stage != L.CREATED
            expected.add((day, r.supplier_id, L.CHURNED if vanished else stage, active, at in away, vanished))
    got = [tuple(r) for r in jobs.supplier_stage_daily(spark, root).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_histories_have_no_row_per_day(spark, root):
    for plan in (jobs.tour_history(spark, root), jobs.supplier_history(spark, root)):
        assert "sequence(" not in plan._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [jobs.tour_bookable_daily, jobs.online_daily, jobs.tour_state_daily,
                                 jobs.tour_online_daily_close_on_offline])
def test_days_are_expanded_after_the_last_exchange(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(sequence(") < plan.index("Exchange") and "BroadcastExchange" not in plan
