"""Waits, arrival rates, KPI roll-ups, work sessions and misspelt badges on worked cases and by brute force."""

import itertools
import math
import random

import numpy as np
import pytest

from orderloom.operators import badges, cube, demand, sessions, states, waiting


def test_waits_of_a_hand_worked_case(spark):
    """Waits 1, 2 (censored), 2, 4: half-way the censored order still counts as at risk."""
    orders = spark.createDataFrame(
        [(10.0, 11.0, None), (10.0, 12.0, 13.0), (12.0, None, None), (10.0, 14.0, None), (None, 3.0, None), (9.0, None, 10.0), (12.0, 11.0, None)],
        "arrival_time double, start_pick_time double, end_pick_time double")
    shifts = spark.createDataFrame([(1, "a", 0.0, 480.0), (2, "b", 480.0, 960.0)],
                                   "shift_id int, shift_name string, start_time double, end_time double")
    found = waiting.pick_wait_survival(orders, shifts).orderBy("minute").collect()
    expected = [(0, 0, 1.0), (1, 1, 3 / 4), (2, 2, 3 / 4 * 2 / 3), (3, 2, 1 / 2), (4, 3, 0.0)]
    assert [(r.shift_id, r.minute, r.started) for r in found] == [(1, m, n) for m, n, _ in expected]
    assert [r.still_waiting for r in found] == pytest.approx([s for *_, s in expected])
    assert waiting.pick_wait_survival(orders.limit(0), shifts).count() == 0


def cost_of(counts, cuts):
    parts = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, len(counts)))]
    return sum(2 * math.log(len(counts)) - (2 * sum(p) * math.log(sum(p) / len(p)) if sum(p) else 0) for p in parts)


@pytest.mark.parametrize("seed", range(6))
def test_periods_are_the_best_of_all_cuts(seed):
    rng = np.random.default_rng(seed)
    counts = np.concatenate([rng.poisson(rate, 4) for rate in rng.integers(0, 20, 3)])
    every = [cuts for n in range(len(counts)) for cuts in itertools.combinations(range(1, len(counts)), n)]
    best = min(cost_of(counts, cuts) for cuts in every)
    fewest = min(len(c) for c in every if math.isclose(cost_of(counts, c), best, abs_tol=1e-9))
    found = demand.best_periods(counts)
    assert [a for a, _ in found[1:]] == [b for _, b in found[:-1]] and len(found) == fewest + 1
    assert cost_of(counts, tuple(a for a, _ in found[1:])) == pytest.approx(best)


def test_planted_rate_changes_are_found(spark):
    times = [60 * h + 60 * i / n for h, n in enumerate([3] + [5] * 20 + [0] * 10 + [40] * 15 + [1]) for i in range(n)]
    orders = spark.createDataFrame([(t,) for t in times] + [(None,)], "arrival_time double")
    found = [tuple(r) for r in demand.arrival_rate_changes(orders).orderBy("from_hour").collect()]
    assert found == [(1, 20, 100, 5.0), (21, 30, 0, 0.0), (31, 45, 600, 40.0)]
    assert demand.arrival_rate_changes(orders.limit(1)).count() == demand.arrival_rate_changes(orders.limit(0)).count() == 0


def test_roll_ups_from_the_cube_match_the_orders(spark):
    rng = random.Random(3)
    pickers = [(f"p{i}", i % 4, i % 3 or None) for i in range(300)] + [("p5", 5 % 4, 5 % 3), ("p6", 3, 1)]
    known = {p: (s, k) for p, s, k in pickers[:300] if p != "p6"}
    orders = []
    for i in range(6000):
        arrival = rng.uniform(0, 2000)
        orders.append((arrival if i % 50 else None, arrival + rng.expovariate(0.02), rng.choice([None, "", "p999", *[f"p{rng.randrange(300)}"] * 40])))
    orders.append((5.0, None, "p1"))
    table = spark.createDataFrame(orders, "arrival_time double, end_pick_time double, picker_id string")
    built = cube.kpi_cube(table, spark.createDataFrame(pickers, "picker_id string, shift_id int, skill_id int"))
    found = cube.roll_up(built).collect()
    groups = {}
    for arrival, end, picker in orders:
        if end is not None:
            values = (int(end // 960), *known.get(picker, (None, None)))
            for used in itertools.product((True, False), repeat=3):
                key = (*used, *[v if u else None for u, v in zip(used, values)])
                groups.setdefault(key, []).append((picker, None if arrival is None else end - arrival))
    assert len(found) == len(groups)
    for r in found:
        rows = groups[tuple(r)[:6]]
        distinct, cycles = len({p for p, _ in rows} - {None}), sorted(c for _, c in rows if c is not None)
        assert r.completed == len(rows) and abs(r.pickers - distinct) <= (0 if distinct < 100 else 0.05 * distinct)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            if not cycles:
                assert value is None
            else:
                assert abs(cycles.index(value) + 1 - math.ceil(share * len(cycles))) <= max(1, 0.01 * len(cycles))


def test_sessions_equal_a_loop_over_each_pickers_rows(spark):
    rng = random.Random(5)
    rows, seq = [], 0
    for picker, number in (("busy", 600), ("ann", 80), ("bo", 1)):
        t = 0.0
        for _ in range(number):
            rows.append((picker, rng.choice(["picking", "picking", "waiting", "waiting", "off_shift"] if rng.random() < 0.3 else ["picking", "waiting"]), t, seq))
            t += rng.choice([0, 1, 5, 20, 30, 31, 300] if rng.random() < 0.2 else [0, 1, 5])
            seq += 1
    expected = set()
    for picker in ("busy", "ann", "bo"):
        own, session = [r for r in rows if r[0] == picker], None
        for (_, state, start, number), after in zip(own, [*own[1:], None]):
            if after and state != "off_shift" and after[2] - start <= 30:
                session = session or [picker, number, start, 0, 0, 0.0]
                session[3] = after[2]
                if state == "picking":
                    session[4:] = session[4] + 1, session[5] + after[2] - start
            elif session:
                expected.add(tuple(session))
                session = None
        if session:
            expected.add(tuple(session))
    log = spark.createDataFrame(rows + rows[:30], "picker_id string, state string, timestamp double, seq long").repartition(5)
    for width in (7.0, 60.0, 1e6):
        found = sessions.picker_work_sessions(states.state_intervals(log), slice_minutes=width).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_badges_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(7)
    names = ["Anna Berg 12", "Anna Borg 12", "José Álvarez", "佐藤 花子さん 7", "Bo", "Max", "Shared Badge 0", "Shared Badge 1", "x" * 120, "Ann Lee"]
    logged = {n: 1 for n in names[:3]} | {"": 2, "  ": 1, " ANNA BERG 12\t": 5, "b0": 1, "BO ": 1, "Mex": 1}
    for name in names * 40:
        text = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randrange(2)] = rng.choice(["", "é", "a", "子", "7"])
        logged["".join(text)] = 3
    roster = spark.createDataFrame([(n,) for n in [*names, "Bo"]], "picker_id string")
    table = spark.createDataFrame(list(logged.items()), "picker_id string, events long")
    found = {r.picker_id: (r.events, r.roster_id, r.distance) for r in badges.picker_id_variants(table, roster).collect()}
    digits = lambda s: [c for c in s if c in "0123456789"]
    expected = {}
    for name, events in logged.items():
        if name not in names:
            plain = name.strip().lower()
            near = [(edits(plain, r.lower()), r) for r in names if digits(plain) == digits(r)]
            near = [(d, r) for d, r in near if d <= min(2, len(r) / 5)]
            expected[name] = (events, *(min(near)[::-1] if near else (None, None)))
    assert found == expected
    assert sum(r is not None for _, r, _ in expected.values()) > 40
