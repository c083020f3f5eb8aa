"""The lifecycle fold and merge against a one-event-at-a-time replay in plain Python."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderloom import schemas
from orderloom.operators import lifecycle

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
KINDS = ["arrival", "pick_start", "pick_end", "Pick_End", "pick_cancel", "ARRIVAL"]


def _clean(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def replay(log_rows, stored=None):
    """Apply events in seq order: arrivals reset, starts and ends need a row."""
    table = dict(stored or {})
    arrived = set()
    distinct = sorted(set(log_rows), key=lambda r: r[0])
    for seq, order, kind, t, due, picker in distinct:
        t, due = _clean(t), _clean(due)
        if kind == "arrival":
            table[order] = [t, due, None, None, None]
            arrived.add(order)
        elif kind == "pick_start" and order in table:
            table[order][2] = t
            table[order][4] = picker
        elif kind == "pick_end" and order in table:
            table[order][3] = t
    return {k: tuple(v) for k, v in table.items()}


@st.composite
def logs(draw):
    n = draw(st.integers(1, 40))
    seqs = draw(st.lists(st.integers(0, 10_000), min_size=n, max_size=n, unique=True))
    rows = []
    for seq in seqs:
        t = draw(st.one_of(st.floats(0, 500, allow_nan=False), st.just(float("nan")), st.none()))
        rows.append((seq, f"o{draw(st.integers(0, 6))}", draw(st.sampled_from(KINDS)), t,
                     draw(st.one_of(st.none(), st.floats(0, 900, allow_nan=False))),
                     draw(st.one_of(st.none(), st.sampled_from(["p1", "p2", "p2 "])))))
    copies = draw(st.lists(st.sampled_from(rows), max_size=4))
    return rows + copies


def _as_dict(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (x is None and y is None) or x == y, (k, a[k], b[k])


@SETTINGS
@given(rows=logs())
def test_fold_equals_replay(spark, rows):
    df = spark.createDataFrame(rows, schemas.ORDER_LOG)
    _same(_as_dict(lifecycle.build_order_lifecycle(df)), replay(rows))


@SETTINGS
@given(rows=logs(), stored_ids=st.lists(st.integers(0, 8), max_size=5, unique=True))
def test_merge_equals_replay_on_top_of_stored(spark, rows, stored_ids):
    stored = {f"o{i}": (float(i), float(i) + 60.0, None, None, None) for i in stored_ids}
    stored_df = spark.createDataFrame(
        [(k, *v) for k, v in stored.items()] or [("none", 0.0, 0.0, None, None, None)], schemas.ORDER_EVENTS
    )
    if not stored:
        stored_df = stored_df.where("false")
    merged = lifecycle.merge_order_lifecycle(stored_df, spark.createDataFrame(rows, schemas.ORDER_LOG))
    _same(_as_dict(merged), replay(rows, {k: list(v) for k, v in stored.items()}))
