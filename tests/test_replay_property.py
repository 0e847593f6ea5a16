"""The one-pass replay against a brute-force, row-by-row version of the merge rules.

Inputs are small made-up batches: repeated ids (rejected batches), null ids
and times, equal times (in-place corrections), older rows (ignored), and a
stored dimension with an extra older current row for one id.
"""

import datetime as dt
import hashlib

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from sedimart.operators import history as H
from sedimart.sources import schemas as S

from helpers import bag

FAR = dt.datetime(2099, 1, 1, 12, 0)
TIMES = [dt.datetime(2024, 1, d, 0, 0, 0, us) for d, us in
         ((1, 0), (2, 0), (3, 120000), (4, 0), (5, 500000), (6, 0))]
RUNS = ["2025-01-06-02-00", "2025-01-13-02-00", "2025-01-20-02-00", "2025-01-27-02-00"]


def ts_text(t: dt.datetime) -> str:
    text = t.strftime("%Y-%m-%d %H:%M:%S")
    if t.microsecond:
        text += ("." + f"{t.microsecond:06d}").rstrip("0")
    return text


def key(i, t):
    return hashlib.md5(f"{i}{ts_text(t)}".encode()).hexdigest()


def base_dimension():
    """id 1: closed then current; id 2: current plus an older stray current row; id 3: current; id 4: closed."""
    def row(i, vf, vt, cur, state, part="2024-01-01-00-00"):
        return dict(id=i, customer_sur_id=key(i, vf), first_name=f"f{i}", last_name=f"l{i}", state_id=state,
                    datetime_created=TIMES[0], datetime_updated=vt if not cur else vf, current=cur,
                    valid_from=vf, valid_to=vt if not cur else FAR, partition=part)
    return [row(1, TIMES[0], TIMES[1], False, "A"), row(1, TIMES[1], FAR, True, "B"),
            row(2, TIMES[0], FAR, True, "C"), row(2, TIMES[2], FAR, True, "D"),
            row(3, TIMES[3], FAR, True, "E"), row(4, TIMES[1], TIMES[2], False, "F")]


def brute_force(dim, feed):
    rows = [dict(r) for r in dim]
    for run in sorted({f["run_id"] for f in feed}):
        batch = [f for f in feed if f["run_id"] == run]
        ids = [f["id"] for f in batch]
        if any(i is None for i in ids) or any(f["datetime_updated"] is None for f in batch) \
                or len(set(ids)) < len(ids):
            continue
        for s in batch:
            cur = [r for r in rows if r["id"] == s["id"] and r["current"]]
            t = max((r["datetime_updated"] for r in cur), default=None)
            ts = s["datetime_updated"]
            if t is not None and ts < t:
                continue
            if t is not None and ts > t:
                for r in cur:
                    r.update(current=False, datetime_updated=ts, valid_to=ts, partition=run)
            opened = dict(id=s["id"], customer_sur_id=key(s["id"], ts), first_name=s["first_name"],
                          last_name=s["last_name"], state_id=s["state_id"],
                          datetime_created=s["datetime_created"], datetime_updated=ts, current=True,
                          valid_from=ts, valid_to=FAR, partition=run)
            same = [r for r in rows if r["customer_sur_id"] == opened["customer_sur_id"]]
            if same:
                same[0].update(opened)
            else:
                rows.append(opened)
    return rows


feed_rows = st.lists(
    st.tuples(st.sampled_from(RUNS), st.one_of(st.none(), st.integers(1, 4)),
              st.one_of(st.none(), st.sampled_from(TIMES)), st.sampled_from(["X", "Y", "Z", "x", None])),
    min_size=0, max_size=10)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed_rows)
@example([(RUNS[0], 4, TIMES[1], "X")])  # brings a closed version's key back
def test_one_pass_replay_equals_brute_force(spark, rows):
    feed = [dict(id=i, first_name="n", last_name="m", state_id=state, datetime_created=TIMES[0],
                 datetime_updated=t, run_id=run, landed_at=TIMES[0]) for run, i, t, state in rows]
    dim = base_dimension()
    cols = S.names(S.DIMENSION)
    feed_df = spark.createDataFrame([tuple(f[c] for c in S.names(S.CUSTOMER_FEED)) for f in feed],
                                    S.CUSTOMER_FEED)
    dim_df = spark.createDataFrame([tuple(r[c] for c in cols) for r in dim], S.DIMENSION)
    got = bag(H.final_dimension(feed_df, dim_df).collect())
    expected = bag(tuple(r[c] for c in cols) for r in brute_force(dim, feed))
    assert got == expected


order_rows = st.lists(st.tuples(st.sampled_from(RUNS + ["2025-02-03-02-00"]),
                                st.one_of(st.none(), st.integers(1, 5))), min_size=1, max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(feed_rows, order_rows)
def test_facts_per_run_equal_brute_force(spark, rows, orders):
    """Each order meets the current versions of the dimension as it stood after its run."""
    feed = [dict(id=i, first_name="n", last_name="m", state_id=state, datetime_created=TIMES[0],
                 datetime_updated=t, run_id=run, landed_at=TIMES[0]) for run, i, t, state in rows]
    dim = base_dimension()
    expected = []
    for n, (run, customer) in enumerate(orders):
        after = brute_force(dim, [f for f in feed if f["run_id"] <= run])
        hits = [r for r in after if r["current"] and customer is not None and r["id"] == customer]
        for r in hits or [None]:
            expected.append((f"o{n}", run, r and r["customer_sur_id"], r and r["state_id"]))
    feed_df = spark.createDataFrame([tuple(f[c] for c in S.names(S.CUSTOMER_FEED)) for f in feed],
                                    S.CUSTOMER_FEED)
    dim_df = spark.createDataFrame([tuple(r[c] for c in S.names(S.DIMENSION)) for r in dim], S.DIMENSION)
    order_df = spark.createDataFrame(
        [(f"o{n}", c, "item", "name", None, None, run, None) for n, (run, c) in enumerate(orders)],
        S.ORDER_FEED)
    facts = H.facts_all_runs(order_df, H.segments(H.timeline(feed_df, dim_df)))
    got = bag(facts.select("order_id", "partition", "customer_sur_id", "state_id").collect())
    assert got == bag(expected)
