"""Runs with rows set aside, against a row-by-row version of the same rules."""

from sedimart import jobs
from sedimart.sources import feeds


def _by_hand(customer_rows, order_rows, dim_rows, runs):
    current, waiting, out = {}, [], []
    for r in dim_rows:
        if r.current:
            current.setdefault(r.id, []).append([r.datetime_updated, r.customer_sur_id, r.state_id])
    for run in runs:
        batch = {tuple(r)[:6] for r in customer_rows if r.run_id == run}
        ids = [r[0] for r in batch]
        good = [r for r in batch if r[0] is not None and r[5] is not None and ids.count(r[0]) == 1]
        for id_, _, _, state, _, updated in good:
            known = current.setdefault(id_, [])
            newest = max((k[0] for k in known), default=None)
            if newest is None or updated > newest:
                current[id_] = [[updated, "", state]]
            elif updated == newest:
                max(known, key=lambda k: k[:2])[2] = state
        orders = {tuple(r)[:6] for r in order_rows if r.run_id == run}
        keys = [o[0] for o in orders if o[0] is not None]
        fit = [o for o in orders if o[0] is None or keys.count(o[0]) == 1]
        new = {o[0] for o in fit if o[0] is not None}
        waiting = [o for o in waiting if o[0] not in new] + fit
        state = lambda o: max(current.get(o[1], [[0, "", None]]), key=lambda k: k[:2])[2]
        placed = [o for o in waiting if state(o) is not None]
        waiting = [o for o in waiting if state(o) is None]
        out.append((run, len(batch) - len(good), len(orders) - len(fit), len(placed), len(waiting)))
    return out


def test_run_without_an_id_stamps_all_tables_alike(spark, tiny):
    rows = {r.dataset: r for r in jobs.run_without_id(spark, tiny).collect()}
    assert set(rows) == {"customer", "orders", "dim_customer", "fct_orders", "sales_mart"}
    stamps = {r.partition for r in rows.values()}
    assert len(stamps) == 1 and len(stamps.pop().split("-")) == 6
    orders = feeds.order_batch(feeds.order_feed(spark, tiny), jobs.FIRST_RUN).count()
    assert rows["orders"].row_count == rows["fct_orders"].row_count == orders
