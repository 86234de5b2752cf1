"""Adjustments, expenses, cancels and receipt validation: SQL where it states the result, else one-by-one models."""

import decimal

import pytest

from comparison import assert_same, data_dir, duck
from ledgerspark.plans import posting
from ledgerspark.plans.intake import _REQ, _int, _num

D0 = decimal.Decimal(0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(posting.apply_expense_requests, posting.APPLY_EXPENSE_REQUESTS_SQL),
                                     (posting.cancel_invoices, posting.CANCEL_INVOICES_SQL)],
                         ids=["apply_expense_requests", "cancel_invoices"])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def adjustments_model(con):
    reqs = con.execute(f"""WITH {_REQ} SELECT seq, {_int("json_extract_string(body, '$.product_id')")},
        json_extract_string(body, '$.adjustment_type'), {_num("json_extract_string(body, '$.quantity')")}
        FROM okreq WHERE kind = 'ADJUSTMENT' ORDER BY seq""").fetchall()
    prods = {i: (a, s) for i, a, s in con.execute("SELECT id, is_active, current_stock FROM products").fetchall()}
    stock = {i: s for i, (a, s) in prods.items()}
    out = {}
    for seq, pid, typ, qty in reqs:
        if pid is None:
            out[seq] = (pid, "missing_product", None, None)
            continue
        before = stock.get(pid)
        if typ not in ("IN", "OUT"):
            res = "bad_type"
        elif qty is None or qty <= 0:
            res = "bad_quantity"
        elif pid not in prods:
            res = "unknown_product"
        elif not prods[pid][0]:
            res = "inactive_product"
        elif typ == "OUT" and qty > before:
            res = "insufficient_stock"
        else:
            res = "accepted"
        after = before
        if res == "accepted":
            after = before + qty if typ == "IN" else before - qty
            stock[pid] = after
        out[seq] = (pid, res, before, after)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_adjustments_equal_one_by_one(spark, folder):
    root = data_dir(folder)
    want = adjustments_model(duck(root))
    got = {r["seq"]: (r["product_id"], r["result"], r["previous_stock"], r["new_stock"])
           for r in posting.post_stock_adjustments(spark, root).collect()}
    assert got == want
