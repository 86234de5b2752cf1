"""Request intake, invoice pricing and validation against SQL; admission against a one-by-one model."""

import decimal

import pytest

from comparison import assert_same, data_dir, duck
from ledgerspark.plans import intake
from ledgerspark.sources import requests

CASES = [
    (intake.request_intake, intake.REQUEST_INTAKE_SQL),
    (intake.price_invoice_requests, intake.PRICE_INVOICE_REQUESTS_SQL),
    (intake.invoice_request_validation, intake.INVOICE_REQUEST_VALIDATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def sequential_admission(con):
    """One-by-one model: candidates from the validation SQL, demand per product, stock from products."""
    cands = [r[0] for r in con.execute(
        f"SELECT seq FROM ({intake.INVOICE_REQUEST_VALIDATION_SQL}) WHERE reason IS NULL ORDER BY seq").fetchall()]
    lines = con.execute(f"WITH {intake._REQ}, {intake._INVOICE_ITEMS} "
                        "SELECT seq, product_id, sum(quantity) FROM items GROUP BY 1, 2").fetchall()
    demand = {}
    for seq, pid, q in lines:
        demand.setdefault(seq, {})[pid] = q
    stock = {pid: s for pid, s in con.execute("SELECT id, current_stock FROM products").fetchall()}
    out = {}
    for seq in cands:
        short = sorted(p for p, q in demand[seq].items() if q > stock.get(p, decimal.Decimal(0)))
        if short:
            out[seq] = (False, short[0])
        else:
            for p, q in demand[seq].items():
                stock[p] = stock.get(p, decimal.Decimal(0)) - q
            out[seq] = (True, None)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_admission_equals_one_by_one(spark, folder):
    root = data_dir(folder)
    want = sequential_admission(duck(root))
    got = {r["seq"]: (r["accepted"], r["short_product_id"])
           for r in intake.admit_invoices_strict(spark, root).collect()}
    assert got == want
    assert any(not a for a, _ in want.values()), "the data should exercise rejections"


def test_invoice_numbers_are_gapless(spark):
    root = data_dir("sf0.001")
    admitted = {r["seq"] for r in intake.admit_invoices_strict(spark, root).collect() if r["accepted"]}
    rows = sorted(intake.assign_invoice_numbers(spark, root).collect(), key=lambda r: r["seq"])
    top = duck(root).execute("SELECT coalesce(max(id), 0) FROM sales_invoices").fetchone()[0]
    assert [r["seq"] for r in rows] == sorted(admitted)
    assert [r["invoice_id"] for r in rows] == list(range(top + 1, top + 1 + len(rows)))
    assert all(r["invoice_no"] == f"INV-{r['invoice_id']:05d}" for r in rows)


def test_only_whole_json_objects_pass(spark):
    # Bodies made up for the test, most of them damaged on purpose.
    bodies = {'{"items":[1,2]}': ("ok", 2), ' {"items":[]} ': ("ok", 0), '{}': ("ok", 0), '{"items":"[1,2]"}': ("ok", 0),
              '{"items":{"a":1}}': ("ok", 0), '{"items":[{"a":"]}"}],"items2":1}': ("ok", 1), '{"a":1,"a":2}': ("ok", 0),
              '{"items":[1]}}': ("malformed", None), '{"items":[1]}]': ("malformed", None),
              '{"items":[1]} x': ("malformed", None), '{"a":1},{"b":2}': ("malformed", None),
              "{'items':[1]}": ("malformed", None), '{"items":[1': ("malformed", None), '[1]': ("malformed", None),
              '[{"a":1}]': ("malformed", None), '5': ("malformed", None), 'null': ("malformed", None),
              '': ("malformed", None), None: ("malformed", None)}
    rows = spark.createDataFrame([(i, "INVOICE", 1, None, b) for i, b in enumerate(bodies)],
                                 "seq long, kind string, user_id long, posted_at timestamp_ntz, body string")
    got = {r.seq: (r.status, r.line_count) for r in requests.intake_summary(requests.intake(rows)).collect()}
    assert {b: got[i] for i, b in enumerate(bodies)} == bodies
