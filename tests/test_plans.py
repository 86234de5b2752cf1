"""Plan checks: no Python UDFs, filters reach the Parquet scan, scans read only the columns used."""

import datetime

import pytest

from comparison import data_dir
from ledgerspark.plans import auditing, listing, reporting
from ledgerspark.sources.requests import intake


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reporting.aging_detail_customers, reporting.profit_and_loss,
                                 listing.customer_statement_lines, listing.expense_register,
                                 auditing.stock_shortfall_replay, auditing.customer_ledger_chain_check])
def test_no_python_in_the_plan(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_date_filters_reach_the_scan(spark):
    plan = plan_of(reporting.profit_and_loss(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(invoice_date), GreaterThanOrEqual(invoice_date" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(reporting.aging_summary_customers(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "sales_invoices" in line][0]
    assert "notes" not in scan and "created_at" not in scan


def test_intake_parses_each_body_a_few_times(spark):
    rows = [(1, "EXPENSE", 1, datetime.datetime(2024, 5, 1), '{"amount": 5}')]
    requests = spark.createDataFrame(rows, "seq long, kind string, user_id long, posted_at timestamp_ntz, body string")
    plan = intake(requests)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("from_json(") <= 8
