"""Every report, listing and check job against its reference SQL in DuckDB."""

import pytest

from comparison import assert_same, data_dir, duck
from ledgerspark.plans import auditing, listing, reporting

CASES = [
    (reporting.aging_detail_customers, reporting.AGING_DETAIL_CUSTOMERS_SQL),
    (reporting.aging_detail_suppliers, reporting.AGING_DETAIL_SUPPLIERS_SQL),
    (reporting.aging_summary_customers, reporting.AGING_SUMMARY_CUSTOMERS_SQL),
    (reporting.aging_summary_suppliers, reporting.AGING_SUMMARY_SUPPLIERS_SQL),
    (reporting.aging_by_customer, reporting.AGING_BY_CUSTOMER_SQL),
    (reporting.profit_and_loss, reporting.PROFIT_AND_LOSS_SQL),
    (reporting.expense_breakdown, reporting.EXPENSE_BREAKDOWN_SQL),
    (reporting.dashboard_summary, reporting.DASHBOARD_SUMMARY_SQL),
    (reporting.today_totals, reporting.TODAY_TOTALS_SQL),
    (reporting.period_totals, reporting.PERIOD_TOTALS_SQL),
    (reporting.outstanding_totals, reporting.OUTSTANDING_TOTALS_SQL),
    (reporting.monthly_sales_series, reporting.MONTHLY_SALES_SERIES_SQL),
    (reporting.monthly_purchase_series, reporting.MONTHLY_PURCHASE_SERIES_SQL),
    (reporting.monthly_trend, reporting.MONTHLY_TREND_SQL),
    (reporting.top_products, reporting.TOP_PRODUCTS_SQL),
    (reporting.top_products_period, reporting.TOP_PRODUCTS_PERIOD_SQL),
    (reporting.top_customers, reporting.TOP_CUSTOMERS_SQL),
    (reporting.low_stock, reporting.LOW_STOCK_SQL),
    (reporting.stock_valuation, reporting.STOCK_VALUATION_SQL),
    (reporting.product_categories, reporting.PRODUCT_CATEGORIES_SQL),
    (reporting.product_sales_by_month, reporting.PRODUCT_SALES_BY_MONTH_SQL),
    (reporting.customer_sales_by_month, reporting.CUSTOMER_SALES_BY_MONTH_SQL),
    (reporting.stock_flow_by_month, reporting.STOCK_FLOW_BY_MONTH_SQL),
    (reporting.collections_by_month, reporting.COLLECTIONS_BY_MONTH_SQL),
    (reporting.invoice_lifecycle, reporting.INVOICE_LIFECYCLE_SQL),
    (reporting.product_returns_summary, reporting.PRODUCT_RETURNS_SUMMARY_SQL),
    (listing.customer_list, listing.CUSTOMER_LIST_SQL),
    (listing.supplier_list, listing.SUPPLIER_LIST_SQL),
    (listing.product_list, listing.PRODUCT_LIST_SQL),
    (listing.normalize_customer_records, listing.NORMALIZE_CUSTOMER_RECORDS_SQL),
    (listing.customer_deletion_check, listing.CUSTOMER_DELETION_CHECK_SQL),
    (listing.supplier_deletion_check, listing.SUPPLIER_DELETION_CHECK_SQL),
    (listing.opening_stock_movements, listing.OPENING_STOCK_MOVEMENTS_SQL),
    (listing.invoice_register, listing.INVOICE_REGISTER_SQL),
    (listing.bill_register, listing.BILL_REGISTER_SQL),
    (listing.invoice_detail, listing.INVOICE_DETAIL_SQL),
    (listing.bill_detail, listing.BILL_DETAIL_SQL),
    (listing.expense_register, listing.EXPENSE_REGISTER_SQL),
    (listing.payment_register, listing.PAYMENT_REGISTER_SQL),
    (listing.invoice_payment_history, listing.INVOICE_PAYMENT_HISTORY_SQL),
    (listing.stock_movement_register, listing.STOCK_MOVEMENT_REGISTER_SQL),
    (listing.product_stock_card, listing.PRODUCT_STOCK_CARD_SQL),
    (listing.recent_invoices, listing.RECENT_INVOICES_SQL),
    (listing.recent_bills, listing.RECENT_BILLS_SQL),
    (listing.recent_payments, listing.RECENT_PAYMENTS_SQL),
    (listing.open_items_customers, listing.OPEN_ITEMS_CUSTOMERS_SQL),
    (listing.open_items_suppliers, listing.OPEN_ITEMS_SUPPLIERS_SQL),
    (listing.customer_balances, listing.CUSTOMER_BALANCES_SQL),
    (listing.customer_opening_balance, listing.CUSTOMER_OPENING_BALANCE_SQL),
    (listing.customer_statement_summary, listing.CUSTOMER_STATEMENT_SUMMARY_SQL),
    (listing.customer_statement_lines, listing.CUSTOMER_STATEMENT_LINES_SQL),
    (listing.receivables_rollforward, listing.RECEIVABLES_ROLLFORWARD_SQL),
    (auditing.constraint_violations, auditing.CONSTRAINT_VIOLATIONS_SQL),
    (auditing.invoice_totals_check, auditing.INVOICE_TOTALS_CHECK_SQL),
    (auditing.customer_ledger_chain_check, auditing.CUSTOMER_LEDGER_CHAIN_CHECK_SQL),
    (auditing.stock_journal_chain_check, auditing.STOCK_JOURNAL_CHAIN_CHECK_SQL),
    (auditing.current_stock_check, auditing.CURRENT_STOCK_CHECK_SQL),
    (auditing.stock_shortfall_replay, auditing.STOCK_SHORTFALL_REPLAY_SQL),
    (auditing.invoice_settlement_recompute, auditing.INVOICE_SETTLEMENT_RECOMPUTE_SQL),
    (auditing.ledger_document_reconciliation, auditing.LEDGER_DOCUMENT_RECONCILIATION_SQL),
    (auditing.stock_document_reconciliation, auditing.STOCK_DOCUMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)
