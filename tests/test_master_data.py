"""Bulk creation and edits of products against values worked out by hand."""

from decimal import Decimal

from comparison import data_dir
from ledgerspark.operators import masterdata
from ledgerspark.sources.tables import load_tables


def test_omitted_fields_of_an_edit_take_defaults(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    before = t.products.orderBy("id").first()
    edit = spark.createDataFrame([(1, before.id, " Lamp ", "", Decimal("9.50"))], "seq long, id long, title string, sku string, sale_price decimal(12,2)")
    kinds = {f.name: f.dataType for f in t.products.schema}
    for field in masterdata.PRODUCT_EDIT_FIELDS:
        if field not in edit.columns:
            edit = edit.selectExpr("*", f"cast(null as {kinds[field].simpleString()}) as {field}")
    after = masterdata.update_products(t, edit)["products"].where(f"id = {before.id}").first()
    assert (after.title, after.sku, after.unit, after.sale_price) == ("Lamp", None, "pcs", Decimal("9.50"))
    assert after.purchase_price == after.current_stock == after.opening_stock_rate == 0
    assert (after.image_url, after.opening_stock) == (before.image_url, before.opening_stock)


def test_a_rejected_row_does_not_claim_its_sku(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    fields = ("description string, unit string, category string, sale_price int, purchase_price int, tax_percent int, "
              "current_stock int, opening_stock int, min_stock_alert int, opening_stock_rate int")
    rows = spark.createDataFrame([(seq, title, "NEW-1", *[None] * 10) for seq, title in ((1, " "), (2, "Desk"), (3, "Chair"))],
                                 f"seq long, title string, sku string, {fields}")
    got = {r.seq: r.result for r in masterdata.create_products(t, rows)["results"].collect()}
    assert got == {1: "blank_title", 2: "created", 3: "duplicate_sku"}
