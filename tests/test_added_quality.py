"""The landing-delay and price-conflict reports against pandas on the same rows."""

import pandas as pd

from shopstar.jobs import quality
from shopstar.jobs.inputs import cleaned_orders, cleaned_products
from shopstar.testing import compare


def test_order_landing_delay_matches_pandas(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = cleaned_orders(spark, folder).select("order_date", "ingested_at").toPandas()
    landed = pd.to_datetime(rows["ingested_at"], utc=True).dt.tz_convert("UTC").dt.tz_localize(None).dt.normalize()
    delay = (landed - pd.to_datetime(rows["order_date"])).dt.days
    frame = pd.DataFrame({"month": landed.dt.to_period("M").dt.to_timestamp().dt.date, "delay": delay})
    expected = [
        (m, len(g), int((g["delay"] > 7).sum()), int((g["delay"] < 0).sum()), float(g["delay"].median()),
         int(g["delay"].max()))
        for m, g in frame.groupby("month")
    ]
    got = quality.order_landing_delay(spark, folder).collect()
    assert compare(got, expected) is None


def test_product_price_conflicts_matches_pandas(spark, data_dir):
    folder = f"{data_dir}/odd"
    products = cleaned_products(spark, folder).select("product_id", "sales_price").toPandas()
    products = products[products["product_id"].notna()]
    expected = []
    for pid, g in products.groupby("product_id"):
        prices = g["sales_price"].drop_duplicates()
        if len(prices) > 1:
            expected.append((pid, len(g), len(prices), float(prices.min()), float(prices.max())))
    got = quality.product_price_conflicts(spark, folder).collect()
    assert compare(got, expected) is None
