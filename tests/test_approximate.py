"""Approximate jobs against their exact counterparts on the same tables."""

from pyspark.sql import functions as F

from shopstar.jobs import cleaning, reports
from shopstar.functions import read_double
from shopstar.sources import landing


def test_approx_kpi_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    exact = reports.kpi_summary(spark, folder).first()
    approx = reports.approx_kpi_summary(spark, folder).first()
    for field in ("total_customers", "total_orders"):
        assert abs(approx[field] - exact[field]) <= 0.05 * exact[field]
    for field in ("total_revenue", "avg_order_value", "avg_rating"):
        assert approx[field] == exact[field]


def test_approx_median_fill_is_a_value_near_the_median_rank(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw = landing.raw_products(spark, folder)
    filled = cleaning.approx_median_impute(spark, folder).collect()
    for column in ("quantity", "cost", "sales_price"):
        values = sorted(r[0] for r in raw.select(read_double(F.col(column))).collect() if r[0] is not None)
        stored = [r[0] for r in raw.select(read_double(F.col(column))).collect()]
        fills = {row[column] for row, original in zip(filled, stored) if original is None}
        assert len(fills) == 1
        fill = fills.pop()
        assert fill in values
        n = len(values)
        ranks = [i for i, v in enumerate(values) if v == fill]
        assert min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
