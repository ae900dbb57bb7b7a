"""shopstar: a Spark-native sales warehouse.

It turns the shop's messy landed customer, order and product exports into a
clean processed layer and a four-table star schema (dim_date, dim_customer,
dim_product, fact_orders), and answers the dashboard, daily-report and
data-quality queries on top, all as DataFrame plans of built-in Spark
expressions.
"""

__version__ = "0.1.0"
