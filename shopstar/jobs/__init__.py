"""Runnable jobs: each takes a Spark session and the folder holding the landed
tables (``shop_orders``, ``shop_customers``, ``shop_products``,
``product_aliases`` as Parquet) and returns the job's result as a DataFrame.

Jobs that write tables put them in a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they read back.
"""
