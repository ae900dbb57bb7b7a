"""Cleaning operators, the entity cleaners and the star, on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstar.operators import analytics, quality
from shopstar.operators.cleaning import (
    HeaderCollisionError,
    MissingColumnsError,
    canonicalize_names,
    clean_product_names,
    default_missing_column,
    impute_median,
    normalize_headers,
    repair_ratings,
    validate_ids,
)
from shopstar.operators.entities import NoParsableDatesError, clean_customers, clean_orders, clean_products
from shopstar.operators.star import build_dimensions, build_fact, dim_date, join_known_customers
from shopstar.rules import LoadWindow
from tests.helpers import column, raw_customers, raw_orders, raw_products, text_frame


def ratings(spark, raw):
    df = text_frame(spark, ["order_rating"], [(None if r is None else str(r),) for r in raw])
    return column(repair_ratings(df), "order_rating")


# Ratings made up for the test. Any invalid one makes all keep their first digit
# if it is 1 to 5, else take the median of the valid ones.
@pytest.mark.parametrize("raw, expected", [
    ([2, 36, 1, 29, 4], [2, 3, 1, 2, 4]),
    ([3, 3, 1, 4], [3, 3, 1, 4]),
    ([2.5, 1], [2.5, 1]),
    ([1, None, 27, 4], [1, 2.5, 2, 4]),
    ([72, 93, 1, 2], [1.5, 1.5, 1, 2]),
    ([-4, 0, 38, 2], [2, 2, 3, 2]),
    ([3.5, 2, None], [3, 2, 2.8]),
    ([88, None], [3, 3]),
    ([1000, "2.0", "many", 5], [1, 2, 3.5, 5]),
])
def test_repair_ratings(spark, raw, expected):
    assert ratings(spark, raw) == [float(x) for x in expected]


def test_repaired_ratings_lie_in_range(spark):
    raw = [None, -3, 0, 0.5, 1, 4.5, 5, 5.5, 9, 10, 43, 100, 678]
    assert all(1 <= r <= 5 for r in ratings(spark, raw))


def test_impute_median_is_exact_and_interpolated(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, None), (None, 5.0), (None, None)], "q double, p double")
    out = impute_median(df, ["q", "p"])
    assert column(out, "q") == [1.0, 2.0, 1.5, 1.5]
    assert column(out, "p") == [4.0, 4.5, 5.0, 4.5]


def test_impute_median_leaves_an_all_null_column_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "q double")
    assert column(impute_median(df, ["q"]), "q") == [None, None]


def test_validate_ids(spark):
    df = text_frame(spark, ["customer_id"], [(v,) for v in ["42", "-17", "8.25", "0", "abc", "-0.5", "600", "NaN", ""]])
    assert [str(v) for v in column(validate_ids(df), "customer_id")] == ["42", "8.25", "600"]


def test_normalize_headers(spark):
    df = text_frame(spark, ["Customer ID", "Prefered Contact Method", " City"], [])
    assert normalize_headers(df).columns == ["customer_id", "preferred_contact_method", "_city"]
    assert normalize_headers(normalize_headers(df)).columns == normalize_headers(df).columns
    with pytest.raises(HeaderCollisionError):
        normalize_headers(text_frame(spark, ["a b", "A_B"], []))


def test_clean_product_names(spark):
    df = text_frame(spark, ["product_name"], [("  Ciabatta  ",), ("",), (None,), ("  ",), ("  ciabatta  ",),
                                              ("  RYE BREAD  ",)])
    assert column(clean_product_names(df), "product_name") == [
        "Ciabatta", "Unknown Product", "Unknown Product", "Unknown Product", "ciabatta", "RYE BREAD"]
    no_names = text_frame(spark, ["x"], [("a",)])
    assert clean_product_names(no_names).collect() == no_names.collect()


def test_canonicalize_names_is_whole_value_and_case_sensitive(spark):
    names = text_frame(spark, ["product_name"], [("Ciabater",), ("ciabater",), ("Ciabatta",), ("Other",)])
    aliases = text_frame(spark, ["alias", "canonical_name"], [("Ciabater", "Ciabatta"), ("Ciabatta", "Ciabatta")])
    assert column(canonicalize_names(names, aliases), "product_name") == ["Ciabatta", "ciabater", "Ciabatta", "Other"]


def test_default_missing_column(spark):
    orders = raw_orders(spark, [("1", "1", "P1", "1", "2024-01-01")], with_rating=False)
    assert column(default_missing_column(orders), "order_rating") == [3.0]
    with_rating = raw_orders(spark, [("1", "1", "P1", "1", "2024-01-01", "4")])
    assert column(default_missing_column(with_rating), "order_rating") == ["4"]


def test_clean_orders_requires_columns(spark):
    df = text_frame(spark, ["order_id", "customer_id", "product_id", "order_date"], [])
    with pytest.raises(MissingColumnsError, match="quantity"):
        clean_orders(df)


def test_clean_orders_fails_when_no_date_parses(spark):
    df = raw_orders(spark, [("1", "1", "P1", "1", "invalid", "4"), ("2", "1", "P1", "1", "TBD", "4")])
    with pytest.raises(NoParsableDatesError, match="no order date"):
        clean_orders(df)


def test_clean_orders_drops_incomplete_rows(spark):
    df = raw_orders(spark, [
        ("101", "1", " P001 ", "2", "2024-01-15", "5"),
        ("102.0", "2", "P002", None, "2024-02-20", "4"),
        ("103", "n/a", "P001", "3", "2024-03-25", "4"),
        ("104", "1", None, "-1", "03/25/2024", "4"),
        ("105", "1", "P001", "two", "03/25/2024", "4"),
    ])
    out = clean_orders(df).orderBy("order_id").collect()
    assert [(r.order_id, r.product_id, r.quantity) for r in out] == [(101, "P001", 2), (104, None, -1)]
    dropped = quality.drop_incomplete(df).orderBy("raw_order_id").collect()
    assert [(r.raw_order_id, r.missing_customer_id, r.missing_quantity) for r in dropped] == [
        ("102.0", False, True), ("103", True, False), ("105", False, True)]


def test_customer_ids_truncate_after_validation(spark):
    df = raw_customers(spark, [("0.5", "x", None, None, None), ("NaN", "x", None, None, None),
                               ("12.5", "x", None, None, None)])
    assert sorted(column(clean_customers(df), "customer_id")) == [0, 12]


def test_quantity_median_is_truncated(spark):
    df = raw_products(spark, [("P1", "A", "Y", "1", "1", "2"), ("P2", "B", "N", "2", "1", "2"),
                              ("P3", "C", "n", None, "1", "2")])
    assert column(clean_products(df), "quantity") == [1, 2, 1]


def test_zero_price_gives_null_margin(spark):
    df = raw_products(spark, [("P1", "A", "Y", "6", "27.1", "0"), ("P2", "B", "Yes", "39", "29.33", "44.42")])
    rows = clean_products(df).collect()
    assert rows[0].profit_margin is None and rows[0].total_value == 0.0
    assert (rows[1].profit_margin, rows[1].total_value, rows[1].is_gluten_free) == (33.97, 1732.38, 0)


def flow_inputs(spark):
    # Customers, orders and products made up for the test.
    customers = raw_customers(spark, [
        ("11", "\tgrey harbour ", "5/2/2023", "silver", "Post"),
        ("12", "Oldwick", "2023-06-30", None, None),
        ("13", " NORTH FEN", "TBD", "GOLD", "phone"),
    ])
    orders = raw_orders(spark, [
        ("901", "11", "P7", "4", "3/9/2024", "2"),
        ("902", "13", "P8", "2", "2024-05-01", "36"),
        ("903", "11", " P8", "1", "June 6, 2024", "1"),
    ])
    products = raw_products(spark, [
        ("P7", " Seed Roll ", "Y", "30", "0.5", "2.0"),
        ("P8", "Plum Cake", "N", "8", "6.0", "8.0"),
    ])
    return clean_customers(customers), clean_orders(orders), clean_products(products)


def test_complete_flow(spark):
    customers, orders, products = flow_inputs(spark)
    assert (customers.count(), orders.count(), products.count()) == (3, 3, 2)
    assert column(customers, "city") == ["Grey Harbour", "Oldwick", "North Fen"]
    assert column(customers, "customer_tier") == ["Silver", "Bronze", "Gold"]
    assert column(orders.orderBy("order_id"), "order_rating") == [2.0, 3.0, 1.0]
    assert column(products, "profit_margin") == [75.0, 25.0]
    window = LoadWindow(year=2024, as_of="2024-12-31", period_start="2024-01-01")
    fact = build_fact(orders, customers, products, window)
    assert sorted(column(fact, "total_amount")) == [8.0, 8.0, 16.0]
    kpi = analytics.kpi_summary(fact, "2024-01-01", "2024-12-31").first()
    assert (kpi.total_customers, kpi.total_orders, kpi.total_revenue, kpi.avg_rating) == (2, 3, 32.0, 2.0)
    assert kpi.avg_order_value == pytest.approx(32 / 3)


def test_reports_by_hand(spark):
    customers, orders, products = flow_inputs(spark)
    fact = build_fact(orders, customers, products, LoadWindow(year=2024, as_of="2024-12-31"))
    tiers = {r.customer_tier: (r.customer_count, r.total_orders, r.total_revenue, r.avg_order_value, r.revenue_per_customer)
             for r in analytics.tier_report(fact, customers).collect()}
    assert tiers == {"Silver": (1, 2, 16.0, 8.0, 16.0), "Gold": (1, 1, 16.0, 16.0, 16.0)}
    best = analytics.top_products(fact, products, "2024-01-01", "2024-12-31").collect()
    assert [r.product_name for r in best] == ["Plum Cake", "Seed Roll"]
    assert analytics.recent_months(fact).count() == 3


def test_means_are_rounded_once(spark):
    # 100.499997 / 100 = 1.00499997, which is 1.00 and not 1.01
    df = spark.createDataFrame([(100.499997, 100)], "t double, n long")
    assert df.select(analytics.rounded_mean(F.col("t").cast(analytics.MONEY), F.col("n"))).first()[0] == 1.0


def test_quarantine_gives_the_first_reason(spark):
    customers, _, products = flow_inputs(spark)
    orders = raw_orders(spark, [
        ("1", "11", "P7", "1", "2024-03-01"), ("2", None, "P7", "1", "2023-03-01"), ("3", "99", "P7", "1", "2023-03-01"),
        ("4", "99", "P7", "1", "2024-12-01"), ("5", "99", "PX", "1", "2024-03-01"), ("6", "11", None, "1", "2024-03-01"),
    ], with_rating=False)
    found = quality.order_quarantine(orders, customers.union(customers), products, LoadWindow(year=2024, as_of="2024-06-30"))
    assert sorted((r.raw_order_id, r.reason) for r in found.collect()) == [
        ("2", "incomplete"), ("3", "other_year"), ("4", "future"), ("5", "unknown_customer"), ("6", "unknown_product")]
    missing = quality.foreign_key_check(clean_orders(orders), customers, products, LoadWindow(year=2024, as_of="2024-06-30"))
    assert sorted(tuple(r) for r in missing.collect()) == [(5, "customer"), (5, "product"), (6, "product")]


def test_empty_period(spark):
    customers, orders, products = flow_inputs(spark)
    fact = build_fact(orders, customers, products, LoadWindow(year=2030, as_of="2030-12-31"))
    kpi = analytics.kpi_summary(fact, "2030-01-01", "2030-12-31").first()
    assert tuple(kpi) == (0, 0, 0.0, 0.0, 0.0)
    summary = analytics.report_summary(fact).first()
    assert tuple(summary) == (0, 0, None, None, 0)
    assert quality.load_totals(fact).first() == (0, 0.0)


def test_as_of_day_is_kept_and_the_next_dropped(spark):
    customers, _, products = flow_inputs(spark)
    orders = clean_orders(raw_orders(spark, [("1", "11", "P7", "1", "2024-09-15", "4"),
                                             ("2", "11", "P7", "1", "2024-09-16", "4")]))
    fact = build_fact(orders, customers, products, LoadWindow(year=2024, as_of="2024-09-15"))
    assert column(fact, "order_id") == [1]


def test_repeated_customer_doubles_facts(spark):
    customers = clean_customers(raw_customers(spark, [("11", "A", None, "Gold", None), ("11", "B", None, "Gold", None)]))
    _, orders, products = flow_inputs(spark)
    assert join_known_customers(orders, customers).filter(F.col("customer_id") == 11).count() == 4
    fact = build_fact(orders, customers, products, LoadWindow(year=2024, as_of="2024-12-31"))
    assert fact.count() == 4
    keys = quality.primary_key_check({"dim_customer": (customers, "customer_id"), "fact_orders": (fact, "order_id")})
    assert sorted((r.table_name, r.key_value, r.row_count) for r in keys.collect()) == [
        ("dim_customer", "11", 2), ("fact_orders", "901", 2), ("fact_orders", "903", 2)]


def test_dimensions_canonicalise_names(spark):
    customers, _, products = flow_inputs(spark)
    aliases = text_frame(spark, ["alias", "canonical_name"], [("Plum Cake", "Plum Tart")])
    dim_customer, dim_product = build_dimensions(customers, products, aliases)
    assert dim_customer is customers
    assert column(dim_product, "product_name") == ["Seed Roll", "Plum Tart"]


def test_dim_date(spark):
    cal = dim_date(spark, "2020-01-01", "2026-12-31")
    assert cal.count() == 2557
    first = cal.orderBy("date_id").first()
    assert (first.date_id, first.day_name, first.day_of_week, first.is_weekend, first.month_name) == (
        dt.date(2020, 1, 1), "Wednesday", 3, False, "January")
    weekend = cal.filter(F.col("is_weekend")).select("day_name").distinct().collect()
    assert sorted(r[0] for r in weekend) == ["Saturday", "Sunday"]


def test_weekday_name_of_a_missing_date_is_null(spark):
    from shopstar.operators.cleaning import date_parts

    df = spark.createDataFrame([(dt.date(2026, 1, 5),), (None,), (dt.date(2026, 1, 11),)], "d date")
    names = [r[0] for r in df.select(date_parts(F.col("d"), "x", weekday_name=True)["x_day_of_week"]).collect()]
    assert names == ["Monday", None, "Sunday"]


def test_tier_history_by_hand(spark):
    from shopstar.operators.merge import tier_history

    day = lambda n: dt.datetime(2026, 1, n)
    # Records made up for the test: a repeat, a tie, a return to an earlier tier.
    rows = [(1, "Gold", "A", day(1)), (1, "Gold", "B", day(2)), (1, "Silver", "B", day(3)), (1, "Silver", "B", day(3)),
            (1, "Bronze", "A", day(3)), (1, "Gold", "B", day(5)), (2, "Bronze", "C", day(4))]
    records = spark.createDataFrame(rows, "customer_id long, customer_tier string, city string, ingested_at timestamp").selectExpr(
        "*", "'Email' preferred_contact_method", "cast(null as date) signup_date")
    assert sorted(tuple(r) for r in tier_history(records).collect()) == [
        (1, "Gold", day(1), day(3)), (1, "Gold", day(5), None), (1, "Silver", day(3), day(5)), (2, "Bronze", day(4), None)]
