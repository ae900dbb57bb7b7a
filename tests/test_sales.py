"""Sales reports and the stored daily merge on small rows made up for the test."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from shopstar.plans import increment
from shopstar.plans.increment import IncrementalStar
from shopstar.rules import LoadWindow

UTC = dt.timezone.utc
CUSTOMER = "customer_id long, city string, signup_date date, customer_tier string, preferred_contact_method string, ingested_at timestamp"
ORDER = "order_id long, customer_id long, product_id string, quantity int, order_date date, ingested_at timestamp"


def at(month, day):
    return dt.datetime(2026, month, day, 9, tzinfo=UTC)


def customers(spark, *rows):
    return spark.createDataFrame([(i, "Pune", None, tier, "Email", landed) for i, tier, landed in rows], CUSTOMER)


def orders(spark, *rows):
    return spark.createDataFrame([(i, c, p, n, dt.date.fromisoformat(day), landed) for i, c, p, n, day, landed in rows], ORDER)


PRODUCTS = [("P1", "Loaf", 2.0), ("P2", "Tart", 5.0), ("P2", "Pie", 5.0)]


def stored_star(spark, folder):
    products = spark.createDataFrame(PRODUCTS, "product_id string, product_name string, sales_price double")
    return IncrementalStar(folder, customers(spark), orders(spark), products, LoadWindow(), width=10, with_marts=True)


def contents(star):
    tables = star.stored()
    return {name: sorted(map(str, tables.read(name).collect())) for name in ("customers", "tier_history", "orders", "waiting", "fact", "marts", "buyers")}


def fact(star):
    return sorted((r.order_id, r.product_name, r.total_amount) for r in star.stored().read("fact").collect())


def test_daily_merge(spark, scratch):
    star = stored_star(spark, scratch)
    first = orders(spark, (1, 7, "P1", 1, "2026-02-01", at(2, 1)), (11, 7, "P1", 5, "2026-02-01", at(2, 1)), (21, 8, "P1", 3, "2026-02-01", at(2, 1)))
    star.merge(customers(spark, (7, "Gold", at(1, 1))), first)
    assert fact(star) == [(1, "Loaf", 2.0), (11, "Loaf", 10.0)]
    before = star.stored()

    # one order is corrected, one leaves the year, and a waiting order's customer lands
    day = (
        customers(spark, (8, "Silver", at(3, 1)), (7, "Bronze", at(3, 1))),
        orders(spark, (1, 7, "P1", 4, "2026-02-01", at(3, 1)), (11, 7, "P2", 1, "2025-02-01", at(3, 1))),
    )
    star.merge(*day)
    assert fact(star) == [(1, "Loaf", 8.0), (21, "Loaf", 6.0)]
    after = star.stored()
    changes = {name: tuple(before.changes(name, after, after.schemas[name].names).first()) for name in ("customers", "tier_history", "fact")}
    assert changes == {"customers": (2, 1), "tier_history": (3, 1), "fact": (2, 2)}

    whole = contents(star)
    star.merge(*day)
    assert contents(star) == whole


def test_merge_leaves_other_ranges_alone(spark, scratch):
    star = stored_star(spark, scratch)
    buyer = customers(spark, (7, "Gold", at(1, 1)))
    star.merge(buyer, orders(spark, (1, 7, "P1", 1, "2026-02-01", at(2, 1)), (11, 7, "P1", 1, "2026-02-01", at(2, 1))))
    before = star.stored().paths
    star.merge(buyer, orders(spark, (12, 7, "P1", 1, "2026-02-02", at(2, 2))))
    after = star.stored().paths
    assert {name for name in ("orders/0", "orders/1", "fact/0", "fact/1") if before[name] == after[name]} == {"orders/0", "fact/0"}
    assert [row[0] for row in fact(star)] == [1, 11, 12]


def test_only_landed_orders_are_merged_and_joined_again(spark, scratch, monkeypatch):
    star = stored_star(spark, scratch)
    buyer = customers(spark, (7, "Gold", at(1, 1)))
    star.merge(buyer, orders(spark, *[(i, 7, "P1", 1, "2026-02-01", at(2, 1)) for i in (1, 2, 3, 4)]))
    written, write = {}, IncrementalStar._write

    def counted(self, run, paths, table, rows, *more):
        written[table] = rows.count()
        write(self, run, paths, table, rows, *more)

    monkeypatch.setattr(IncrementalStar, "_write", counted)
    ids = star.merge(buyer, orders(spark, (2, 7, "P1", 9, "2026-02-01", at(2, 2))))
    assert (written["orders"], written["fact"]) == (1, 1)
    assert [r.order_id for r in ids["order_id"].collect()] == [2]
    assert fact(star) == [(1, "Loaf", 2.0), (2, "Loaf", 18.0), (3, "Loaf", 2.0), (4, "Loaf", 2.0)]


@pytest.fixture(scope="module")
def landed(spark):
    """Made-up records and orders of three days. Some land late, some are tied, some
    orders have two customers or none that is known yet."""
    pick = random.Random(4)
    when = lambda: at(3, pick.randint(1, 3))
    people = [(pick.randint(1, 25), pick.choice(["Gold", "Silver", "Bronze"]), when()) for _ in range(60)]
    lines = [(pick.randint(1, 40), pick.randint(1, 30), pick.choice(["P1", "P2", "P9"]), pick.randint(-1, 4), f"2026-0{pick.randint(1, 3)}-01", when()) for _ in range(150)]
    return people, lines


@pytest.fixture(scope="module")
def from_scratch(spark, landed):
    star = stored_star(spark, tempfile.mkdtemp(prefix="shopstar-case-"))
    star.merge(customers(spark, *landed[0]), orders(spark, *landed[1]))
    return contents(star)


def test_merging_day_by_day_equals_one_merge(spark, scratch, landed, from_scratch):
    star = stored_star(spark, scratch)
    for day in (2, 3, 1):  # the first day's rows come late
        part = [[row for row in rows if row[-1] == at(3, day)] for rows in landed]
        star.merge(customers(spark, *part[0]), orders(spark, *part[1]))
    assert contents(star) == from_scratch


def test_frequent_order_ids_are_merged_alike(spark, scratch, landed, from_scratch, monkeypatch):
    monkeypatch.setattr(increment, "FREQUENT", 3)
    star = stored_star(spark, scratch)
    star.merge(customers(spark, *landed[0]), orders(spark, *landed[1]))
    assert contents(star) == from_scratch


def test_a_merge_that_stops_is_repeated(spark, scratch, monkeypatch):
    star = stored_star(spark, scratch)
    star.merge(customers(spark, (7, "Gold", at(1, 1))), orders(spark, (10, 8, "P1", 1, "2026-02-01", at(2, 1))))
    before, write = contents(star), IncrementalStar._write
    day = (customers(spark, (8, "Silver", at(3, 1))), orders(spark, (30, 7, "P1", 1, "2026-02-01", at(3, 1))))
    for stop in ("customers", "fact"):
        def stops(self, run, paths, table, *more):
            write(self, run, paths, table, *more)
            if table == stop:
                raise RuntimeError("stopped")

        monkeypatch.setattr(IncrementalStar, "_write", stops)
        with pytest.raises(RuntimeError):
            star.merge(*day)
        monkeypatch.undo()
        assert contents(star) == before
    star.merge(*day)
    assert fact(star) == [(10, "Loaf", 2.0), (30, "Loaf", 2.0)]
