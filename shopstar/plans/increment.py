"""The daily run: customers, tier history, fact and marts brought up to date from
newly landed rows.

Tables are stored by ranges of their key. A run writes only the ranges that change,
to folders of its own, and then publishes the folders of all tables in one step. So a
run that was cut off changed nothing and is simply repeated, and merging the same
rows again leaves every table as it is. Orders are kept whether or not their customer
is known yet, and enter the fact once the customer's first record lands.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shopstar.operators import marts, merge
from shopstar.rules import LoadWindow
from shopstar.sources.releases import NothingPublishedError, Releases
from shopstar.sources.warehouse import materialize

RANGE = "key_range"
STATE = "state"
PART = "key_part"
#: Files of a range.
FILES = 8
#: Most of what a run writes is copied from the last one: worth a denser format.
CODEC = "zstd"
#: Ids up to this many are sent to all tasks, so that the tables they are looked up in stay in place.
SENT_IDS = 1_000_000
#: Rows from which on an order id is reduced before the orders are dealt out.
FREQUENT = 100_000
KEYS = {
    "records": "customer_id", "customers": "customer_id", "tier_history": "customer_id", "orders": "order_id",
    "waiting": "customer_id", "fact": "order_id", "buyers": "customer_id", "marts": None,
}


def few_ids(rows: DataFrame, key: str) -> DataFrame:
    """The distinct ids of ``rows``, ready to be looked up in large tables."""
    ids = materialize(rows.select(key).distinct())
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def only(rows: DataFrame, ids: DataFrame | None, key: str, how: str = "left_semi") -> DataFrame:
    """The rows whose key, which may be null, is among ``ids``; all if None."""
    return rows if ids is None else rows.join(ids.toDF("_id"), F.col(key).eqNullSafe(F.col("_id")), how)


def without(rows: DataFrame, ids: DataFrame | None, key: str | None) -> DataFrame | None:
    """The rows whose key is not among ``ids``; nothing to keep if None."""
    return None if ids is None else only(rows, ids, key, "left_anti")


@dataclass(frozen=True)
class StoredTables:
    """The tables as one run left them. ``paths`` has the folder of each stored
    range, named ``table/range``."""

    spark: SparkSession
    schemas: Mapping[str, StructType]
    paths: Mapping[str, str]

    def read(self, table: str, ranges: Collection[int] | None = None) -> DataFrame:
        """A whole table, or some ranges of it, whose files alone are read."""
        found = []
        for name, path in self.paths.items():
            stored, _, at = name.rpartition("/")
            if stored == table and (ranges is None or int(at) in ranges):
                found.append(path)
        return self.spark.read.schema(self.schemas[table]).parquet(*found) if found else self.spark.createDataFrame([], self.schemas[table])

    def changes(self, table: str, after: StoredTables, columns: Collection[str], ids: DataFrame | None = None) -> DataFrame:
        """One row with the number of rows added and removed since, comparing only
        ranges that were written again, and of these only the rows of ``ids``, if
        given (see ``IncrementalStar.merge``)."""
        other = lambda a, b: {int(name.rpartition("/")[2]) for name, path in a.paths.items() if name.startswith(f"{table}/") and b.paths.get(name) != path}
        rows = lambda a, b: only(a.read(table, other(a, b)), ids, KEYS[table]).select(*columns)
        return merge.row_changes(rows(self, after), rows(after, self))


class IncrementalStar:
    """The stored customers, tier history, merged orders, fact and marts under a folder."""

    def __init__(self, folder: str, customers: DataFrame, orders: DataFrame, products: DataFrame, window: LoadWindow,
                 width: int = 1_000_000, with_marts: bool = False):
        """``customers`` and ``orders`` are cleaned rows that give the tables their
        types; ``products`` is the catalogue, used whole. A range has ``width`` keys."""
        self.spark, self.products, self.window, self.width, self.with_marts = products.sparkSession, products, window, width, with_marts
        self.releases = Releases(self.spark, folder)
        records = merge.customer_records(customers)
        sales = self._fact(orders, records)
        buyers, totals = marts.mart_changes(*[marts.with_tier(sales, records)] * 2)
        self.schemas = {
            "records": records.schema, "customers": merge.latest_customers(records).schema, "tier_history": merge.tier_history(records).schema,
            "orders": orders.schema, "waiting": orders.select("order_id", "customer_id").schema, "fact": sales.schema,
            "buyers": buyers.schema, "marts": totals.schema,
        }

    def stored(self) -> StoredTables:
        """The tables as last published; all empty before the first merge."""
        try:
            paths = self.releases.paths(STATE)
        except NothingPublishedError:
            paths = {}
        return StoredTables(self.spark, self.schemas, paths)

    def merge(self, customers: DataFrame, orders: DataFrame) -> dict[str, DataFrame | None]:
        """Merge landed rows into all tables and publish them together. Returns the
        customer and order ids outside which no table changed, by the name of their
        column; None where every row is new.

        What a table holds of other ids is copied file by file; only the rows of ids
        that landed are compared, joined and counted again."""
        before = self.stored()
        run, paths = self.releases.new_run(), dict(before.paths)
        now = StoredTables(self.spark, self.schemas, paths)  # sees each table as soon as it is written
        stage = lambda name, rows: self._stage(run, name, rows)
        # nothing stored yet: every row is new, and nothing needs to be looked up by id
        ids_of = lambda rows, key: few_ids(rows, key) if before.paths else None

        def write(table, rows, ids, ranges):
            self._write(run, paths, table, rows, ranges, without(before.read(table, ranges), ids, KEYS[table]))

        records = stage("landed_records", merge.customer_records(customers))
        met, touched = ids_of(records, "customer_id"), self._ranges(records, "customer_id")
        if met is not None:
            earlier = only(before.read("records", touched), met, "customer_id")
            records = stage("merged_records", merge.customer_records(earlier.unionByName(records)))
        write("records", records, met, touched)
        write("customers", merge.latest_customers(records), met, touched)
        write("tier_history", merge.tier_history(records), met, touched)

        landed = stage("landed_orders", orders.select(*self.schemas["orders"].names))
        ids, changed = ids_of(landed, "order_id"), self._ranges(landed, "order_id")
        write("orders", self._latest(only(before.read("orders", changed), ids, "order_id").unionByName(landed)), ids, changed)
        buyers = only(now.read("orders", changed), ids, "order_id").select("order_id", "customer_id")
        if ids is not None:
            waiting = without(before.read("waiting"), ids, "order_id")
            newcomers = records.select("customer_id").join(before.read("customers", touched), "customer_id", "left_anti")
            entering = waiting.join(newcomers, "customer_id", "left_semi").select("order_id")
            ids, buyers = few_ids(landed.select("order_id").union(entering), "order_id"), waiting.select(*buyers.columns).union(buyers)
            changed |= self._ranges(ids, "order_id")
        unknown = buyers.join(now.read("customers").select("customer_id"), "customer_id", "left_anti").select(*buyers.columns).distinct()
        self._write(run, paths, "waiting", unknown, self._all_ranges(before, "waiting"))
        write("fact", self._fact(only(now.read("orders", changed), ids, "order_id"), now.read("customers")), ids, changed)
        if self.with_marts:
            self._update_marts(before, now, met, ids, write, stage)
        self.releases.publish(STATE, run, paths)
        return {"customer_id": met, "order_id": ids}

    def _update_marts(self, before: StoredTables, now: StoredTables, met: DataFrame | None, ids: DataFrame | None, write, stage) -> None:
        """Apply the orders ``ids``, and those of customers whose tier changed.
        Only a changed tier needs a pass over the fact, of two columns."""
        if ids is not None:
            tiers = [only(state.read("customers"), met, "customer_id").select("customer_id", "customer_tier") for state in (before, now)]
            moved = few_ids(tiers[0].exceptAll(tiers[1]), "customer_id")
            ids = few_ids(ids.union(only(now.read("fact"), moved, "customer_id").select("order_id")), "order_id")
        ranges = None if ids is None else self._ranges(ids, "order_id")
        sold = lambda state: marts.with_tier(only(state.read("fact", ranges), ids, "order_id"), state.read("customers"))
        buyers, totals = marts.mart_changes(sold(before), sold(now))
        buyers = stage("changed_buyers", buyers)
        gone = None if ids is None else few_ids(buyers, "customer_id")
        affected = self._ranges(buyers, "customer_id")
        counted = buyers.withColumn("sales_before", F.lit(0))
        if gone is not None:
            counted = stage("merged_buyers", marts.merge_buyers(only(before.read("buyers", affected), gone, "customer_id"), buyers))
        write("buyers", counted.where("sales > 0").select(*self.schemas["buyers"].names), gone, affected)
        write("marts", marts.merge_marts(before.read("marts"), totals, counted), None, {0})

    def _latest(self, orders: DataFrame) -> DataFrame:
        """Each order's rows of its newest landing, exact repeats collapsed, dealt out
        as they are stored, so that orders are shuffled once. Ids that fill a large
        part of the table are reduced before that."""
        found = orders.agg(F.expr("approx_top_k(order_id, 100, 10000)")).first()[0] or []
        frequent = [item["item"] for item in found if item["item"] is not None and item["count"] > FREQUENT]
        usual = orders
        if frequent:
            often = F.col("order_id").isin(frequent)
            usual = orders.where(~often).unionByName(merge.latest_order_versions(orders.where(often)))
        placed = self._placed(usual, "order_id")
        newest = F.max("ingested_at").over(Window.partitionBy(RANGE, PART, "order_id"))
        return placed.withColumn("_newest", newest).where("ingested_at = _newest").drop("_newest").dropDuplicates().sortWithinPartitions(RANGE, "order_id")

    def _fact(self, orders: DataFrame, customers: DataFrame) -> DataFrame:
        names = [c for c in ("product_name",) if c in self.products.columns]
        return merge.incremental_fact(orders, customers, self.products, self.window, names)

    def _range(self, key: str | None) -> Column:
        return F.coalesce(F.floor(F.col(key) / self.width).cast("long"), F.lit(0)) if key else F.lit(0).cast("long")

    def _ranges(self, rows: DataFrame, key: str) -> set[int]:
        """The ranges that ``rows`` fall in: at most one per folder of the table."""
        return {r[0] for r in rows.select(self._range(key)).distinct().collect()}

    def _all_ranges(self, state: StoredTables, table: str) -> set[int]:
        return {int(name.rpartition("/")[2]) for name in state.paths if name.startswith(f"{table}/")}

    def _placed(self, rows: DataFrame, key: str) -> DataFrame:
        """Rows dealt out by range, each range to a few tasks."""
        return rows.withColumns({RANGE: self._range(key), PART: F.pmod(F.hash(key), F.lit(FILES))}).repartition(RANGE, PART)

    def _stage(self, run: str, name: str, rows: DataFrame) -> DataFrame:
        """Rows that a run uses several times, kept beside its tables."""
        path = self.releases.run_path(run, name)
        rows.write.option("compression", CODEC).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _write(self, run: str, paths: dict[str, str], table: str, rows: DataFrame, ranges: Collection[int], kept: DataFrame | None = None) -> None:
        """Write ``rows`` in place of what the ranges held. A range goes to a few tasks,
        so that each writes few files. Stored rows that are ``kept`` lie by range
        already and are not shuffled."""
        folder, key = self.releases.run_path(run, table), KEYS[table]
        names = self.schemas[table].names
        if not key:
            placed = rows.select(*names, self._range(key).alias(RANGE)).coalesce(1)
        else:
            placed = (rows if PART in rows.columns else self._placed(rows, key)).select(*names, RANGE)
            if kept is not None:
                placed = placed.union(kept.select(*names, self._range(key).alias(RANGE)))
        placed.write.option("compression", CODEC).partitionBy(RANGE).parquet(folder)
        for at in ranges:
            paths.pop(f"{table}/{at}", None)
        there = self.spark.read.schema(StructType([*self.schemas[table].fields]).add(RANGE, LongType())).parquet(folder)
        for (at,) in there.select(RANGE).distinct().collect():
            paths[f"{table}/{at}"] = f"{folder}/{RANGE}={at}"
