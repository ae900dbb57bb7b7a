"""Published tables: readers see one complete release at any moment."""

import datetime as dt

import pytest

from shopstar.plans import pipeline
from shopstar.rules import LoadWindow
from shopstar.sources import landing
from shopstar.sources.releases import NothingPublishedError, Releases, read_named_table, replace_table


def rows(spark, releases, release=None):
    return {name: [r[0] for r in spark.read.parquet(path).collect()] for name, path in releases.paths(release).items()}


def publish(spark, releases, release, value):
    run = releases.new_run()
    paths = {name: releases.run_path(run, name) for name in ("a", "b")}
    for path in paths.values():
        spark.createDataFrame([(value,)], "v int").write.parquet(path)
    releases.publish(release, run, paths)


def test_releases_by_name(spark, scratch):
    releases = Releases(spark, scratch)
    with pytest.raises(NothingPublishedError):
        releases.paths()
    publish(spark, releases, "2026-02", 2)
    publish(spark, releases, "2026-01", 1)
    assert releases.names() == ["2026-01", "2026-02"]
    assert rows(spark, releases) == {"a": [2], "b": [2]}
    publish(spark, releases, "2026-01", 7)
    assert rows(spark, releases, "2026-01") == {"a": [7], "b": [7]}
    assert rows(spark, releases) == {"a": [2], "b": [2]}
    with pytest.raises(NothingPublishedError):
        releases.paths("2025-01")


def test_a_named_table_can_be_replaced_from_itself(spark, scratch):
    tables = Releases(spark, scratch)
    replace_table(tables, "numbers", spark.range(3))
    before = read_named_table(tables, "numbers")
    replace_table(tables, "numbers", before.selectExpr("id + 10 as id"))
    replace_table(tables, "other", spark.range(1))
    assert sorted(r.id for r in read_named_table(tables, "numbers").collect()) == [10, 11, 12]
    assert before.count() == 3  # a reader that began earlier keeps its rows


@pytest.fixture(scope="module")
def cleaned(spark, data_dir):
    folder = f"{data_dir}/odd"
    raw = {"customers": landing.raw_customers(spark, folder), "orders": landing.raw_orders(spark, folder), "products": landing.raw_products(spark, folder)}
    return {
        "customers": pipeline.clean_customers(raw["customers"]).limit(50),
        "orders": pipeline.clean_orders(raw["orders"]).limit(50),
        "products": pipeline.clean_products(raw["products"]),
    }, landing.product_aliases(spark, folder)


@pytest.mark.parametrize("tables_written", range(4))
def test_a_load_that_stops_changes_nothing_for_readers(spark, cleaned, scratch, monkeypatch, tables_written):
    tables, aliases = cleaned
    pipeline.load_star(spark, tables, aliases, scratch, LoadWindow(as_of="2026-08-31"))
    releases = pipeline.star_releases(spark, scratch)
    before = releases.paths()
    written = []

    def stops(write):
        def step(rows, path, *more):
            assert releases.paths() == before  # a reader during the load
            if len(written) == tables_written:
                raise RuntimeError("stopped")
            write(rows, path, *more)
            written.append(path)
        return step

    monkeypatch.setattr(pipeline, "overwrite_table", stops(pipeline.overwrite_table))
    monkeypatch.setattr(pipeline, "write_partitioned_sorted", stops(pipeline.write_partitioned_sorted))
    with pytest.raises(RuntimeError):
        pipeline.load_star(spark, tables, aliases, scratch, LoadWindow())
    assert releases.paths() == before and releases.names() == ["2026-08-31"]
    assert pipeline.release_totals(spark, scratch).count() == 4

    monkeypatch.undo()
    pipeline.load_star(spark, tables, aliases, scratch, LoadWindow())
    assert releases.names() == ["2026-08-31", "2026-09-15"]
    assert {r.release for r in pipeline.release_totals(spark, scratch).where("is_current").collect()} == {dt.date(2026, 9, 15)}
