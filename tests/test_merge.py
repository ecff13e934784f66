"""Batches merged into a warehouse: results, repeats, stops and refusals."""

from __future__ import annotations

import pytest
from warehouse_support import assert_matches_sql, assert_same_rows, data_dir, rows_of_spark

from tallyhouse import versions
from tallyhouse.plans import checks, marts, merge
from tallyhouse.tables import read_table


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (merge.star_merge_batch_job, merge.STAR_MERGE_BATCH_SQL),
    (merge.marts_merge_batch_job, merge.MARTS_MERGE_BATCH_SQL),
    (merge.check_batch_job, merge.CHECK_BATCH_SQL),
], ids=["star", "marts", "check"])
def test_merged_warehouse_matches_duckdb(spark, folder_name, job, sql):
    folder = data_dir(folder_name)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_stopped_and_repeated_merges_count_every_sale_once(spark, sf0001, monkeypatch):
    root = merge.adopt_folder(spark, sf0001, with_marts=True)
    staging = read_table(spark, sf0001, "pet_sale_staging")
    first, second = staging.where("id % 2 = 0"), staging.where("id % 2 = 1 OR id IS NULL")
    before = versions.load(spark, root)

    def stop(*args):
        raise KeyboardInterrupt

    # The merge stops before, between and after its writes.
    for name in ("merged_dimension", "_mart_folders", "publish"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(merge, name, stop)
            merge.merge_batch(spark, root, first)
        assert versions.load(spark, root) == before
    merge.merge_batch(spark, root, first)
    merged = merge.merge_batch(spark, root, second)
    assert merge.merge_batch(spark, root, first.orderBy("sale_date")) == merged == versions.load(spark, root)
    assert merged.number == 3

    at_once = merge.merge_batch(spark, merge.adopt_folder(spark, sf0001), staging)
    sales = merge.read_version(spark, merged).fact
    assert sales.count() == merge.read_version(spark, at_once).fact.count()
    rebuilt = marts.build_marts(merge.read_version(spark, merged))
    for name in ("report_suppliers_sales", "report_customers_sales", "report_time_sales"):
        assert_same_rows(rows_of_spark(versions.read(spark, merged, name)), rows_of_spark(rebuilt[name]))
    assert len(versions.unused_folders(spark, root, keep=1)) > 0
    assert not set(versions.unused_folders(spark, root)) & {f for t in merged.tables.values() for f in t}


def test_known_stores_keep_their_ids_and_new_ones_follow(spark):
    old = spark.createDataFrame(
        [(7, "A", None, "old"), (3, "B", "X", "old")], "store_id bigint, store_name string, store_city string, store_email string")
    new = spark.createDataFrame(
        [(1, "A", None, "new"), (2, None, "X", "new"), (3, "C", "Y", "new")], old.schema)
    ids = merge._with_known_ids(old, new, ["store_name", "store_city"], "store_id")
    out = rows_of_spark(merge._replaced(old, ids, ["store_name", "store_city"]))
    assert sorted(out) == [(3, "B", "X", "old"), (7, "A", None, "new"), (8, None, "X", "new"), (9, "C", "Y", "new")]


def test_strict_merge_refuses_a_batch_that_breaks_rules(spark, sf0001):
    from pyspark.sql import functions as F

    root = merge.adopt_folder(spark, sf0001)
    # Quantities are taken out for the test.
    broken = read_table(spark, sf0001, "pet_sale_staging").withColumn("sale_quantity", F.lit(None).cast("int"))
    with pytest.raises(checks.IntegrityError, match="quantity"):
        merge.merge_batch(spark, root, broken, strict=True)
    assert versions.load(spark, root).number == 1


def test_a_version_is_published_once(spark, tmp_path):
    root = str(tmp_path)
    version = versions.publish(spark, root, versions.load(spark, root).following({"fact": ["x"]}, "b"))
    assert versions.load(spark, root) == version
    with pytest.raises(RuntimeError, match="another writer"):
        versions.publish(spark, root, version)
