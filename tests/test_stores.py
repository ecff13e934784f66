"""Stores that are written again and again: merged logs, key lists from workers, the sales graph."""

from __future__ import annotations

import os

import pytest
from warehouse_support import assert_same_rows, data_dir, duck_for, rows_of_spark

from tallyhouse import versions
from tallyhouse.plans import report_jobs, sales_graph
from tallyhouse.sinks import graph, key_value, published, run_log
from tallyhouse.sinks.target import Target
from tallyhouse.tables import read_star


def test_compacted_log_keeps_the_latest_rows(spark, tmp_path, monkeypatch):
    target = Target(str(tmp_path))
    path = f"{tmp_path}/L"

    def write(rows, run):
        graph.merge_nodes(spark.createDataFrame(rows, "k bigint, v string"), "L", ["k"], target, run)

    def nodes():
        return sorted((k, v) for _, k, v in rows_of_spark(graph.read_nodes(spark, target, "L", ["k"])))

    write([(1, "a"), (2, "b")], 1)
    write([(2, "B"), (3, "c")], 2)
    before = [(1, "a"), (2, "B"), (3, "c")]
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "publish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            graph.compact_nodes(spark, target, "L", ["k"])
    assert nodes() == before and not [f for f in run_log.unused_folders(spark, path) if "run=" in f]

    graph.compact_nodes(spark, target, "L", ["k"])
    assert nodes() == before
    unused = run_log.unused_folders(spark, path)
    assert {os.path.basename(f) for f in unused} == {"run=1", "run=2", "rows"}
    # Out of readers' sight, as if deleted.
    for folder in unused:
        os.rename(folder, f"{tmp_path}/{len(os.listdir(tmp_path))}-{os.path.basename(folder)}")
    assert nodes() == before

    write([(3, "C")], 3)
    graph.compact_nodes(spark, target, "L", ["k"])
    graph.compact_nodes(spark, target, "L", ["k"])
    assert nodes() == [(1, "a"), (2, "B"), (3, "C")]
    assert len(versions.versions(spark, f"{path}/_compacted")) == 2
    # An older run that arrives late doesn't replace later rows.
    write([(1, "late"), (3, "late"), (4, "d")], 2)
    assert nodes() == [(1, "late"), (2, "B"), (3, "C"), (4, "d")]


def test_a_run_that_has_not_completed_is_not_read(spark, tmp_path):
    target = Target(str(tmp_path))
    hashes = spark.createDataFrame([("r:1", {"a": "1"})], "hash_key string, fields map<string,string>")
    key_value.write_hashes(hashes, target, 1)
    key_value.write_hashes(hashes.selectExpr("hash_key", "map('a', '2') AS fields"), target, 2)
    os.rename(f"{tmp_path}/run=2/_SUCCESS", f"{tmp_path}/run=2/_PENDING")
    assert key_value.read_hashes(spark, target).first()["fields"] == {"a": "1"}
    key_value.compact_hashes(spark, target)
    os.rename(f"{tmp_path}/run=2/_PENDING", f"{tmp_path}/run=2/_SUCCESS")
    assert key_value.read_hashes(spark, target).first()["fields"] == {"a": "2"}


def test_key_lists_sent_by_workers_in_any_order(spark, tmp_path):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "tests_support_client.py"))
    from tests_support_client import SortedSetClient

    folder = str(tmp_path)
    index = spark.createDataFrame([("a", i, f"a:{i}") for i in range(40)] + [("b", 0, "b:7")],
                                  "list_key string, position bigint, hash_key string")
    old = SortedSetClient(folder)
    for name in ("a", "c"):
        old.pipeline().zadd(name, {"old": 0}, lt=True).execute()
    shuffled = index.orderBy("hash_key").repartition(5)
    # Some rows come twice, as from a task that ran again.
    key_value.write_index_with_client(shuffled.union(shuffled.where("position % 3 = 0")),
                                      lambda: SortedSetClient(folder), ["a", "b", "c"], batch_size=4)
    assert SortedSetClient(folder).lists() == {"a": [f"a:{i}" for i in range(40)], "b": ["b:7"]}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_sales_graph_equals_sql_and_is_merged(spark, tmp_path, size):
    folder = data_dir(size)
    star, target = read_star(spark, folder), Target(str(tmp_path))
    expected = duck_for(folder).sql(sales_graph.WAREHOUSE_TO_GRAPH_SQL).fetchall()
    written = sales_graph.write_sales_graph(star, target, 1)
    assert sales_graph.write_sales_graph(star, target, 2) == written
    assert_same_rows(rows_of_spark(sales_graph.read_sales_graph(spark, target)), expected)
    for label, key in sales_graph.NODE_KEYS.items():
        ids = duck_for(folder).sql(f"SELECT count(DISTINCT {key}) FROM star_{label.lower()}").fetchall()[0][0]
        assert graph.read_nodes(spark, target, label, [key]).count() == written[label] == ids


def test_tables_are_replaced_together_or_not_at_all(spark, tmp_path):
    root = str(tmp_path)
    names = ["report_products_sales", "report_product_quality"]

    def marts(value, fail=False):
        rows = spark.range(3).selectExpr("id AS product_id", f"'{value}' AS v")
        broken = rows.selectExpr("product_id", "raise_error('stopped') AS v")
        return dict(zip(names, [rows, broken if fail else rows]))

    def values():
        return [{r["v"] for r in published.read_published(spark, root, name).collect()} for name in names]

    write = report_jobs.write_columnar_reports
    assert published.replace_tables(spark, root, lambda t: write(marts("old"), t)) == dict.fromkeys(names, 3)
    reading = published.read_published(spark, root, names[0])
    with pytest.raises(Exception, match="stopped"):
        published.replace_tables(spark, root, lambda t: write(marts("new", fail=True), t))
    assert values() == [{"old"}, {"old"}]
    published.replace_tables(spark, root, lambda t: write(marts("new"), t))
    assert values() == [{"new"}, {"new"}]
    assert {r["v"] for r in reading.collect()} == {"old"}
