"""Published tables switch versions whole; a failed star check keeps the previous star."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from tillroll.sources.sinks import Warehouse


def test_publish_replaces_whole_versions(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    assert not wh.exists("t")
    wh.publish("t", spark.range(3))
    staged = wh.stage("t", spark.range(10))
    # a staged, uncommitted version is invisible to readers
    assert wh.read("t").count() == 3
    wh.commit(staged)
    assert wh.read("t").count() == 10
    assert wh.row_count("t") == 10


def test_jobs_read_catalog_tables(spark, data_dir):
    from tillroll.plans import customers

    folder = f"{data_dir}/sf0.001"
    for name in ("star_fact_sales", "star_dim_customer", "star_dim_product"):
        spark.read.parquet(f"{folder}/{name}.parquet").createOrReplaceTempView(name)
    from_catalog = sorted(customers.rfm_scores(spark, "catalog:").collect())
    from_files = sorted(customers.rfm_scores(spark, folder).collect())
    assert from_catalog == from_files and from_files


def test_publications_at_the_same_time_keep_each_other(spark, warehouse_root):
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda n: Warehouse(spark, warehouse_root).publish(f"table{n}", spark.range(n + 1)), range(24)))
    assert [Warehouse(spark, warehouse_root).read(f"table{n}").count() for n in range(24)] == list(range(1, 25))


def test_further_rows_and_dropped_ones(spark, warehouse_root):
    wh = Warehouse(spark, warehouse_root)
    wh.publish("t", spark.range(10))
    wh.commit(wh.stage_more("t", spark.range(10, 13), "id BETWEEN 2 AND 4", 3))
    wh.commit(wh.stage_more("t", spark.range(20, 21), "id = 11", 1))
    again = Warehouse(spark, warehouse_root)
    assert sorted(r.id for r in again.read("t").collect()) == [0, 1, 5, 6, 7, 8, 9, 10, 12, 20]
    assert again.row_count("t") == 10
    wh.publish("t", spark.range(2))
    assert Warehouse(spark, warehouse_root).read("t").count() == 2
