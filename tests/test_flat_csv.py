"""Flat product files: exact names, exact text, and only the files with new rows replaced.  Made-up reviews."""

import os
from collections import Counter

import pytest

from sentiloom.plans.store_reports import run_write_flat_product_csv
from sentiloom.sources import tables
from sentiloom.sources.flat_csv import write_flat_product_csv
from sentiloom.sources.review_csv import scan_review_csv

SCHEMA = "shop_id string, item_id string, fetch_mode string, row_index long, reviewText string, rate string, orderId string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_reviews_come_back(spark, data_root, folder):
    got = Counter(map(tuple, run_write_flat_product_csv(spark, f"{data_root}/{folder}").collect()))
    want = Counter((f"{r.shop_id}_{r.item_id}{'_2' * (r.fetch_mode == 'single')}.csv", r.row_index, r.reviewText or None, r.rate or None, r.orderId or None)
                   for r in tables.product_reviews(spark, f"{data_root}/{folder}").collect())
    assert got == want


def test_only_files_with_rows_are_replaced(spark, tmp_dir):
    path = f"{tmp_dir}/flat"
    rows = [("1", "2", "paged", 1, 'say "hi",\r\n\\ now 😀 ', "5", None), ("1", "2", "paged", 0, None, None, "7"), ("1", "2", "single", 0, " a", "1", "8"), ("1", "3", "paged", 0, "b", "1", "9")]
    files = write_flat_product_csv(spark.createDataFrame(rows, SCHEMA), path)
    assert {tuple(r) for r in files.collect()} == {("1_2.csv", 2), ("1_2_2.csv", 1), ("1_3.csv", 1)}
    with open(f"{path}/1_2.csv", newline="", encoding="utf-8") as f:
        assert f.read() == ',reviewText,rate,orderId\n0,,,7\n1,"say ""hi"",\r\n\\ now 😀 ",5,\n'
    write_flat_product_csv(spark.createDataFrame([("1", "3", "paged", 0, "new", "2", "9")], SCHEMA), path)
    assert sorted(os.listdir(path)) == ["1_2.csv", "1_2_2.csv", "1_3.csv"]
    assert {(r.item_id, r.fetch_mode, r.reviewText) for r in scan_review_csv(spark, path, "flat").collect()} == {
        ("2", "paged", None), ("2", "paged", rows[0][4]), ("2", "single", " a"), ("3", "paged", "new")}


def test_failed_write_leaves_the_old_file(spark, tmp_dir):
    path = f"{tmp_dir}/flat"
    write_flat_product_csv(spark.createDataFrame([("1", "2", "paged", 0, "old", "1", "1")], SCHEMA), path)
    broken = spark.createDataFrame([("1", "2", "paged", n, "new", "1", "1") for n in range(3)], SCHEMA).selectExpr(
        "shop_id", "item_id", "fetch_mode", "row_index", "if(row_index = 2, raise_error('lost'), reviewText) as reviewText", "rate", "orderId")
    with pytest.raises(Exception, match="lost"):
        write_flat_product_csv(broken, path)
    assert os.listdir(path) == ["1_2.csv"] and "old" in open(f"{path}/1_2.csv").read()
