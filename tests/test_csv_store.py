import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sentiloom.sources.review_csv import (
    read_results_csv, scan_review_csv, staged_write_results_csv, write_product_csv, write_results_csv,
)

# Review texts made up for the test: characters that break naive CSV or line-based handling.
ODD_TEXTS = [
    "Màu sắc:đẹp\nsturdy, \"as shown\"", "crlf\r\nline", "cr\ronly", "\n\nblank lines\n\n", " padded ",
    "trailing backslash\\", "\\", '"', '""', "emoji 😍👍", "a,b,,c", "x\\\"y", "\t tab", "NFD ệ",
]


def _reviews(spark, shop, item, mode, texts):
    rows = [(shop, item, mode, i, t, str(1 + i % 5), str(100000000000000 + i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "shop_id string, item_id string, fetch_mode string, row_index long, reviewText string, rate string, "
              "orderId string")


def test_product_store_round_trip_and_dynamic_replace(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    a = _reviews(spark, "7", "20000000042", "paged", ODD_TEXTS + ["", None])
    b = _reviews(spark, "0123", "1", "single", ["first", "second"])
    write_product_csv(a.unionByName(b), store)
    back = scan_review_csv(spark, store)
    want = Counter(tuple(r) for r in a.unionByName(b).withColumn("reviewText", F.nullif("reviewText", F.lit("")))
                   .collect())
    assert Counter(tuple(r) for r in back.select(*a.columns).collect()) == want
    assert back.where("shop_id = '0123'").count() == 2  # a leading zero stays text

    write_product_csv(_reviews(spark, "0123", "1", "single", ["replaced"]), store)
    back = scan_review_csv(spark, store)
    assert [r.reviewText for r in back.where("shop_id = '0123'").collect()] == ["replaced"]
    assert back.where("shop_id = '7'").count() == len(ODD_TEXTS) + 2


def test_tasks_write_whole_product_files(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    odd = _reviews(spark, "a/b=1", "50% ^", "paged", ["x"]).unionByName(_reviews(spark, "1", "2", "paged", ["y", None, ""]).withColumn("rate", F.lit("")))
    write_product_csv(odd, store)
    files = {os.path.relpath(os.path.join(at, f), store) for at, _, found in os.walk(store) for f in found}
    assert files == {"fetch_mode=paged/shop_id=a%2Fb%3D1/item_id=50%25 %5E/reviews.csv", "fetch_mode=paged/shop_id=1/item_id=2/reviews.csv"}
    assert {(r.shop_id, r.item_id, r.reviewText, r.rate) for r in scan_review_csv(spark, store).collect()} == {
        ("a/b=1", "50% ^", "x", "1"), ("1", "2", "y", ""), ("1", "2", None, "")}
    open(f"{store}/fetch_mode=paged/shop_id=1/item_id=2/part-0.csv", "w").close()
    with pytest.raises(Exception, match="another writer"):
        write_product_csv(odd, store)


def test_tasks_list_many_folders_of_a_store(spark, tmp_dir):
    most, setting = 4 * spark.sparkContext.defaultParallelism, "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    shops = most + 40
    for shop in range(shops):
        folder = f"{tmp_dir}/store/fetch_mode=paged/shop_id={shop}/item_id=1"
        os.makedirs(folder)
        with open(f"{folder}/reviews.csv", "w") as f:
            f.write("row_index,reviewText,rate,orderId\n0,fine,5,1\n")
    before, sc = spark.conf.get(setting), spark.sparkContext
    sc.setJobGroup("listing", "list the store")
    rows = scan_review_csv(spark, f"{tmp_dir}/store")
    jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup("listing")]
    sc.setJobGroup("rows", "read the store")
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
    assert tasks and max(tasks) <= most
    assert spark.conf.get(setting) == before and rows.count() == shops


def test_results_round_trip_and_failed_labelling_keeps_output(spark, tmp_dir):
    out = f"{tmp_dir}/results"
    rows = spark.createDataFrame([(t, "GOOD") for t in ODD_TEXTS], "reviewText string, result string")
    back = staged_write_results_csv(rows, out)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in rows.collect())
    first = Counter(tuple(r) for r in read_results_csv(spark, out).collect())

    def boom(t):
        raise RuntimeError("labelling failed")

    failing = rows.withColumn("result", F.udf(boom, "string")("reviewText"))
    try:
        write_results_csv(failing, out, stage_dir=f"{tmp_dir}/stage")
    except Exception:
        pass
    else:
        raise AssertionError("the failing job should fail")
    assert Counter(tuple(r) for r in read_results_csv(spark, out).collect()) == first


def test_flat_files_are_keyed_by_name(spark, tmp_dir):
    folder = f"{tmp_dir}/flat"
    import os
    os.makedirs(folder)
    with open(f"{folder}/7_20000000042_2.csv", "w", encoding="utf-8", newline="") as f:
        f.write(',reviewText,rate,orderId\n0,"Màu sắc:đẹp\nsturdy, ""as shown""",1,100000000000001\n1,,1,100000000000002\n')
    with open(f"{folder}/7_20000000043.csv", "w", encoding="utf-8") as f:
        f.write('""\n')  # a file with no data rows
    rows = scan_review_csv(spark, folder, layout="flat").collect()
    assert [(r.shop_id, r.item_id, r.fetch_mode, r.row_index, r.reviewText, r.orderId) for r in rows] == [
        ("7", "20000000042", "single", 0, 'Màu sắc:đẹp\nsturdy, "as shown"', "100000000000001"),
        ("7", "20000000042", "single", 1, None, "100000000000002"),
    ]
