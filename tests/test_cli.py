import contextlib
import io

from sentiloom.__main__ import available_jobs, main


def test_cli_lists_jobs_and_writes_a_result(spark, sf0001, tmp_dir):
    jobs = available_jobs()
    assert {"sentiment_label_counts", "cap_pages", "label_reviews", "publish_requests"} <= set(jobs)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        main(["--list"])
    assert "product_sentiment_summary" in buf.getvalue().split()
    main(["sentiment_label_counts", sf0001, "--output", f"{tmp_dir}/counts", "--format", "parquet"])
    written = {r.result: r.n for r in spark.read.parquet(f"{tmp_dir}/counts").collect()}
    assert sum(written.values()) > 0 and set(written) <= {"GOOD", "NOMAL", "BAD"}
