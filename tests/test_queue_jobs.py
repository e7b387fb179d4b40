from sentiloom.plans.queue_jobs import requeue_stale_products
from sentiloom.sources import tables
from sentiloom.sources.request_queue import read_queue


def test_requeued_messages_have_ids_of_their_own(spark, sf001, tmp_dir):
    stale = requeue_stale_products(tables.product_reviews(spark, sf001), f"{tmp_dir}/queue")
    ids = [r.message_id for r in read_queue(spark, f"{tmp_dir}/queue").collect()]
    assert None not in ids and len(set(ids)) == len(ids) == stale.count() > 1
