"""The comparison of labellers: hand labels kept, every labeller's label, and no text judged by what it taught."""

from sentiloom.operators.labellers import compare_labellers, labeller_agreement
from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.sources.tables import SERVICE_REPLIES

REPLY = "reply_id long, comment string, http_status int, body string, replied_at long"


def _scorer(spark):
    return LexiconScorer(spark.createDataFrame([("fine", 1), ("poor", -1)], "term string, polarity int"))


def test_labels_side_by_side(spark):
    # Texts made up for the test. The lexicon doesn't know "slow"; people call such texts BAD.
    settled = [(f"slow parcel {i}", "BAD") for i in range(60)] + [(f"fine cloth {i}", "GOOD") for i in range(60)]
    odd = [("fine and unsettled", None), ("", "GOOD"), (None, "BAD"), ("fine but unlike all others: zebra", "BAD")]
    replies = [(1, "slow parcel 0", 200, "GO\r\nOD", 1), (2, "slow parcel 0", 200, "BAD\n", 2), (3, "slow parcel 0", 500, "GOOD", 3),
               (4, "slow parcel 1", 200, "ERROR", 1), (5, "fine cloth 0", 404, "GOOD", 1), (6, None, 200, "GOOD", 1)]
    compared = compare_labellers(spark.createDataFrame(settled + odd, "comment string, label string"),
                                 spark.createDataFrame(replies, REPLY), _scorer(spark))
    got = {r.comment: tuple(r)[1:] for r in compared.collect()}
    assert set(got) == {c for c, _ in settled + odd[3:]}
    assert got["slow parcel 0"] == ("BAD", "NOMAL", "BAD", "BAD")
    assert got["slow parcel 1"] == ("BAD", "NOMAL", None, "BAD")
    assert got["fine cloth 0"] == ("GOOD", "GOOD", None, "GOOD")
    # Nothing but this text itself could teach that it is BAD.
    assert got["fine but unlike all others: zebra"] == ("BAD", "GOOD", None, "GOOD")
    report = {r.labeller: (r.n_labelled, r.n_agree) for r in labeller_agreement(compared).collect()}
    assert report == {"lexicon": (121, 60), "service": (1, 1), "model": (121, 120)}


def test_one_text_and_none(spark):
    replies = spark.createDataFrame([], SERVICE_REPLIES)
    one = spark.createDataFrame([("fine", "BAD"), ("", None)], "comment string, label string")
    assert [tuple(r) for r in compare_labellers(one, replies, _scorer(spark)).collect()] == [("fine", "BAD", "GOOD", None, "GOOD")]
    assert compare_labellers(one.limit(0), replies, _scorer(spark)).isEmpty()
