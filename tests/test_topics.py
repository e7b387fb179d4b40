"""Complaint topics find themes planted in made-up texts."""

import random

from sentiloom.operators.lexicon import LexiconScorer
from sentiloom.operators.topics import assign_topics, complaint_topics
from sentiloom.sources import tables

THEMES = {"ship": ["giao", "chậm", "shipper", "đợi", "tuần"], "size": ["áo", "chật", "rộng", "mặc", "vừa"], "fake": ["hàng", "giả", "nhái", "tem", "mác"]}
FILLER = ["shop", "tôi", "mua", "này", "rất", "quá", "lần", "nữa"]


def planted(n=400):
    pick = random.Random(3)
    for i in range(n):
        theme = pick.choice(sorted(THEMES))
        yield i, theme, " ".join([*pick.sample(THEMES[theme], 3), *pick.sample(FILLER, 3), "tệ"])


def test_planted_themes_become_topics(spark):
    rows = list(planted())
    texts = spark.createDataFrame([(str(i), t.split(), theme) for i, theme, t in rows], "text_id string, words array<string>, theme string")
    runs = [{r.text_id: (r.topic, r.theme) for r in assign_topics(texts.orderBy("words" if k else "text_id"), 3).collect()} for k in range(2)]
    assert runs[0] == runs[1]
    assert len(set(runs[0].values())) == 3


def test_typical_words_and_counts(spark):
    reviews = spark.createDataFrame([(t,) for _, _, t in planted()] * 2 + [("tốt",), (None,)], "reviewText string")
    scorer = LexiconScorer(spark.createDataFrame([("tệ", -1), ("tốt", 1)], "term string, polarity int"))
    found = complaint_topics(reviews, scorer, 3).collect()
    assert {frozenset(r.words[:5]) for r in found} == {frozenset(w) for w in THEMES.values()}
    assert sum(r.n_reviews for r in found) == 800 and [r.topic_no for r in found] == [1, 2, 3]


def test_stored_reviews_and_none(spark, sf0001):
    scorer = LexiconScorer(tables.sentiment_lexicon(spark, sf0001))
    reviews = tables.product_reviews(spark, sf0001)
    assert complaint_topics(reviews, scorer).count() > 1
    assert complaint_topics(reviews.limit(0), scorer).collect() == []
