from collections import Counter, defaultdict

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sentiloom.operators import model
from sentiloom.operators.lexicon import clean_lexicon
from sentiloom.operators.lexicon_expansion import expand_lexicon
from sentiloom.operators.reviews import labelled_rows
from sentiloom.operators.service_labels import KNOWN_LABELS, normalize_service_labels, service_label_examples
from sentiloom.plans import model_jobs
from sentiloom.sources import tables


def test_held_out_split_is_fixed_and_label_blind(spark, data_root):
    ex = service_label_examples(tables.service_replies(spark, f"{data_root}/sf0.1"))
    first = {r.text for r in ex.where(model.held_out("text")).collect()}
    second = {r.text for r in ex.where(model.held_out("text")).collect()}
    total = ex.count()
    assert first == second and 0.17 < len(first) / total < 0.23


def test_classifier_beats_majority_and_predicts_consistently(spark, data_root, tmp_dir):
    d = f"{data_root}/sf0.1"
    fitted, examples = model_jobs.train_and_save(spark, d, f"{tmp_dir}/model")
    quality = {r.label: r for r in model.evaluate(fitted, examples).collect()}
    test_labels = Counter(r.label for r in examples.where(model.held_out("text")).collect())
    majority = max(test_labels.values()) / sum(test_labels.values())
    assert quality["ALL"].precision > majority
    assert quality["ALL"].n_test == sum(test_labels.values())

    loaded = PipelineModel.load(f"{tmp_dir}/model")
    rows = labelled_rows(tables.product_reviews(spark, d)).select("shop_id", "item_id", "reviewText")
    pred = model.predict(loaded, rows).collect()
    by_text = defaultdict(set)
    for r in pred:
        by_text[r.reviewText].add(r.result)
    assert all(len(v) == 1 for v in by_text.values())
    assert {r.result for r in pred} <= set(KNOWN_LABELS)
    service = {r.text: r.label for r in examples.collect()}
    checked = [(r.result, service[r.reviewText]) for r in pred if r.reviewText in service]
    share = Counter(s for _, s in checked).most_common(1)[0][1] / len(checked)
    assert sum(p == s for p, s in checked) / len(checked) > share


def test_a_label_without_examples_is_never_given(spark):
    rows = [(f"slow parcel {i}", "BAD") for i in range(40)] + [(f"fine cloth {i}", "NOMAL") for i in range(40)]
    examples = spark.createDataFrame(rows, "text string, label string")
    predicted = model.predict(model.train(examples), examples.select("text"), text_col="text").collect()
    assert {r.text: r.result for r in predicted} == dict(rows)


def test_lexicon_expansion_keeps_seeds_and_converges(spark, data_root):
    d = f"{data_root}/sf0.01"
    seeds = {r.term_key: r.polarity for r in clean_lexicon(tables.sentiment_lexicon(spark, d)).collect()}
    grown = expand_lexicon(tables.product_reviews(spark, d), tables.sentiment_lexicon(spark, d))
    rows = grown.collect()
    keys = Counter(r.term_key for r in rows)
    assert max(keys.values()) == 1
    assert {r.term_key: r.polarity for r in rows if r.round_added == 0} == seeds
    added = [r for r in rows if r.round_added > 0]
    assert all(r.polarity in (1, -1) and r.support >= 20 and r.purity >= 0.9 for r in added)
    last = max(r.round_added for r in rows)
    more = expand_lexicon(tables.product_reviews(spark, d), tables.sentiment_lexicon(spark, d), max_rounds=last + 1)
    assert more.count() == len(rows)  # one more round adds nothing


def test_weekly_agreement_judges_later_weeks_by_earlier_ones(spark, data_root):
    replies = tables.service_replies(spark, f"{data_root}/sf0.01")
    chosen = normalize_service_labels(replies).where(F.col("known") & (F.length("comment") > 0)).select(
        F.col("comment").alias("text"), "label", F.date_trunc("week", "replied_at").alias("week")).collect()
    weekly = {r.week_start: r for r in model_jobs.model_service_agreement_by_week(replies).collect()}
    earlier = [r for r in chosen if r.week < min(weekly)]
    later = [r for r in chosen if r.week >= min(weekly)]
    assert len(earlier) >= len(chosen) / 2 and later
    assert {w: r.n_texts for w, r in weekly.items()} == Counter(r.week for r in later)
    fitted = model.train(spark.createDataFrame([(r.text, r.label) for r in earlier], "text string, label string"))
    predicted = model.predict(fitted, spark.createDataFrame(later), text_col="text", result_col="p").collect()
    agree = Counter(r.week for r in predicted if r.p == r.label)
    assert all(r.n_agree == agree[w] and r.agreement == r.n_agree / r.n_texts for w, r in weekly.items())
