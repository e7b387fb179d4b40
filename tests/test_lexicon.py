import unicodedata

from pyspark.sql import functions as F

from sentiloom.functions.text import words
from sentiloom.operators.lexicon import LexiconScorer, clean_lexicon

# Lexicon rows and review texts below are made up for the test.
LEX = [("Tốt", 1), (" đẹp ", 1), ("xấu", -1), ("hỏng", -1), ("lẫn", 1), ("lẫn", -1), (None, 1), ("  ", -1),
       ("thiếu", None), ("tốt", 1)]


def _lexicon(spark):
    return spark.createDataFrame(LEX, "term string, polarity int").withColumn("lang", F.lit("vi")).withColumn(
        "added_at", F.current_timestamp())


def test_clean_lexicon(spark):
    got = {r.term_key: (r.polarity, r.n_entries) for r in clean_lexicon(_lexicon(spark)).collect()}
    assert got == {"tốt": (1, 2), "đẹp": (1, 1), "xấu": (-1, 1), "hỏng": (-1, 1)}


TEXTS = [
    "TỐT lắm, đẹp!",                                   # +2
    unicodedata.normalize("NFD", "tốt nhưng xấu"),    # tie -> NOMAL
    "xấu xấu, hỏng; tốt",                              # -2
    "tot dep",                                         # unaccented words are different words
    "lẫn lộn",                                         # ambiguous term ignored
    "",                                                # empty scores 0
]


def test_scores_and_labels(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "reviewText string")
    for bound in (500_000, 0):  # broadcast lookup, then the explode/join path
        scorer = LexiconScorer(_lexicon(spark), max_broadcast_terms=bound)
        assert scorer.broadcastable == (bound > 0)
        got = {r.reviewText: (r.score, r.result) for r in scorer.classify(df, keep_score=True).collect()}
        assert got == {
            TEXTS[0]: (2, "GOOD"), TEXTS[1]: (0, "NOMAL"), TEXTS[2]: (-2, "BAD"),
            TEXTS[3]: (0, "NOMAL"), TEXTS[4]: (0, "NOMAL"), TEXTS[5]: (0, "NOMAL"),
        }


def test_words_are_nfc_lower_unicode_runs():
    assert words("Màu sắc:ĐẸP 10/10 😍 x_y") == ["màu", "sắc", "đẹp", "10", "10", "x", "y"]
    assert words(unicodedata.normalize("NFD", "Đẹp")) == ["đẹp"]
