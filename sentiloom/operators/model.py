"""A three-class text classifier trained on the labelling service's clean labels.

Pipeline: NFC + lower-case (the same folding as the lexicon), Unicode word
tokens, hashed term counts and multinomial naive Bayes -- distributed Spark ML
stages; naive Bayes trains in a single aggregation pass over the examples.  A fixed 20% of the comments, chosen by a hash of the
text (independent of labels, the same on every run), is held out for testing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiloom.functions import text
from sentiloom.functions.parallel import spread

HELD_OUT_BUCKETS = 5  # one bucket of five: 20%


def held_out(col: str = "text") -> F.Column:
    """True for the fixed 20% test share, by a hash of the text."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(HELD_OUT_BUCKETS)) == 0


def _features(df: DataFrame, text_col: str) -> DataFrame:
    return spread(df).withColumn("_folded", text.folded(text_col))


def build_pipeline(num_features: int = 1 << 14, smoothing: float = 1.0) -> Pipeline:
    return Pipeline(stages=[
        # Only labels with examples get an index: naive Bayes numbers its classes without gaps.
        StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc", handleInvalid="keep"),
        RegexTokenizer(inputCol="_folded", outputCol="_words", pattern=text.TOKEN_PATTERN, gaps=False,
                       toLowercase=False),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features),
        NaiveBayes(featuresCol="_tf", labelCol="label_idx", modelType="multinomial", smoothing=smoothing),
    ])


def train(examples: DataFrame, text_col: str = "text") -> PipelineModel:
    """Fit on the non-held-out examples (text, label)."""
    return build_pipeline().fit(_features(examples.where(~held_out(text_col)), text_col))


def predict(model: PipelineModel, df: DataFrame, text_col: str = "reviewText", result_col: str = "result") -> DataFrame:
    """Add the predicted label of ``text_col``; equal texts always get equal labels."""
    scored = model.transform(_features(df, text_col))
    labels = F.array(*[F.lit(x) for x in model.stages[0].labels])
    return scored.withColumn(result_col, F.element_at(labels, F.col("prediction").cast("int") + 1)).select(
        *df.columns, result_col)


def evaluate(model: PipelineModel, examples: DataFrame, text_col: str = "text") -> DataFrame:
    """Held-out quality: (label, n_test, precision, recall) per label plus ``ALL`` (accuracy)."""
    test = examples.where(held_out(text_col))
    pred = predict(model, test.withColumnRenamed(text_col, "_t"), text_col="_t", result_col="predicted")
    confusion = pred.groupBy("label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    none, hits = F.lit(0).cast("long"), F.when(F.col("predicted") == F.col("label"), F.col("n")).otherwise(0)

    def share(label, n_test, tp, n_pred):
        return F.struct(label.alias("label"), n_test.alias("n_test"), tp.alias("tp"), n_pred.alias("n_pred"))

    n = F.col("n")
    shares = confusion.select(F.inline(F.array(
        share(F.col("label"), n, hits, none), share(F.col("predicted"), none, none, n), share(F.lit("ALL"), n, hits, n))))
    return shares.groupBy("label").agg(*[F.sum(c).alias(c) for c in ("n_test", "tp", "n_pred")]).where("n_test > 0").select(
        "label", "n_test", F.try_divide("tp", "n_pred").alias("precision"), F.try_divide("tp", "n_test").alias("recall"))
