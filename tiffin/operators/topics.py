"""A learned topic and sentiment classifier for free-text feedback that the
phrase lexicon leaves unclassified.

Training texts come from human labels; a text labelled several times takes
its most frequent (category, sentiment) pair.  Texts become word unigram and
bigram counts hashed into a fixed-width vector and weighted by inverse
document frequency; one multinomial logistic regression predicts the topic
and another the sentiment.  Everything is Spark ML, so training and scoring
are distributed and scoring is a projection over the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.schema import UNCLASSIFIED
from tiffin.session import run_dir


def majority_labels(labels: DataFrame) -> DataFrame:
    """One (feedback, category, sentiment) per labelled text: the pair given
    most often, ties to the smaller pair in code-point order.  Rows without
    a category or sentiment are skipped."""
    votes = (
        labels.where(F.col("category").isNotNull() & F.col("sentiment").isNotNull())
        .groupBy("feedback", "category", "sentiment")
        .agg(F.count(F.lit(1)).alias("_votes"))
    )
    w = Window.partitionBy("feedback").orderBy(F.desc("_votes"), "category", "sentiment")
    return votes.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("feedback", "category", "sentiment")


def _features(num_features: int) -> list:
    return [
        RegexTokenizer(inputCol="feedback", outputCol="_words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=1),
    ]


def _head(label: str, reg: float) -> list:
    return [
        StringIndexer(inputCol=label, outputCol=f"_{label}_idx", stringOrderType="alphabetAsc"),
        LogisticRegression(
            featuresCol="_features",
            labelCol=f"_{label}_idx",
            predictionCol=f"_{label}_pred",
            probabilityCol=f"_{label}_prob",
            rawPredictionCol=f"_{label}_raw",
            family="multinomial",
            regParam=reg,
            elasticNetParam=0.0,
            maxIter=60,
        ),
    ]


def train(labels: DataFrame, num_features: int = 1 << 16, reg: float = 0.001) -> PipelineModel:
    """Fits the feature pipeline and both classifiers on majority labels.

    The fitted model is written to a new folder under the shared checkpoint
    folder and read back: the stored copy survives executor loss, and a
    loaded model carries no training summary, whose reference to the
    session cannot be shipped with scoring tasks.
    """
    data = majority_labels(labels)
    fitted = Pipeline(stages=_features(num_features) + _head("category", reg) + _head("sentiment", reg)).fit(data)
    path = run_dir(labels.sparkSession, "topic_model")
    fitted.write().save(path)
    return PipelineModel.load(path)


def predict(model: PipelineModel, texts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """feedback, category, feedback_sentiment and confidence (the product
    of the two predicted classes' probabilities) for each text, after the
    columns to keep."""
    cat_idx, sent_idx = model.stages[5], model.stages[7]
    decode = [
        IndexToString(inputCol="_category_pred", outputCol="category", labels=cat_idx.labels),
        IndexToString(inputCol="_sentiment_pred", outputCol="feedback_sentiment", labels=sent_idx.labels),
    ]
    scored = PipelineModel(stages=model.stages[:5] + [model.stages[6], model.stages[8]] + decode).transform(texts)
    conf = F.array_max(vector_to_array("_category_prob")) * F.array_max(vector_to_array("_sentiment_prob"))
    return scored.select(*keep, "feedback", "category", "feedback_sentiment", conf.alias("confidence"))


def unclassified_texts(classified: DataFrame) -> DataFrame:
    """Distinct non-empty feedback texts the lexicon leaves Unclassified."""
    return classified.where((F.col("category") == UNCLASSIFIED) & (F.col("feedback") != "")).select("feedback").distinct()


def feedback_topic_classifier(classified: DataFrame, labels: DataFrame) -> DataFrame:
    """Topic, sentiment and confidence for every unclassified feedback text."""
    return predict(train(labels), unclassified_texts(classified))
