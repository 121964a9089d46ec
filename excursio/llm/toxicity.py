"""Toxicity scores from a chain of linear models, each of which also sees the earlier ones' scores.

The models after the first are trained on out-of-fold scores: what an earlier model says of documents
it has not seen, as it will when new documents are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored

# Labelled documents that a model is trained on at most; which ones depends on their ids alone.
TRAINING_ROWS = 12_000
# Words that the models weigh: the most frequent ones of the training rows.
VOCABULARY = 20_000
FOLDS = 3
# Every step of the optimiser visits all tasks that hold training rows; there are few rows, so few tasks.
TRAINING_TASKS = 2


def _words(text: str) -> Column:
    """Lower-case words without the punctuation around them."""
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")


def _inputs(categories: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=["_counts", *[f"_p_{c}" for c in categories]], outputCol="_features")


def _score(model: LogisticRegressionModel, rows: DataFrame, category: str, before: list[str]) -> DataFrame:
    """Add ``_p_<category>``, the model's probability, given those of the categories ``before``."""
    scored = model.transform(_inputs(before).transform(rows))
    return (scored.withColumn(f"_p_{category}", vector_to_array("probability")[1])
            .drop("_features", "rawPrediction", "probability", "prediction"))


@dataclass
class Chain:
    """Fitted models by category, in the order in which they score; there are none without training rows."""

    vocabulary: CountVectorizerModel | None
    models: dict[str, LogisticRegressionModel | None]

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add a probability column ``p_<category>`` for each category, in place of one of that name.

        Null and empty texts are scored as texts without known words.  A chain that had nothing to be
        trained on gives null.
        """
        names = {f"_p_{c}": f"p_{c}" for c in self.models}
        row = F.struct(*[F.col(f"`{c}`") for c in documents.columns if c not in names.values()]).alias("_row")
        if self.vocabulary is None:
            return documents.select(row).select("_row.*", *[F.lit(None).cast("double").alias(name) for name in names.values()])
        rows = self.vocabulary.transform(documents.select(row, _words(text).alias("_words"))).drop("_words")
        before: list[str] = []
        for category, model in self.models.items():
            rows = _score(model, rows, category, before)
            before.append(category)
        return rows.select("_row.*", *[F.col(old).alias(new) for old, new in names.items()])


def fit_chain(labelled: DataFrame, categories: list[str], text: str = "text", key: str = "doc_id") -> Chain:
    """Train one model per category of ``labelled``, whose category columns hold 0 or 1.

    Rows with a null label are left out.  The fold of a row follows from its key.  The ``VOCABULARY``
    most frequent words that at least three rows hold are weighed; where there are none, nothing is trained.
    """
    rows = labelled.dropna(subset=categories).select(key, *[F.col(c).cast("double").alias(c) for c in categories], _words(text).alias("_words"))
    rows = stored(rows, "labelled")
    known = rows.select(F.explode(F.array_distinct("_words")).alias("word")).groupBy("word").count().filter("count >= 3")
    if known.isEmpty():
        return Chain(None, dict.fromkeys(categories))
    vocabulary = CountVectorizer(inputCol="_words", outputCol="_counts", binary=True, vocabSize=VOCABULARY, minDF=3).fit(rows)
    rows = stored(vocabulary.transform(rows).drop("_words").withColumn("_fold", F.pmod(F.xxhash64(key), F.lit(FOLDS))), "training").coalesce(TRAINING_TASKS).cache()
    models: dict[str, LogisticRegressionModel] = {}
    for i, category in enumerate(categories):
        before = categories[:i]
        learner = LogisticRegression(featuresCol="_features", labelCol=category, elasticNetParam=1.0, regParam=0.002, maxIter=40)
        models[category] = learner.fit(_inputs(before).transform(rows))
        if i + 1 < len(categories):
            unseen = [_score(learner.fit(_inputs(before).transform(rows.filter(F.col("_fold") != fold))),
                             rows.filter(F.col("_fold") == fold), category, before) for fold in range(FOLDS)]
            joined = unseen[0]
            for more in unseen[1:]:
                joined = joined.unionByName(more)
            rows.unpersist()
            rows = stored(joined, "training").coalesce(TRAINING_TASKS).cache()
    rows.unpersist()
    return Chain(vocabulary, models)


def training_rows(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """At most ``most`` labelled documents, chosen by a hash of their ids; ``flawed`` is 1 - ``quality``."""
    chosen = labels.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .withColumn("flawed", 1 - F.col("quality")).select("doc_id", "text", "flawed", "toxic"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a chain trained on the labelled ones; ``toxic`` from one half up."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    chain = fit_chain(training_rows(documents, spark.read.parquet(f"{root}/labels.parquet")), ["flawed", "toxic"])
    return chain.score(documents).select("doc_id", "p_flawed", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))
