"""A text classifier for labelling news and filings without a remote model.

Naive Bayes over hashed unigrams and bigrams trains in one aggregation and has a fixed size regardless of vocabulary.
Bigrams let it distinguish "further losses", as in "no further losses", from "deep losses".
"""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglake.operators.rows import count_by

NUM_HASH_FEATURES = 2**17


@dataclass(frozen=True)
class TextClassifier:
    """A Naive Bayes model and its labels by class index. If ``model`` is None, the single label is always predicted."""

    model: NaiveBayesModel | None
    labels: list[str]

    @classmethod
    def train(cls, examples_df: DataFrame, default_label: str) -> "TextClassifier":
        """Train on the ``text`` column and a low-cardinality ``label`` column."""
        label_counts = count_by(examples_df, "label")
        labels = sorted(label_counts)
        if len(labels) < 2:
            return cls(None, labels or [default_label])
        terms_df = _with_features(examples_df).select(
            "label", F.explode(F.unwrap_udt("features")["indices"]).alias("term")
        )
        term_counts = terms_df.groupBy("label", "term").count().toArrow().to_pydict()
        # Fitting on each label's mean feature vector, weighted by its row count, equals fitting on all examples.
        means = {label: {} for label in labels}
        for label, term, count in zip(*term_counts.values()):
            means[label][term] = count / label_counts[label]
        vectors = {
            label: SparseVector(NUM_HASH_FEATURES, mean)
            for label, mean in means.items()
        }
        rows = [
            (float(i), float(label_counts[label]), vectors[label])
            for i, label in enumerate(labels)
        ]
        training_df = examples_df.sparkSession.createDataFrame(
            rows, ["label", "weight", "features"]
        ).coalesce(1)
        return cls(NaiveBayes(weightCol="weight").fit(training_df), labels)

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with the ``predicted`` label."""
        passthrough_cols = [name for name in df.columns if name != "text"]
        if self.model is None:
            return df.select(
                *passthrough_cols, F.lit(self.labels[0]).alias("predicted")
            )
        label = F.get(F.lit(self.labels), F.col("prediction").cast("int"))
        return self.model.transform(_with_features(df)).select(
            *passthrough_cols, label.alias("predicted")
        )


def _with_features(df: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram ``features``. Counts are binary so that a few very long texts cannot dominate."""
    words_df = df.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    terms_df = (
        NGram(n=2, inputCol="words", outputCol="pairs")
        .transform(words_df)
        .withColumn("terms", F.concat("words", "pairs"))
    )
    return HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    ).transform(terms_df)
