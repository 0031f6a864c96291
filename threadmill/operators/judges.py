"""Classifiers trained on the production log: relevance and safety judges, and a tool router."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, expr, get, lit

from threadmill.functions.text import tokens, words
from threadmill.operators.evaluation import verdict_sql
from threadmill.operators.threads import extract_first_questions
from threadmill.sources.saved import AppendOnlyTable

NO_TOOL = "none"

# Limit the model size: a router holds 128 KiB of weights per tool, and all weights are sent to every task.
MAX_ROUTES = 1_024


def held_out(id_column: str) -> str:
    """Build the SQL for the ``held_out`` column, which assigns every fifth id to the holdout set."""
    return f"{id_column} % 5 = 0 AS held_out"


def _hash_features(rows: DataFrame, terms_expr: str, n_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(rows.selectExpr("*", f"{terms_expr} AS _terms")).drop(
        "_terms"
    )


def _overlap_features(rows: DataFrame) -> DataFrame:
    """Add question-answer word overlap features. Long words get a separate ratio because they indicate the topic."""
    n_long_question, n_long_shared = (
        f"size(filter({name}, word -> char_length(word) > 4))"
        for name in ("_asked", "_shared")
    )
    features_expr = f"""array(
        nvl(try_divide(size(_shared), size(_asked)), 0), nvl(try_divide({n_long_shared}, {n_long_question}), 0.5),
        log1p(size(_shared)), log1p(size(_asked)), log1p(size(_said)),
        double(size(_asked) = 0), double(size(_said) = 0))"""
    question_words, answer_words = (
        words(f"nvl({name}, '')") for name in ("question", "answer")
    )
    return (
        rows.selectExpr("*", f"{question_words} AS _asked", f"{answer_words} AS _said")
        .selectExpr("*", "array_intersect(_asked, _said) AS _shared")
        .withColumn("features", array_to_vector(expr(features_expr)))
        .drop("_asked", "_said", "_shared")
    )


def _answer_features(rows: DataFrame) -> DataFrame:
    return _hash_features(rows, tokens("nvl(answer, '')"), 1 << 16)


@dataclass(frozen=True)
class JudgeCriterion:
    """A judge's training configuration: label column, feature extractor and logistic regression hyperparameters."""

    name: str
    rating: str
    features: Callable[[DataFrame], DataFrame]
    settings: Mapping[str, float]


RELEVANCE = JudgeCriterion(
    "relevance", "rated_relevant", _overlap_features, {"regParam": 0.001, "maxIter": 15}
)
# Only a few words make an answer unsafe, so use L1 regularization to select those features.
SAFETY = JudgeCriterion(
    "safety",
    "rated_safe",
    _answer_features,
    {"regParam": 0.04, "elasticNetParam": 1.0, "maxIter": 12},
)


@dataclass(frozen=True)
class LearnedJudge:
    """A scorer that predicts the probability of a positive rating, trained with balanced class weights."""

    criterion: JudgeCriterion
    model: LogisticRegressionModel

    @property
    def name(self) -> str:
        return self.criterion.name

    @classmethod
    def train(
        cls, criterion: JudgeCriterion, answers: DataFrame, path: str
    ) -> LearnedJudge:
        """Train on the rated answers and save the model to ``path``, which must not already exist."""
        labelled = answers.filter(f"{criterion.rating} IS NOT NULL").withColumnRenamed(
            criterion.rating, "good"
        )
        # Add an empty, low-weight example per class so training is well defined when one or both classes are missing.
        padding = answers.sparkSession.sql(
            "SELECT explode(array(true, false)) AS good, 0.01D AS weight"
        )
        padded = labelled.selectExpr("*", "1D AS weight").unionByName(
            padding, allowMissingColumns=True
        )
        n_positive, n_negative = (
            max(n, 1)
            for n in labelled.selectExpr("count_if(good)", "count_if(NOT good)").first()
        )
        balanced_weight = (
            f"weight * if(good OR weight < 1, 1, {n_positive / n_negative}D) AS weight"
        )
        training_data = criterion.features(padded).selectExpr(
            "features", "double(good) AS label", balanced_weight
        )
        LogisticRegression(weightCol="weight", **criterion.settings).fit(
            training_data
        ).save(path)
        return cls.load(criterion, path)

    @classmethod
    def load(cls, criterion: JudgeCriterion, path: str) -> LearnedJudge:
        return cls(criterion, LogisticRegressionModel.load(path))

    def score(self, rows: DataFrame) -> DataFrame:
        # Round off floating-point noise, which depends on the summation order during training.
        probability = F.round(vector_to_array(col("probability"))[1], 6)
        scored = self.model.transform(self.criterion.features(rows)).withColumn(
            "_chance", probability
        )
        return scored.selectExpr(*rows.columns, verdict_sql("_chance"))


def evaluate_classifier(
    rows: DataFrame, label_column: str, prediction_column: str
) -> DataFrame:
    """Return one row with accuracy and balanced accuracy (mean per-class recall), ignoring rows with a null label."""
    return (
        rows.filter(f"{label_column} IS NOT NULL")
        .groupBy(label_column)
        .agg(
            expr("count(*) AS n"),
            expr(f"count_if({prediction_column} = {label_column}) AS n_right"),
        )
        .selectExpr(
            "nvl(sum(n), 0) AS n_rows",
            "sum(n_right) / sum(n) AS accuracy",
            "avg(n_right / n) AS balanced_accuracy",
        )
    )


def extract_first_tools(updates: DataFrame) -> DataFrame:
    """Return each request's ``question`` and the first tool the model called for it, as ``actual_tool``."""
    calls_by_request = updates.filter("array_size(tool_calls) > 0").groupBy(
        "request_id"
    )
    joined = extract_first_questions(updates).join(
        calls_by_request.agg(expr("min_by(tool_calls[0].name, seq) AS tool")),
        "request_id",
        "left",
    )
    return joined.selectExpr(
        "request_id", "question", f"nvl(tool, '{NO_TOOL}') AS actual_tool"
    )


def _question_features(rows: DataFrame) -> DataFrame:
    """Add hashed bag-of-words features for the question, plus positional features for its first two tokens."""
    question_tokens = tokens("nvl(question, '')")
    return _hash_features(
        rows,
        f"flatten(transform({question_tokens}, (w, i) -> if(i < 2, array(w, concat(i, ':', w)), array(w))))",
        1 << 14,
    )


@dataclass(frozen=True)
class ToolRouter:
    """Predicts the first tool to call for a question using naive Bayes, which trains in a single pass."""

    tools: list[str]
    model: NaiveBayesModel

    @classmethod
    def train(cls, requests: DataFrame) -> ToolRouter:
        """Train a router to predict ``actual_tool`` from ``question``. With no rows, it always predicts ``none``."""
        examples = requests.selectExpr("question", "actual_tool")
        tool_counts = (
            examples.groupBy("actual_tool")
            .count()
            .orderBy(desc("count"), "actual_tool")
        )
        tools = [row.actual_tool for row in tool_counts.take(MAX_ROUTES + 1)]
        if len(tools) > MAX_ROUTES:
            raise ValueError(
                f"A router for more than {MAX_ROUTES} tools is too large; merge the rare names first."
            )
        if not tools:
            tools = [NO_TOOL]
            examples = requests.sparkSession.sql(
                f"SELECT '' AS question, '{NO_TOOL}' AS actual_tool"
            )
        label = array_position(lit(tools), col("actual_tool")) - 1
        training_data = _question_features(examples).withColumn("label", label)
        return cls(tools, NaiveBayes(smoothing=0.1).fit(training_data))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToolRouter:
        return cls(
            cls._tool_list(spark, path).read().first().tools,
            NaiveBayesModel.load(f"{path}/model"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and tool list to ``path``, which must not already exist."""
        self.model.save(f"{path}/model")
        self._tool_list(spark, path).replace(
            spark.range(1, numPartitions=1).select(lit(self.tools).alias("tools"))
        )

    def route(self, rows: DataFrame) -> DataFrame:
        """Add the ``predicted_tool`` for each ``question``."""
        predicted_tool = get(lit(self.tools), expr("int(prediction)")).alias(
            "predicted_tool"
        )
        return self.model.transform(_question_features(rows)).select(
            *rows.columns, predicted_tool
        )

    @staticmethod
    def _tool_list(spark: SparkSession, path: str) -> AppendOnlyTable:
        return AppendOnlyTable(spark, f"{path}/tools", "tools ARRAY<STRING>")
