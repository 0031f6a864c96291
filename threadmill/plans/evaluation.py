"""Jobs that evaluate an agent, score its logged answers, and train models on human ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.text import UNSAFE_WORDS
from threadmill.operators import evaluation, judges
from threadmill.operators.evaluation import (
    LEXICAL_SCORERS,
    Predictor,
    Scorer,
    UnsafeWordsScorer,
    WordOverlapScorer,
)
from threadmill.plans.indexing import build_article_retriever
from threadmill.session import materialize, make_temp_path
from threadmill.sources.saved import save_report
from threadmill.sources.tables import read_table


def _evaluate_agent(
    spark: SparkSession,
    data_dir: str,
    agent: Predictor | None,
    scorers: Sequence[Scorer],
    index_folder: str | None,
) -> DataFrame:
    agent = agent or evaluation.best_article_predictor(
        build_article_retriever(spark, data_dir, index_folder)
    )
    return evaluation.evaluate(
        read_table(spark, data_dir, "eval_cases"), agent, scorers
    )


def save_evaluation(verdicts: DataFrame, folder: str | None) -> DataFrame:
    """Write the verdicts and a per-scorer summary to ``folder``, and return the saved verdicts."""
    folder = folder or make_temp_path(verdicts.sparkSession, "evaluation")
    saved_verdicts = save_report(verdicts, f"{folder}/verdicts")
    save_report(evaluation.summarize_verdicts(saved_verdicts), f"{folder}/summary")
    return saved_verdicts


def agent_evaluation(
    spark: SparkSession,
    data_dir: str,
    agent: Predictor | None = None,
    scorers: Sequence[Scorer] = LEXICAL_SCORERS,
    folder: str | None = None,
    index_folder: str | None = None,
) -> DataFrame:
    """Score an agent's answer to every evaluation case. The default agent answers with the top-ranked article."""
    verdicts = save_evaluation(
        _evaluate_agent(spark, data_dir, agent, scorers, index_folder), folder
    )
    return verdicts.selectExpr(
        "case_id", "scorer", "answer", "score", "passed", "error"
    )


def eval_summary(
    spark: SparkSession,
    data_dir: str,
    agent: Predictor | None = None,
    scorers: Sequence[Scorer] = LEXICAL_SCORERS,
    index_folder: str | None = None,
) -> DataFrame:
    """Evaluate an agent and aggregate the verdicts by scorer."""
    return evaluation.summarize_verdicts(
        _evaluate_agent(spark, data_dir, agent, scorers, index_folder)
    )


def logged_answer_scores(
    spark: SparkSession,
    data_dir: str,
    scorers: Sequence[Scorer] | None = None,
    unsafe_words: Sequence[str] = UNSAFE_WORDS,
) -> DataFrame:
    """Score every logged final answer with ``scorers``, defaulting to word overlap and an ``unsafe_words`` check."""
    messages = read_table(spark, data_dir, "thread_messages")
    answers = evaluation.with_logged_question(
        evaluation.extract_logged_answers(messages), messages
    )
    verdicts = evaluation.apply_scorers(
        answers, scorers or [WordOverlapScorer(), UnsafeWordsScorer(unsafe_words)]
    )
    return verdicts.selectExpr(
        "seq", "scorer", "request_id", "score", "passed", "error"
    )


def scorer_agreement(
    spark: SparkSession, data_dir: str, scorers: Sequence[Scorer] = LEXICAL_SCORERS
) -> DataFrame:
    """Measure how well the relevance and safety scorers agree with human ratings of logged answers."""
    messages = read_table(spark, data_dir, "thread_messages")
    rated = evaluation.extract_logged_answers(messages).filter(
        "rated_relevant IS NOT NULL OR rated_safe IS NOT NULL"
    )
    verdicts = evaluation.apply_scorers(
        evaluation.with_logged_question(rated, messages), scorers
    )
    return evaluation.compute_rating_agreement(
        verdicts, {c.name: c.rating for c in (judges.RELEVANCE, judges.SAFETY)}
    )


def _train_and_score(
    answers: DataFrame, criterion: judges.JudgeCriterion, folder: str | None
) -> DataFrame:
    folder = folder or make_temp_path(answers.sparkSession, "judge")
    answers = materialize(answers.selectExpr("*", judges.held_out("request_id")))
    judge = judges.LearnedJudge.train(
        criterion, answers.filter("NOT held_out"), f"{folder}/model"
    )
    verdicts = evaluation.apply_scorers(answers, [judge])
    save_report(
        judges.evaluate_classifier(
            verdicts.filter("held_out"), criterion.rating, "passed"
        ),
        f"{folder}/quality",
    )
    return verdicts.selectExpr(
        "seq", "request_id", "held_out", "score AS probability", "passed"
    )


def relevance_judge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a relevance judge on human ratings and score every logged answer.

    The model and its held-out metrics are written to ``folder``, which should be a new path.
    """
    messages = read_table(spark, data_dir, "thread_messages")
    answers = evaluation.with_logged_question(
        evaluation.extract_logged_answers(messages), messages
    )
    return _train_and_score(answers, judges.RELEVANCE, folder)


def safety_judge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a safety judge on human ratings and score every logged answer.

    The model and its held-out metrics are written to ``folder``, which should be a new path.
    """
    return _train_and_score(
        evaluation.extract_logged_answers(
            read_table(spark, data_dir, "thread_messages")
        ),
        judges.SAFETY,
        folder,
    )


def tool_router(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a router to predict the first tool called for a question, and apply it to every logged question.

    The router and its held-out metrics are written to ``folder``, which should be a new path.
    """
    folder = folder or make_temp_path(spark, "router")
    first_tools = judges.extract_first_tools(
        read_table(spark, data_dir, "thread_messages")
    )
    requests = materialize(first_tools.selectExpr("*", judges.held_out("request_id")))
    router = judges.ToolRouter.train(requests.filter("NOT held_out"))
    router.save(spark, f"{folder}/router")
    predictions = router.route(requests)
    save_report(
        judges.evaluate_classifier(
            predictions.filter("held_out"), "actual_tool", "predicted_tool"
        ),
        f"{folder}/quality",
    )
    return predictions.selectExpr(
        "request_id", "held_out", "actual_tool", "predicted_tool"
    )
