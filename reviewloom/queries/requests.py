"""Queries that run the request logs through the streaming jobs using the latest stored models.

Pass the ``output`` path of a previous run to resume from where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.queries.inputs import (
    load_latest_recommendations,
    load_stored_classifier,
)
from reviewloom.runtime.session import new_work_folder
from reviewloom.sources.tables import stream_table
from reviewloom.streaming import scoring


def score_basket_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the status and predictions for each logged basket request."""
    output = output or new_work_folder(spark, "basket-answers")
    requests = stream_table(spark, data_dir, "basket_requests")
    scoring.score_basket_requests(
        requests, load_latest_recommendations(spark, data_dir), output
    ).awaitTermination()
    return (
        scoring.basket_answers(output)
        .read(spark)
        .select("request_id", "status", "predictions")
    )


def score_text_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a label for each text in the valid logged text requests."""
    output = output or new_work_folder(spark, "text-answers")
    requests = stream_table(spark, data_dir, "text_requests")
    scoring.score_text_requests(
        requests, load_stored_classifier(spark, data_dir), output
    ).awaitTermination()
    return scoring.text_answers(output).read(spark).drop("probability")


def answer_text_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the status and JSON response for each distinct text request, including empty and invalid requests."""
    output = output or new_work_folder(spark, "text-responses")
    requests = stream_table(spark, data_dir, "text_requests")
    model = load_stored_classifier(spark, data_dir)
    scoring.score_text_requests(
        requests, model, output, once_per_request=True
    ).awaitTermination()
    return scoring.get_text_responses_table(output).read(spark)


def stream_request_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct basket requests by hour and status."""
    output = output or new_work_folder(spark, "request-health")
    requests = stream_table(spark, data_dir, "basket_requests")
    scoring.track_request_health(
        requests, load_latest_recommendations(spark, data_dir), output
    ).awaitTermination()
    return scoring.get_hourly_health_table(output).read(spark)
