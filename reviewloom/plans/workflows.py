"""End-to-end model workflows: train, deploy the run, and score a request stream with the deployed model.

Every step is idempotent, so an interrupted workflow can be resumed by rerunning it.
"""

from collections.abc import Collection
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reviewloom.operators.classifier import Classifier
from reviewloom.plans.training import train_classifier, train_recommender
from reviewloom.plans.workspace import Workspace
from reviewloom.sources.model_store import CLASSIFIER, RECOMMENDER, Lineage, StoredModel
from reviewloom.sources.serving import ServingArea
from reviewloom.streaming.scoring import (
    basket_answers,
    score_basket_requests,
    score_text_requests,
    text_answers,
)


def serve(
    serving: ServingArea,
    model_name: str,
    requests: DataFrame,
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that scores each request once with the production model.

    A new deployment takes effect in the next micro-batch.
    """
    if serving.production(model_name) is None:
        raise LookupError(f"no {model_name} has been deployed to {serving.folder}")

    @lru_cache(maxsize=1)
    def load_model(deployed: StoredModel) -> Classifier | DataFrame:
        return (
            Classifier.from_tables(**deployed.tables)
            if model_name == CLASSIFIER
            else deployed.tables["lists"]
        )

    score_fn = (
        score_text_requests if model_name == CLASSIFIER else score_basket_requests
    )
    return score_fn(
        requests,
        lambda: load_model(serving.production(model_name)),
        output_folder,
        True,
        interval,
    )


def train_and_serve_classifier(
    workspace: Workspace,
    lineage: Lineage,
    stop_words: Collection[str],
    requests: DataFrame,
) -> DataFrame:
    """Train and deploy the classifier, score the available requests, and return all responses so far."""
    train_classifier(workspace, lineage, stop_words)
    return text_answers(
        _deploy_and_serve(workspace, CLASSIFIER, lineage, requests)
    ).read(workspace.spark)


def train_and_serve_recommender(
    workspace: Workspace, lineage: Lineage, requests: DataFrame
) -> DataFrame:
    """Train and deploy the recommender, score the available requests, and return all responses so far."""
    train_recommender(workspace, lineage)
    return basket_answers(
        _deploy_and_serve(workspace, RECOMMENDER, lineage, requests)
    ).read(workspace.spark)


def _deploy_and_serve(
    workspace: Workspace, model_name: str, lineage: Lineage, requests: DataFrame
) -> str:
    output_folder = workspace.answers_folder(model_name)
    workspace.serving.deploy(workspace.models, model_name, lineage.run_id)
    serve(workspace.serving, model_name, requests, output_folder).awaitTermination()
    return output_folder
