"""Fit the item-to-item recommender and serve recommendations for baskets."""

import weakref
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    assert_true,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_date,
    when,
)

from reviewloom.functions.payloads import request_basket
from reviewloom.operators.factors import RANK, factorize
from reviewloom.operators.neighbours import N_NEIGHBOURS, top_k_neighbours
from reviewloom.operators.ratings import (
    MIN_PRODUCT_REVIEWS,
    MIN_USER_REVIEWS,
    build_ratings_matrix,
)
from reviewloom.runtime.joins import skew_join
from reviewloom.runtime.session import materialize
from reviewloom.runtime.sizing import fits_broadcast, has_small_inputs

STATUSES = ("ok", "unknown", "empty", "invalid")


def fit_recommender(
    reviews: DataFrame,
    min_user: int = MIN_USER_REVIEWS,
    min_product: int = MIN_PRODUCT_REVIEWS,
    rank: int = RANK,
    k: int = N_NEIGHBOURS,
    recall: float = 1.0,
    hidden: DataFrame | None = None,
) -> DataFrame:
    """Return each product's top ``k`` neighbours by factor correlation as ``product_id, rank_no, other_id, similarity``.

    Reviews of the ``user_id, product_id`` pairs in ``hidden`` are excluded from training.
    """
    factorization = factorize(
        build_ratings_matrix(reviews, min_user, min_product, hidden), rank
    )
    return top_k_neighbours(factorization.factors, k, recall)


def build_recommendation_lists(neighbours: DataFrame) -> DataFrame:
    """Collect neighbours in rank order into the stored model format: ``product_id, recommendations, similarities``."""
    ranked = sort_array(collect_list(struct("rank_no", "other_id", "similarity")))
    return neighbours.groupBy("product_id").agg(
        ranked["other_id"].alias("recommendations"),
        ranked["similarity"].alias("similarities"),
    )


def list_entries(lists: DataFrame) -> DataFrame:
    """Explode the lists into ``product_id, rank_no, other_id`` rows, with ``similarity`` if available."""
    entries = lists.select("*", posexplode("recommendations").alias("i", "other_id"))
    similarity = (
        [col("similarities")[col("i")].alias("similarity")]
        if "similarities" in lists.columns
        else []
    )
    return entries.select(
        "product_id", (col("i") + 1).alias("rank_no"), "other_id", *similarity
    )


def first_item(basket: Column | str) -> Column:
    """Return the basket's first item, used as the recommendation lookup key, or null for a null or empty basket."""
    return get(basket, 0)


def recommend(
    baskets: DataFrame, lists: DataFrame, on_missing: Literal["null", "error"] = "null"
) -> DataFrame:
    """Replace ``basket`` with its first item, ``product_id``, and that product's ``recommendations``.

    An empty basket or an unknown product yields null, so that a single row cannot fail the job; pass
    ``on_missing="error"`` to fail instead. ``baskets`` may be a streaming DataFrame.
    """
    if on_missing not in ("null", "error"):
        raise ValueError(f"on_missing must be 'null' or 'error', not {on_missing!r}")
    requests = baskets.withColumn("product_id", first_item("basket")).drop("basket")
    responses = skew_join(
        requests, lists.select("product_id", "recommendations"), "product_id", "left"
    )
    if on_missing == "error":
        error_message = concat(
            lit("no recommendations for "),
            coalesce("product_id", lit("an empty basket")),
        )
        responses = responses.filter(
            assert_true(col("recommendations").isNotNull(), error_message).isNull()
        )
    return responses.select(*requests.columns, "recommendations")


def parse_basket_requests(requests: DataFrame) -> DataFrame:
    """Replace ``payload`` with ``product_id`` (the basket's first item) and ``n_items`` (null for an invalid payload)."""
    parsed = requests.withColumn("basket", request_basket("payload"))
    basket_cols = {"product_id": first_item("basket"), "n_items": array_size("basket")}
    return parsed.withColumns(basket_cols).drop("payload", "basket")


class RecommendationLookup:
    """Cache of one model version's lists, shared across micro-batches and unpersisted on garbage collection."""

    def __init__(self, lists: DataFrame):
        lists = lists.select("product_id", "recommendations")
        if not has_small_inputs(lists):
            lists = lists.repartition("product_id").sortWithinPartitions("product_id")
        self._lists = lists.persist().alias("lists")
        weakref.finalize(self, lists.unpersist).atexit = False

    def covering(self, requests: DataFrame) -> DataFrame:
        """Return all lists if they can be broadcast, else only the requested ones, to avoid shuffling the whole model."""
        if fits_broadcast(self._lists):
            return self._lists
        return materialize(
            self._lists.join(
                requests.select("product_id").distinct(), "product_id", "left_semi"
            )
        )


def answer_basket_requests(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Add ``status`` (one of ``STATUSES``) and, if ok, ``predictions`` to the output of :func:`parse_basket_requests`."""
    return _build_responses(requests, lists, ["product_id"], has_model=lit(True))


def replay_basket_requests(
    requests: DataFrame, versions: DataFrame, versioned_lists: DataFrame
) -> DataFrame:
    """Serve each parsed request from the latest of a single model's ``versions`` as of its ``received_at``.

    Requests that predate the first version get the status ``no_model``.
    """
    versioned_requests = _with_version_as_of(requests, versions)
    return _build_responses(
        versioned_requests,
        versioned_lists,
        ["version_id", "product_id"],
        has_model=col("version_id").isNotNull(),
    )


def _build_responses(
    requests: DataFrame, lists: DataFrame, join_keys: list[str], has_model: Column
) -> DataFrame:
    responses = skew_join(
        requests,
        lists.select(*join_keys, col("recommendations").alias("predictions")),
        join_keys,
        "left",
    )
    status = (
        when(col("n_items").isNull(), "invalid")
        .when(col("n_items") == 0, "empty")
        .when(~has_model, "no_model")
        .when(col("predictions").isNull(), "unknown")
        .otherwise("ok")
    )
    return responses.select(
        *requests.drop("n_items").columns, status.alias("status"), "predictions"
    )


def _with_version_as_of(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``version_id`` with an as-of join, run as an equi-join by exploding each validity interval into days."""
    version_window = Window.partitionBy("model_name").orderBy(
        "registered_at", "version_id"
    )
    intervals = versions.select(
        "version_id",
        col("registered_at").alias("since"),
        lead("registered_at").over(version_window).alias("until"),
    )
    version_days = intervals.withColumn(
        "day", explode(sequence(to_date("since"), to_date(coalesce("until", "since"))))
    )
    last_day = versions.select(to_date(F.max("registered_at"))).scalar()
    dated_requests = requests.withColumn(
        "request_day", least(to_date("received_at"), last_day)
    )
    received_at = col("received_at")
    in_interval = (col("since") <= received_at) & (
        col("until").isNull() | (received_at < col("until"))
    )
    joined = dated_requests.join(
        version_days, (col("request_day") == col("day")) & in_interval, "left"
    )
    return joined.select(*requests.columns, "version_id")
