"""Score streams of JSON requests (``request_id, received_at, payload``) with the recommender and classifier.

No watermark is set, so late requests are always scored. With ``once_per_request``, the stream is deduplicated by
request ID, so a request that is logged again is not scored twice.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from reviewloom.functions.payloads import response_body
from reviewloom.operators.classifier import (
    Classifier,
    answer_text_requests,
    parse_text_requests,
    text_responses,
)
from reviewloom.operators.recommender import (
    STATUSES,
    RecommendationLookup,
    answer_basket_requests,
    parse_basket_requests,
)
from reviewloom.sources.tables import REQUEST_SCHEMA
from reviewloom.streaming.copies import deduplicate_stream
from reviewloom.streaming.sinks import AppendTable, UpsertTable, start_foreach_batch

SECONDS_PER_HOUR = 3600

# A fixed model, or a callable invoked before each micro-batch to get the current model.
type Current[Model] = Model | Callable[[], Model]


def _resolve_model[Model](model: Current[Model]) -> Model:
    return model() if callable(model) else model


def basket_answers(folder: str) -> AppendTable:
    """Return the output table of :func:`score_basket_requests`; ``body`` is the JSON response."""
    schema = "request_id bigint, status string, product_id string, predictions array<string>, body string"
    return AppendTable(f"{folder}/answers", schema)


def score_basket_requests(
    requests: DataFrame,
    lists: Current[DataFrame],
    folder: str,
    once_per_request: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that scores basket requests. Invalid requests get an error status and never fail the stream."""
    get_lookup = lru_cache(maxsize=1)(RecommendationLookup)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = answer_basket_requests(
            batch_df, get_lookup(_resolve_model(lists)).covering(batch_df)
        )
        basket_answers(folder).append(
            scored_df.withColumn("body", response_body(col("predictions"))), batch_id
        )

    parsed_df = parse_basket_requests(requests.select("request_id", "payload"))
    return start_foreach_batch(
        deduplicate_stream(parsed_df, "request_id") if once_per_request else parsed_df,
        folder,
        write_batch,
        interval,
    )


def text_answers(folder: str) -> AppendTable:
    """Return the output table of :func:`score_text_requests`."""
    return AppendTable(
        f"{folder}/answers",
        "request_id bigint, text_no int, label string, probability double",
    )


def get_text_responses_table(folder: str) -> AppendTable:
    """Return the table of :func:`score_text_requests` responses, one per request; ``body`` is the JSON response."""
    schema = "request_id bigint, status string, predictions array<string>, body string"
    return AppendTable(f"{folder}/responses", schema)


def get_invalid_text_requests_table(folder: str) -> AppendTable:
    """Return the table of raw requests that :func:`score_text_requests` could not parse."""
    return AppendTable(f"{folder}/quarantine", REQUEST_SCHEMA)


def score_text_requests(
    requests: DataFrame,
    model: Current[Classifier],
    folder: str,
    once_per_request: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that predicts one label per text in each request. Invalid payloads are quarantined.

    With ``once_per_request``, exactly one response is also written per request, even if it is empty or invalid.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        text_answers(folder).append(
            answer_text_requests(batch_df, _resolve_model(model)), batch_id
        )
        get_invalid_text_requests_table(folder).append(
            batch_df.filter(col("texts").isNull()), batch_id
        )
        if once_per_request:
            scored_df = text_answers(folder).read(batch_df.sparkSession, [batch_id])
            get_text_responses_table(folder).append(
                text_responses(batch_df, scored_df), batch_id
            )

    if once_per_request:
        requests = deduplicate_stream(requests, "request_id")
    return start_foreach_batch(
        parse_text_requests(requests), folder, write_batch, interval
    )


def get_hourly_health_table(folder: str) -> UpsertTable:
    """Return the output table of :func:`track_request_health`."""
    counts_ddl = ", ".join(f"n_{name} bigint" for name in ("requests", *STATUSES))
    return UpsertTable(
        f"{folder}/hours",
        f"hour_start timestamp, {counts_ddl}, ok_share double",
        ["hour_start"],
    )


def track_request_health(
    requests: DataFrame, lists: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start counting distinct basket requests by UTC hour and status. Late requests update their event-time hour."""
    table = get_hourly_health_table(folder)
    lookup = RecommendationLookup(lists)
    epoch_seconds = unix_seconds("received_at")
    hour_start = timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, SECONDS_PER_HOUR)
    ).alias("hour_start")
    count_exprs = {
        "n_requests": count("*"),
        **{f"n_{name}": count_if(col("status") == name) for name in STATUSES},
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = answer_basket_requests(batch_df, lookup.covering(batch_df))
        batch_counts = scored_df.groupBy(hour_start).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        existing_counts = table.read(batch_df.sparkSession).select(
            *batch_counts.columns
        )
        combined_counts = batch_counts.withColumn("changed", lit(True)).unionByName(
            existing_counts, allowMissingColumns=True
        )
        hourly_totals = combined_counts.groupBy("hour_start").agg(
            bool_or("changed").alias("changed"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
        table.upsert(
            hourly_totals.filter("changed").withColumn(
                "ok_share", col("n_ok") / col("n_requests")
            ),
            batch_id,
        )

    return start_foreach_batch(
        deduplicate_stream(parse_basket_requests(requests), "request_id"),
        folder,
        write_batch,
        interval,
    )
