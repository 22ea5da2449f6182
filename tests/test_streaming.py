"""Tests for stream recovery from a failure after a batch's output is written but before Spark commits the batch.

All records and requests are synthetic.
"""

import gzip
import itertools
import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewloom.operators.classifier import Classifier
from reviewloom.operators.recommender import recommend
from reviewloom.plans.workflows import serve
from reviewloom.runtime.session import session_settings
from reviewloom.sources.tables import REQUEST_SCHEMA, SCHEMAS, read_stream
from reviewloom.streaming import ingest, scoring
from reviewloom.streaming.sinks import AppendTable, UpsertTable, start_foreach_batch
from tests.helpers import assert_rows, frame
from tests.odd_tables import record


class FileStreamSource:
    """An input directory that is read as a stream, one file per micro-batch."""

    def __init__(self, spark, base_dir, schema: str):
        self._spark = spark
        self._folder = base_dir / "inbox"
        self._schema = schema
        self._numbers = itertools.count()
        self._folder.mkdir()

    def deliver(self, *rows: tuple) -> None:
        staging_path = self._folder / "_draft"
        pq.write_table(frame(self._spark, rows, self._schema).toArrow(), staging_path)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")

    def stream(self):
        return read_stream(self._spark, str(self._folder), self._schema, max_files=1)


def await_stream(query) -> None:
    query.awaitTermination()


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a streaming query and fails it after its first table write."""

    def run_until_failure(start_query) -> None:
        original_append = AppendTable.append

        def append_and_fail(table, df, batch_id):
            original_append(table, df, batch_id)
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "append", append_and_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                await_stream(start_query())

    return run_until_failure


def make_timestamp(hour: int, minute: int = 0) -> datetime:
    return datetime(2023, 5, 8, hour, minute, tzinfo=UTC)


def basket(*items) -> str:
    return json.dumps({"inputs": {"customer_id": 1, "basket": items}})


@pytest.fixture
def lists(spark):
    return frame(
        spark, [("A", ["B"])], "product_id string, recommendations array<string>"
    )


@pytest.mark.parametrize("once", [False, True])
def test_basket_responses_are_written_exactly_once(spark, tmp_path, lists, crash, once):
    source = FileStreamSource(spark, tmp_path, REQUEST_SCHEMA)
    output_dir = str(tmp_path / "out")

    def start_query():
        return scoring.score_basket_requests(
            source.stream(), lists, output_dir, once_per_request=once
        )

    source.deliver(
        (1, make_timestamp(9), basket("A")), (2, make_timestamp(9), "{broken")
    )
    crash(start_query)
    source.deliver(
        (1, make_timestamp(9), basket("A")),
        (3, make_timestamp(0), basket()),
        (4, make_timestamp(1), basket("a", "A")),
    )
    await_stream(start_query())
    ok_rows = [(1, "ok", '{"predictions":["B"]}')] * (1 if once else 2)
    null_body = '{"predictions":null}'
    expected = [
        *ok_rows,
        (2, "invalid", null_body),
        (3, "empty", null_body),
        (4, "unknown", null_body),
    ]
    assert_rows(
        scoring.basket_answers(output_dir)
        .read(spark)
        .select("request_id", "status", "body"),
        expected,
    )


def test_stream_reads_recommendation_lists_once(spark, tmp_path, lists, any_model_size):
    source = FileStreamSource(spark, tmp_path, REQUEST_SCHEMA)
    output_dir = str(tmp_path / "out")
    n_read = spark.sparkContext.accumulator(0)
    counted_df = lists.mapInArrow(
        lambda batches: (n_read.add(len(batch)) or batch for batch in batches),
        lists.schema,
    )
    for request_id in range(3):
        source.deliver((request_id, make_timestamp(9), basket("A")))
    await_stream(scoring.score_basket_requests(source.stream(), counted_df, output_dir))
    assert_rows(
        scoring.basket_answers(output_dir).read(spark).select("predictions"),
        [(["B"],)] * 3,
    )
    assert n_read.value == 1


def test_failure_between_prediction_and_quarantine_writes_loses_no_rows(
    spark, tmp_path, crash
):
    terms_df = frame(
        spark,
        [("dog", 1.0, [0.0, 2.0])],
        "term string, idf double, weights array<double>",
    )
    source = FileStreamSource(spark, tmp_path, REQUEST_SCHEMA)
    output_dir = str(tmp_path / "out")

    def start_query():
        model = Classifier(terms_df, ("food", "pets"), (0.5, 0.0))
        return scoring.score_text_requests(
            source.stream(), model, output_dir, once_per_request=True
        )

    source.deliver(
        (1, make_timestamp(9), '{"inputs": ["a DOG", null, ""]}'),
        (2, make_timestamp(9), '{"inputs": "dog"}'),
    )
    crash(start_query)
    source.deliver(
        (2, make_timestamp(9), '{"inputs": "dog"}'),
        (3, make_timestamp(1), '{"inputs": []}'),
    )
    await_stream(start_query())
    predictions_df = scoring.text_answers(output_dir).read(spark)
    assert_rows(
        predictions_df.drop("probability"),
        [(1, 0, "pets"), (1, 1, None), (1, 2, "food")],
    )
    assert_rows(
        scoring.get_invalid_text_requests_table(output_dir).read(spark),
        [(2, make_timestamp(9), '{"inputs": "dog"}')],
    )
    ok_row = (1, "ok", ["pets", None, "food"], '{"predictions":["pets",null,"food"]}')
    expected = [ok_row, (2, "invalid", None, None), (3, "ok", [], '{"predictions":[]}')]
    assert_rows(scoring.get_text_responses_table(output_dir).read(spark), expected)


def test_late_requests_are_counted_once_in_their_utc_event_hour(
    spark, tmp_path, lists, crash
):
    source = FileStreamSource(spark, tmp_path, REQUEST_SCHEMA)
    output_dir = str(tmp_path / "out")

    def start_query():
        with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
            return scoring.track_request_health(source.stream(), lists, output_dir)

    source.deliver(
        (1, make_timestamp(1, 59), basket("A")), (2, make_timestamp(23), None)
    )
    await_stream(start_query())
    source.deliver(
        (1, make_timestamp(1, 59), basket("A")), (3, make_timestamp(1, 5), basket("Z"))
    )
    crash(start_query)
    await_stream(start_query())
    assert_rows(
        scoring.get_hourly_health_table(output_dir).read(spark),
        [
            (make_timestamp(1), 2, 1, 1, 0, 0, 0.5),
            (make_timestamp(23), 1, 0, 0, 0, 1, 0.0),
        ],
    )


def test_reviews_are_deduplicated_across_restarts(spark, tmp_path, crash):
    category_rows = [
        ("B00A", cat1, "Skin", "Unknown") for cat1 in ("  Beauty", "  Beauty", "BEAUTY")
    ]
    categories_df = frame(
        spark, category_rows, "product_id string, cat1 string, cat2 string, cat3 string"
    )
    source = FileStreamSource(spark, tmp_path, SCHEMAS["review_dump"])
    output_dir = str(tmp_path / "out")

    def start_query():
        return ingest.stream_curated_reviews(source.stream(), categories_df, output_dir)

    first_record = record(text="one")
    source.deliver(
        (1, "a", "a.txt", first_record),
        (2, "a", "a.txt", first_record),
        (3, "a", "a.txt", "cut"),
    )
    crash(start_query)
    source.deliver(
        (4, "b", "b.txt", record(text="one", time=2)),
        (5, "b", "b.txt", record()),
        (6, "a", "a.txt", "cut"),
    )
    await_stream(start_query())
    curated_df = ingest.get_curated_reviews_table(output_dir).read(spark)
    assert_rows(
        curated_df.select("text", "cat1"), [("one", "beauty"), ("Fine", "beauty")] * 2
    )
    assert_rows(
        ingest.get_quarantine_table(output_dir).read(spark),
        [("a.txt", "cut", 1, "too_short", None)] * 2,
    )


def test_rating_upserts_do_not_double_count_reviews(spark, tmp_path, crash):
    source = FileStreamSource(
        spark,
        tmp_path,
        "review_id bigint, user_id string, product_id string, score string",
    )
    output_dir = str(tmp_path / "out")

    def start_query():
        return ingest.stream_rating_upserts(source.stream(), output_dir)

    source.deliver(
        (9, "u", "A", "5.0"),
        (2, "u", "B", "NaN"),
        (3, "v", "A", "1"),
        (4, None, "A", "1"),
    )
    crash(start_query)
    source.deliver((5, "u", "A", "2.0"), (6, "u", "A", "n/a"), (7, "u", "B", "4.0"))
    await_stream(start_query())
    expected = [("u", "A", 3, 9, 3.5), ("u", "B", 2, 7, 0.0), ("v", "A", 1, 3, 1.0)]
    assert_rows(ingest.get_ratings_table(output_dir).read(spark), expected)


def test_compaction_limits_batches_merged_on_read(spark, tmp_path):
    table = UpsertTable(str(tmp_path), "key int, value int", ["key"], compact_every=2)
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.upsert(
            frame(spark, [(batch_id, batch_id), (9, batch_id)], "key int, value int"),
            batch_id,
        )
    assert_rows(table.read(spark), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (9, 4)])
    scanned_dirs = {
        tuple(file.split("/")[-3:-1]) for file in table.read(spark).inputFiles()
    }
    assert scanned_dirs == {("compacted", "batch=3"), ("changes", "batch=4")}


def test_each_landed_file_is_ingested_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "lines")
    landing_dir.mkdir()
    bom_line = b"\xef\xbb\xbfthree"
    files = {
        "a.txt.gz": gzip.compress(b"caf\xe9\r\n\n"),
        "b.txt": b"two",
        "empty.txt": b"",
        "c [1] 5%.txt": bom_line,
    }
    for name, content in files.items():
        (landing_dir / name).write_bytes(content)
        await_stream(ingest.ingest_new_files(spark, str(landing_dir), output_dir))
    expected = [
        ("a.txt", b"caf\xe9\r"),
        ("a.txt", b""),
        ("b.txt", b"two"),
        ("c [1] 5%.txt", bom_line),
    ]
    assert_rows(ingest.get_ingested_lines_table(output_dir).read(spark), expected)


def test_recommend_supports_streaming_baskets(spark, tmp_path, lists, any_model_size):
    source = FileStreamSource(spark, tmp_path, "basket array<string>")
    source.deliver((["A"],), (["Z"],))
    table = AppendTable(
        str(tmp_path / "out"), "product_id string, recommendations array<string>"
    )
    await_stream(
        start_foreach_batch(
            recommend(source.stream(), lists), table.folder, table.append
        )
    )
    assert_rows(table.read(spark), [("A", ["B"]), ("Z", None)])
