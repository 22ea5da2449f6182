from collections import Counter

import corpus_pipeline
from reviewloom.llm.tables import stored
from tests.helpers import assert_rows, frame
from tests.llm.corpora import documents, generate_prose
from tests.llm.test_mixing import SCHEMA
from tests.llm.test_packing import count_gapless_sequences, expected_pieces
from tests.llm.test_quality import generate_corrupted_prose


def test_each_stage_processes_previous_stage_output(spark):
    clean = [
        (n, generate_prose(n, 100 + 10 * n), ["a", "b", None][n % 3]) for n in range(60)
    ] + [(60, generate_prose(60, 20_000), "a")]
    low_quality = [(100 + n, generate_corrupted_prose(n), "a") for n in range(16)] + [
        (120, None, "a"),
        (121, "", None),
    ]
    duplicates = [
        clean[5],
        (200, clean[1][1].replace("the", "The"), "b"),
        (None, generate_prose(99, 80), "a"),
    ]
    near_duplicate = (300, clean[60][1] + " and more", "b")
    docs = documents(spark, [*clean, *low_quality, *duplicates, near_duplicate], SCHEMA)

    results, id_counts = [docs], []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(stored(stage(spark, results[-1], "")))
        id_counts.append(
            Counter(row.doc_id for row in results[-1].select("doc_id").collect())
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert id_counts[0] == Counter([*range(61), 5, 200, None, 300])
    assert id_counts[1] == Counter([0, *range(2, 61), 200, 300])
    assert id_counts[2] == Counter([0, *range(2, 61), 200])
    assert set(id_counts[3]) <= set(id_counts[2]) and set(id_counts[3].values()) == {
        1,
        2,
    }

    mixed = results[-2].select("doc_id", "text").collect()
    packed = results[-1]
    assert_rows(
        packed.select("doc_id", "piece", "start", "length"),
        [row[:4] for row in expected_pieces(mixed, 2048)],
    )
    assert count_gapless_sequences(packed.collect(), 2048) < id_counts[4].total()


def test_run_on_empty_table(spark, tmp_path):
    frame(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty()
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
