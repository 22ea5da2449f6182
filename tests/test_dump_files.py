"""Test reading and staging dump files. All file contents, including the corrupt archive, are synthetic."""

import gzip
import re

import pytest
from pyspark import TaskContext

from reviewloom.operators.records import parse_all_records
from reviewloom.runtime.session import session_settings
from reviewloom.sources.dumps import (
    compute_file_line_stats,
    read_raw_records,
    read_review_records,
    read_taxonomy_lines,
    read_text_archives,
)
from reviewloom.sources.task_files import map_files
from tests.helpers import assert_rows, get_physical_plan
from tests.odd_tables import record

RECORDS = [record(text=f"crème {'x' * i}") for i in range(12)] + [
    "stub",
    record(text="a lone \r stays"),
]


def override_split_size(spark, n_bytes: int):
    return session_settings(spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)})


@pytest.mark.parametrize("n_bytes", [223, 2**27])
def test_records_are_independent_of_compression_line_endings_and_splits(
    spark, tmp_path, n_bytes
):
    body = "\n\n".join(RECORDS)
    contents = {
        "closed.txt": body + "\n\n",
        "open 100%.txt": body,
        "half+[closed].txt": body + "\n",
        "spaced.txt": "\n" + "\n\n\n\n".join(RECORDS) + "\n\n\n",
    }
    contents |= {
        f"crlf {name}": text.replace("\n", "\r\n") for name, text in contents.items()
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
        (tmp_path / f"packed {name}.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "empty.txt").touch()
    names = [*contents, *(f"packed {name}" for name in contents)]
    with override_split_size(spark, n_bytes):
        records = read_review_records(spark, str(tmp_path))
        assert_rows(
            records,
            [(name, text, text.count("\n") + 1) for name in names for text in RECORDS],
        )
    assert "Exchange" not in get_physical_plan(records)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_handles_split_boundary_inside_record_delimiter(spark, tmp_path, line_end):
    texts = [f"a{i}\nb{'x' * (i % 7)}" for i in range(40)]
    (tmp_path / "dump.txt").write_bytes(
        "\n\n".join(texts).replace("\n", line_end).encode()
    )
    with override_split_size(spark, 5):
        assert_rows(
            read_review_records(spark, str(tmp_path)),
            [("dump.txt", text, 2) for text in texts],
        )


@pytest.mark.parametrize("n_bytes", [150, 2**27])
def test_handles_mixed_line_endings(spark, tmp_path, n_bytes):
    for name, line_endings in {
        "to_crlf": ["\n"] + ["\r\n"] * 5,
        "to_lf": ["\r\n"] + ["\n"] * 5,
    }.items():
        content = "".join(
            f"{text}\n\n".replace("\n", ending)
            for text, ending in zip(RECORDS, line_endings)
        ).encode()
        (tmp_path / name).write_bytes(content)
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress(content))
    with override_split_size(spark, n_bytes):
        records = read_review_records(spark, str(tmp_path))
    assert_rows(
        records,
        [(name, text, 10) for name in ("to_crlf", "to_lf") * 2 for text in RECORDS[:6]],
    )


def test_lone_cr_ends_line_when_enabled(spark, tmp_path):
    content = (
        record("A").replace("\n", "\r") + "\r\rcut\r\nshort\n\r\n" + record("B") + "\r"
    )
    (tmp_path / "dump").write_bytes(content.encode())
    parsed = parse_all_records(
        read_raw_records(spark, str(tmp_path), lone_cr_ends_line=True)
    )
    expected = [
        (10, False, "A", "Fine"),
        (2, True, None, None),
        (10, False, "B", "Fine"),
    ]
    assert_rows(parsed.select("n_lines", "malformed", "product_id", "text"), expected)


def test_leading_bom_is_decoded_as_latin_1(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"\xef\xbb\xbfB00A\n  Pets\n")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"\xef\xbb\xbf\nx\n"))
    (tmp_path / "c.txt").write_bytes(b"plain\n")
    expected = [
        ("a.txt", 1, "ï»¿B00A"),
        ("a.txt", 2, "  Pets"),
        ("b.txt", 1, "ï»¿"),
        ("b.txt", 2, "x"),
    ]
    assert_rows(
        read_taxonomy_lines(spark, str(tmp_path)), [*expected, ("c.txt", 1, "plain")]
    )
    line_stats = compute_file_line_stats(read_text_archives(spark, str(tmp_path)))
    assert_rows(line_stats, [("a.txt", 2, 13), ("b.txt", 2, 4), ("c.txt", 1, 5)])


def test_map_files_runs_one_task_per_file(spark):
    partition_by_file = map_files(
        spark,
        [str(n) for n in range(20)],
        lambda _: str(TaskContext.get().partitionId()),
    )
    assert len(set(partition_by_file.values())) == 20


@pytest.mark.parametrize("n_bytes", [97, 2**27])
def test_taxonomy_lines_preserve_bytes_and_line_numbers(spark, tmp_path, n_bytes):
    lines = [bytes([byte]) * (byte % 9) for byte in range(256) if byte != 10] + [
        b"",
        b"",
        b"end\r",
    ]
    content = b"".join(line + b"\n" for line in lines)
    (tmp_path / "a.txt").write_bytes(content)
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(content))
    expected = [
        (name, i, line.decode("latin-1"))
        for name in ("a.txt", "b.txt")
        for i, line in enumerate(lines, 1)
    ]
    with override_split_size(spark, n_bytes):
        assert_rows(read_taxonomy_lines(spark, str(tmp_path)), expected)
