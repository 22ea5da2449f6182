"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import frame, sample_dir

SYLLABLES = "ba ke mi lo nu ra té si vo zu an er ion ß th".split()
COMMON_WORDS = "the of and to in is that for".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key shard size draw count start end length ids score bucket digest fingerprint sha256 text_hash weight "
    "target threshold position token address host path rule verdict width column offset sequence_id secrets spans"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = []
    for _ in range(n_words):
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.3 else rare_word
        starts_sentence = not words or words[-1].rstrip().endswith(".")
        words.append(
            (word.title() if starts_sentence else word)
            + rng.choice([" "] * 12 + [", ", ". ", ".\n"])
        )
    return "".join(words).rstrip()


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, non-Latin and long texts, exact and near duplicates, and a duplicate ID."""
    page = generate_prose(1, 300)
    long_text = generate_prose(2, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "two words",
        "ÉCOLE école İstanbul ΟΔΟΣ",
        "日本語のテキスト 😀 e\u0301 a\u00a0 b\u2003c",
        "nul\0inside",
        page,
        page.upper(),
        page.replace("the", "THE"),
        page + " end",
        "intro " + page[200:900],
        long_text,
        long_text[5000:9000],
        "x" * 3000,
        "ab " * 700,
        "",
        None,
        *(generate_prose(seed, 20 * seed) for seed in range(3, 12)),
    ]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[8],
        rows[8],
        rows[-1],
        (rows[-2][0], generate_prose(50, 80)),
        (None, page),
        (2**62, page),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that test for column name collisions."""
    return (
        frame(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
    )


def clean_null_rows(rows: list[tuple]) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
