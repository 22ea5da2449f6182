"""Corpus reports using the production settings. Each takes ``(spark, data_dir)`` and processes a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from reviewloom.llm.exact_dedup import find_exact_duplicates
from reviewloom.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from reviewloom.llm.packing import chunk_documents, pack_chunks
from reviewloom.llm.quality import MIN_SCORE, fit_quality_model
from reviewloom.llm.repeats import remove_repeats
from reviewloom.llm.secret_scan import SHAPE_RULES, scan_secrets
from reviewloom.llm.simhash import find_near_duplicates
from reviewloom.llm.tables import read_table, text_or_empty
from reviewloom.llm.token_files import read_token_files, write_token_files
from reviewloom.llm.tokenizing import ID_TYPE, Vocabulary, get_tokenizer_path
from reviewloom.llm.url_filter import (
    BLOCKLIST_PATTERNS,
    apply_url_rules,
    create_rule_table,
)
from reviewloom.llm.vector_search import find_nearest_neighbours
from reviewloom.runtime.session import new_work_folder

QUERY_ID_STEP, N_NEIGHBOURS = 20, 20
SITE_RULES = (
    ("site", "allow", "com/"),
    ("site", "block", "example.com/en/"),
    ("site", "allow", "www.example.com/en/"),
    ("site", "block", "net/es/"),
    ("site", "block", "net/fr/"),
)
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
SEQUENCE_TOKENS = 2048


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the ``SHAPE_RULES`` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    kinds = [rule.kind for rule in SHAPE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back each document's offset, token count and checksum."""
    folder = new_work_folder(spark, "tokens")
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    write_token_files(read_table(spark, data_dir, "documents"), folder, vocabulary)
    n_tokens = (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
    return read_token_files(spark, folder).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good text and whether it meets ``MIN_SCORE``."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", fit_quality_model(docs).score(text_or_empty()).alias("score")
    )
    return scored.withColumn("kept", col("score") >= MIN_SCORE)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, N_NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals after deduplicating passages of 50+ bytes, keeping each in its first document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict with the matching site ``rule`` or fallback ``pattern``."""
    rules = create_rule_table(
        spark,
        [
            *SITE_RULES,
            *(("pattern", "block", pattern) for pattern in BLOCKLIST_PATTERNS),
        ],
    )
    rule, pattern = (
        when(col("kind") == kind, col("rule")) for kind in ("site", "pattern")
    )
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ``doc_id`` in each group as kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, with cyclic 3:1:2 source weights and at most two copies per document."""
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, including repeats."""
    decisions = plan_production_mix(
        read_table(spark, data_dir, "documents")
    ).decisions()
    sampled_words = (col("copies") * col("size")).alias("taken")
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate connected component."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def plan_production_packing(docs: DataFrame) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, replacing each chunk's token ids with a checksum."""
    vocabulary = Vocabulary.load(
        docs.sparkSession, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    chunks = chunk_documents(docs, vocabulary, SEQUENCE_TOKENS)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production packing plan for all documents."""
    return plan_production_packing(read_table(spark, data_dir, "documents"))
