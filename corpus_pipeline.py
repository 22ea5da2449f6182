"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return complete rows of ``docs``, including any extra columns. Every stage accepts an empty DataFrame and processes
texts of any length without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewloom.llm.exact_dedup import drop_exact_duplicates
from reviewloom.llm.quality import filter_by_quality
from reviewloom.llm.queries import plan_production_mix, plan_production_packing
from reviewloom.llm.simhash import drop_near_duplicates
from reviewloom.llm.tables import read_table, stored
from reviewloom.runtime.session import ScratchScope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows the quality classifier rejects, including null and blank texts. Duplicates get the same result."""
    return filter_by_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Treat null text as empty and drop rows with a null id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Treat null text as empty and drop rows with a null id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times, preserving its id. Null is a valid source; null text counts as zero words."""
    return plan_production_mix(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all chunks of all rows, including duplicates. Treat null text as one EOS token and drop null ids."""
    return plan_production_packing(docs)


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchScope(spark) as scratch:
        for _, stage in PIPELINE_STAGES:
            docs = stored(stage(spark, docs, sf_dir))
            scratch.release(docs)
        return scratch.keep(docs)
