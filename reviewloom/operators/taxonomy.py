"""Parse taxonomy lines into product categories.

Parsing a line depends on the preceding lines, and a single file may hold most of the taxonomy. To avoid skew,
files are split by line id into chunks of at most 8,192 lines. Windows are partitioned by chunk, and a single
summary row per chunk carries context across chunk boundaries.

The input has ``file_name``, ``line_text`` and a ``line_id`` that is unique and increasing within each file.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    btrim,
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    min_by,
    posexplode,
    shiftright,
    split,
    struct,
    substring,
    when,
    zeroifnull,
)

from reviewloom.functions.categories import (
    CATEGORY_LEVELS,
    ALLOWED_CATEGORIES,
    LEVEL_SEPARATOR,
    normalize_label,
    split_category_path,
)
from reviewloom.operators.ordering import with_global_row_number
from reviewloom.runtime.sizing import has_small_inputs

PRODUCT_ID_MARKER = "B00"
BLANKS = " \t"
CHUNK_BITS = 13
MAX_CHUNKS_PER_FILE = 250_000


def _with_chunk_id(lines: DataFrame) -> DataFrame:
    """Add ``chunk`` from the line id, or from a global row number if sparse ids give too many chunks to summarize."""
    lines = lines.select("file_name", "line_id", "line_text")
    chunked = lines.withColumn("chunk", shiftright("line_id", CHUNK_BITS))
    chunk_counts = chunked.groupBy("file_name").agg(
        approx_count_distinct("chunk").alias("n_chunks")
    )
    if (
        has_small_inputs(lines)
        or chunk_counts.filter(col("n_chunks") > MAX_CHUNKS_PER_FILE).isEmpty()
    ):
        return chunked
    numbered = with_global_row_number(lines, ["file_name", "line_id"], "chunk")
    return numbered.withColumn("chunk", shiftright("chunk", CHUNK_BITS))


def pair_taxonomy_lines(
    lines: DataFrame, id_marker: str = PRODUCT_ID_MARKER
) -> DataFrame:
    """Pair each line containing ``id_marker`` with the next line in its file, returning ``line_id, product_id, path``."""
    chunked = _with_chunk_id(lines)
    first_lines = chunked.groupBy("file_name", "chunk").agg(
        F.min(struct("line_id", "line_text")).alias("line")
    )
    # Copy each chunk's first line into the previous chunk. The copy sorts last there, so it never starts a pair.
    previous_chunk = lag("chunk").over(Window.partitionBy("file_name").orderBy("chunk"))
    boundary_lines = first_lines.select(
        "file_name", previous_chunk.alias("chunk"), "line.*"
    ).dropna(subset="chunk")
    next_line = lead("line_text").over(
        Window.partitionBy("file_name", "chunk").orderBy("line_id")
    )
    pairs = chunked.unionByName(boundary_lines).select(
        "line_id", col("line_text").alias("product_id"), next_line.alias("path")
    )
    return pairs.filter(col("product_id").contains(id_marker) & col("path").isNotNull())


def parse_taxonomy(lines: DataFrame, id_marker: str = PRODUCT_ID_MARKER) -> DataFrame:
    """Return ``line_id, product_id, cat1, cat2, cat3`` for each id line, using the raw labels of its first path."""
    return pair_taxonomy_lines(lines, id_marker).select(
        "line_id", "product_id", *split_category_path("path")
    )


def parse_all_taxonomy_paths(lines: DataFrame) -> DataFrame:
    """Return ``line_id, product_id, path_no, levels`` per indented path, using the nearest preceding unindented id.

    Unlike :func:`parse_taxonomy`, this accepts ids in any format and keeps all of a product's paths and levels.
    """
    content_lines = _with_chunk_id(lines).withColumns(
        {
            "content": btrim("line_text", lit(BLANKS)),
            "is_path": substring("line_text", 1, 1).isin(*BLANKS),
        }
    )
    content_lines = content_lines.filter(col("content") != "").drop("line_text")

    chunk_window = Window.partitionBy("file_name", "chunk").orderBy("line_id")
    with_path_counts = content_lines.withColumn(
        "n_paths", count_if("is_path").over(chunk_window)
    )
    id_line = when(~col("is_path"), struct("line_id", "content", "n_paths"))
    with_owners = with_path_counts.withColumn(
        "owner", last(id_line, ignorenulls=True).over(chunk_window)
    )

    paths = with_owners.filter("is_path").join(
        _forward_fill_chunk_owners(with_owners), ["file_name", "chunk"]
    )
    return paths.select(
        "line_id",
        coalesce("owner.content", "inherited_id").alias("product_id"),
        (col("n_paths") + coalesce(-col("owner.n_paths"), "inherited_paths"))
        .cast("int")
        .alias("path_no"),
        split("content", LEVEL_SEPARATOR).alias("levels"),
    ).dropna(subset="product_id")


def _forward_fill_chunk_owners(lines: DataFrame) -> DataFrame:
    """For each chunk, return the last product id from the preceding chunks and that id's running path count."""
    chunks = lines.groupBy("file_name", "chunk").agg(
        F.max("n_paths").alias("n_paths"), F.max("owner").alias("owner")
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = chunks.withColumn(
        "n_before", zeroifnull(F.sum("n_paths").over(preceding_window))
    )
    owner_with_offset = struct(
        "owner.content", (col("n_before") + col("owner.n_paths")).alias("n_before")
    )
    previous_owner = last(
        when(col("owner").isNotNull(), owner_with_offset), ignorenulls=True
    ).over(preceding_window)
    return chunks.select(
        "file_name",
        "chunk",
        previous_owner["content"].alias("inherited_id"),
        (col("n_before") - previous_owner["n_before"]).alias("inherited_paths"),
    )


def build_label_mapping(
    entries: DataFrame, allowed: Collection[str] = ALLOWED_CATEGORIES
) -> DataFrame:
    """Map each raw label per level to its normalized label, entry count and, at the top level, whether it is allowed."""
    raw_labels = entries.select(
        posexplode(array(*CATEGORY_LEVELS)).alias("level", "raw_label")
    )
    label = normalize_label("raw_label")
    return (
        raw_labels.groupBy("level", "raw_label")
        .count()
        .select(
            (col("level") + 1).alias("level_no"),
            "raw_label",
            label.alias("label"),
            col("count").alias("n_entries"),
            when(col("level") == 0, label.isin(*allowed)).alias("kept"),
        )
    )


def get_top_level_categories(entries: DataFrame) -> DataFrame:
    """Return ``product_id, category`` using the normalized top-level label of each product's first entry."""
    return entries.groupBy("product_id").agg(
        normalize_label(min_by("cat1", "line_id")).alias("category")
    )
