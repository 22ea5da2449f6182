"""Profiling reports on data retention through the loader and support filters, and on training set size."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reviewloom.functions.categories import (
    CATEGORY_LEVELS,
    ALLOWED_CATEGORIES,
    normalize_label,
)
from reviewloom.functions.records import REVIEW_FIELDS, fingerprint
from reviewloom.functions.scores import finite_or_null, helpfulness_votes, parse_score
from reviewloom.functions.text import is_not_stop_word, tokenize
from reviewloom.operators.ordering import most_frequent
from reviewloom.operators.ratings import (
    CELL_KEYS,
    MIN_PRODUCT_REVIEWS,
    MIN_USER_REVIEWS,
    drop_null_ids,
    count_reviews,
)
from reviewloom.operators.records import parse_reviews
from reviewloom.runtime.joins import skew_join
from reviewloom.runtime.session import materialize

ALL_LABELS = "*"
# 2^14 HyperLogLog registers give a standard error of 0.8%; the quantile sketch's rank error is at most 0.01%.
SKETCH_REGISTER_BITS = 14
QUANTILE_ACCURACY = 10_000


def curation_funnel(
    records: DataFrame,
    entries: DataFrame,
    allowed: Collection[str] = ALLOWED_CATEGORIES,
) -> DataFrame:
    """Count the rows, users and products left after each stage, from raw records to recommender input.

    The stages are not run individually. Records are parsed once and counted per user-product cell, and the
    counts for later stages are derived from the number of taxonomy entries for each cell's product.
    """
    duplicate_counts = (
        parse_reviews(records).groupBy(*CELL_KEYS, fingerprint(*REVIEW_FIELDS)).count()
    )
    cells = duplicate_counts.groupBy(*CELL_KEYS).agg(
        F.sum("count").alias("parsed"), count("*").alias("n_distinct")
    )
    entry_counts = (
        entries.groupBy("product_id", *CATEGORY_LEVELS)
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("n_entries"),
            count("*").alias("n_distinct_entries"),
            count_if(normalize_label("cat1").isin(*allowed)).alias("n_kept_entries"),
        )
    )
    loader_stages = {
        "matched": when(col("n_entries").isNotNull(), col("parsed")),
        "joined": col("parsed") * col("n_entries"),
        "distinct": col("n_distinct") * col("n_distinct_entries"),
        "kept": col("n_distinct") * col("n_kept_entries"),
    }
    cells = skew_join(
        cells, entry_counts, "product_id", "left", costly_rows=True
    ).withColumns(loader_stages)
    cells = materialize(cells.select(*CELL_KEYS, "parsed", *loader_stages))

    active_count = when(col("user_total") >= MIN_USER_REVIEWS, col("kept"))
    popular_count = when(col("product_total") >= MIN_PRODUCT_REVIEWS, active_count)
    cells = _with_totals(cells, "user_id", {"user_total": col("kept")})
    cells = _with_totals(cells, "product_id", {"product_total": active_count})
    stages = {name: col(name) for name in ("parsed", *loader_stages)}
    stages |= {"active_users": active_count, "popular_products": popular_count}
    stage_counts = _count_by_scenario(
        cells,
        [
            ({"stage_no": i, "stage": name}, stages[name])
            for i, name in enumerate(stages, 2)
        ],
    )
    raw_counts = records.select(
        lit(1).alias("stage_no"),
        lit("records").alias("stage"),
        count("*").alias("n_rows"),
    )
    return raw_counts.unionByName(
        stage_counts.drop("n_cells"), allowMissingColumns=True
    )


def support_threshold_grid(
    reviews: DataFrame,
    min_users: Sequence[int] = (2, 5, 10),
    min_products: Sequence[int] = (10, 30, 100),
) -> DataFrame:
    """Compute the ratings matrix size for every pair of thresholds from a single table of cell counts."""
    users = count_reviews(reviews, "user_id", min(min_users))
    cells = materialize(
        skew_join(
            drop_null_ids(reviews).groupBy(*CELL_KEYS).count(),
            users,
            "user_id",
            row_count="n_reviews",
        )
    )
    active_counts = {
        min_user: when(col("n_reviews") >= min_user, col("count"))
        for min_user in min_users
    }
    cells = _with_totals(
        cells,
        "product_id",
        {f"total_{min_user}": active_counts[min_user] for min_user in min_users},
    )
    scenarios = [
        (
            {"min_user": min_user, "min_product": min_product},
            when(col(f"total_{min_user}") >= min_product, active_counts[min_user]),
        )
        for min_user in min_users
        for min_product in min_products
    ]
    return _count_by_scenario(cells, scenarios)


def _with_totals(
    cells: DataFrame, key: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Add the per-key sums of ``measures``. Uses a join because a window would send a hot key to a single task."""
    totals = cells.groupBy(key).agg(
        count("*").alias("_n"), *(F.sum(c).alias(name) for name, c in measures.items())
    )
    return skew_join(cells, totals, key, row_count="_n").drop("_n")


def _count_by_scenario(
    cells: DataFrame, scenarios: Sequence[tuple[Mapping[str, object], Column]]
) -> DataFrame:
    """Return one row per scenario with its labels and ``n_rows, n_users, n_products, n_cells`` (zeros if empty).

    Each scenario's column gives the number of rows retained per cell; null is treated as zero.
    """
    cell_counts = cells.select(
        *CELL_KEYS,
        *(row_count.alias(f"kept_{i}") for i, (_, row_count) in enumerate(scenarios)),
    )
    agg_exprs, results = [], []
    is_user_row = col("user_id").isNotNull()
    for i, (labels, _) in enumerate(scenarios):
        agg_exprs += [
            F.sum(f"kept_{i}").alias(f"rows_{i}"),
            count_if(col(f"kept_{i}") > 0).alias(f"cells_{i}"),
        ]
        has_cells = col(f"cells_{i}") > 0
        results.append(
            struct(
                *(lit(value).alias(name) for name, value in labels.items()),
                zeroifnull(F.sum(when(is_user_row, col(f"rows_{i}")))).alias("n_rows"),
                count_if(has_cells & is_user_row).alias("n_users"),
                count_if(has_cells & ~is_user_row).alias("n_products"),
                zeroifnull(F.sum(when(is_user_row, col(f"cells_{i}")))).alias(
                    "n_cells"
                ),
            )
        )
    totals_by_id = cell_counts.groupingSets(
        [["user_id"], ["product_id"]], *CELL_KEYS
    ).agg(*agg_exprs)
    return totals_by_id.agg(array(*results).alias("results")).select(inline("results"))


def find_dropped_products(
    reviews: DataFrame,
    entries: DataFrame,
    allowed: Collection[str] = ALLOWED_CATEGORIES,
) -> DataFrame:
    """Return reviewed products dropped by curation, with reason ``no_entry`` (not in the taxonomy) or ``other_category``."""
    label = normalize_label("cat1")
    categories = entries.groupBy("product_id").agg(
        F.min(label).alias("cat1"), bool_or(label.isin(*allowed)).alias("kept")
    )
    review_counts = reviews.groupBy("product_id").agg(count("*").alias("n_records"))
    dropped = review_counts.join(categories, "product_id", "left").filter(
        ~col("kept").eqNullSafe(True)
    )
    reason = when(col("kept").isNull(), "no_entry").otherwise("other_category")
    return dropped.select("product_id", reason.alias("reason"), "cat1", "n_records")


def category_summary(curated: DataFrame) -> DataFrame:
    """Roll up review, product and user counts and the mean score by category level; ``*`` marks a rolled-up level."""
    scores = curated.select(
        *CATEGORY_LEVELS,
        *CELL_KEYS,
        finite_or_null(parse_score(col("score"))).alias("score"),
    )
    summary = scores.rollup(*CATEGORY_LEVELS).agg(
        count("*").alias("n_reviews"),
        count_distinct("product_id").alias("n_products"),
        count_distinct("user_id").alias("n_users"),
        avg("score").alias("mean_score"),
    )
    return summary.fillna(ALL_LABELS, list(CATEGORY_LEVELS))


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Return each product's most frequent title, review and user counts, mean score and helpfulness votes."""
    product_reviews = reviews.filter(col("product_id").isNotNull())
    score = finite_or_null(parse_score(col("score")))
    votes = helpfulness_votes(col("helpfulness"))
    title_stats = product_reviews.groupBy("product_id", "title").agg(
        count("*").alias("n_reviews"),
        F.sum(score).alias("score_sum"),
        count(score).alias("n_scores"),
        F.sum(votes["helpful"]).alias("helpful_votes"),
        F.sum(votes["total"]).alias("total_votes"),
    )
    product_stats = title_stats.groupBy("product_id").agg(
        most_frequent("title", "n_reviews").alias("title"),
        F.sum("n_reviews").alias("n_reviews"),
        try_divide(F.sum("score_sum"), F.sum("n_scores")).alias("mean_score"),
        zeroifnull(F.sum("helpful_votes")).alias("helpful_votes"),
        zeroifnull(F.sum("total_votes")).alias("total_votes"),
    )
    user_counts = product_reviews.groupBy("product_id").agg(
        count_distinct("user_id").alias("n_users")
    )
    return product_stats.join(user_counts, "product_id").select(
        "product_id",
        "title",
        "n_reviews",
        "n_users",
        "mean_score",
        "helpful_votes",
        "total_votes",
    )


def approximate_training_size(
    labelled: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Count rows and estimate distinct users, products and terms per label. The grand total has a null label.

    A single scan builds mergeable sketches, so only a few kilobytes per task and label are shuffled.
    """
    metric_names = ["n_users", "n_products", "n_terms"]
    ids_and_tokens = concat(array(*CELL_KEYS), tokenize("text"))
    values = labelled.select(
        "cat1", posexplode(ids_and_tokens).alias("position", "value")
    )
    value = col("value")
    kind = least("position", lit(len(CELL_KEYS))).alias("kind")
    filtered = values.filter(
        (col("position") < len(CELL_KEYS)) | is_not_stop_word(value, stop_words)
    )
    sketch = hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), SKETCH_REGISTER_BITS
    )
    sketches = filtered.groupBy("cat1", kind).agg(
        count("*").alias("n"), sketch.alias("sketch")
    )

    def mask_by_kind(kind_index: int, column: str) -> Column:
        return when(col("kind") == kind_index, col(column))

    merged = (
        hll_union_agg(mask_by_kind(i, "sketch"), allowDifferentLgConfigK=True)
        for i in range(len(metric_names))
    )
    estimates = (
        hll_sketch_estimate(sketch).alias(name)
        for sketch, name in zip(merged, metric_names)
    )
    return sketches.rollup("cat1").agg(
        F.sum(mask_by_kind(0, "n")).alias("n_rows"), *estimates
    )


def approximate_support_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the review count per user and per product."""
    ids = reviews.select(
        col("user_id").alias("user"), col("product_id").alias("product")
    )
    counts = (
        ids.unpivot([], ["user", "product"], "entity", "id")
        .dropna()
        .groupBy("entity", "id")
        .count()
    )
    summary = counts.groupBy("entity").agg(
        percentile_approx(
            "count", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
        count("*").alias("n_ids"),
        F.max("count").alias("max_reviews"),
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return summary.select(
        "entity",
        explode(percentile_map).alias("pct", "n_reviews"),
        "n_ids",
        "max_reviews",
    )
