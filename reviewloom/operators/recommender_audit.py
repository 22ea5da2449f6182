"""Evaluate recommendation lists against held-out reviews, baskets, earlier versions, categories and users.

``lists`` holds one model version as ``product_id, recommendations``; ``versioned_lists`` also has ``version_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    nullifzero,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from reviewloom.operators.components import connected_components
from reviewloom.operators.ordering import top_k_per_group
from reviewloom.operators.ratings import CELL_KEYS, drop_null_ids, count_reviews
from reviewloom.operators.recommender import (
    first_item,
    fit_recommender,
    list_entries,
    build_recommendation_lists,
)
from reviewloom.runtime.joins import materialize_for_reuse, skew_join
from reviewloom.runtime.session import materialize

NO_CATEGORY = "?"


def _distinct_ids(ids: Column | str) -> Column:
    return coalesce(array_distinct(array_compact(ids)), array())


def _count_baskets_by_first_item(baskets: DataFrame) -> DataFrame:
    """Count the baskets that start with each product, returning ``product_id, n_baskets``."""
    return (
        baskets.groupBy(first_item("basket").alias("product_id"))
        .agg(count("*").alias("n_baskets"))
        .dropna()
    )


def evaluate_holdout(reviews: DataFrame, **fit_options) -> DataFrame:
    """Hold out each user's latest product, fit on the rest, and find its rank among the previous product's neighbours.

    Returns ``user_id, seed_id, target_id, covered, hit_rank`` for users with at least two products.
    """
    valid_reviews = drop_null_ids(reviews)
    latest = top_k_per_group(
        valid_reviews.groupBy(*CELL_KEYS).agg(F.max("review_id").alias("last")),
        "user_id",
        [desc("last")],
        2,
    )
    target, seed = (
        F.max(when(col("rank_no") == rank_no, col("product_id"))) for rank_no in (1, 2)
    )
    test_set = (
        latest.groupBy("user_id")
        .agg(seed.alias("seed_id"), target.alias("target_id"))
        .dropna()
    )
    test_set = materialize(test_set, id_columns=test_set.columns)

    holdout_pairs = test_set.select("user_id", col("target_id").alias("product_id"))
    lists = build_recommendation_lists(
        fit_recommender(valid_reviews, hidden=holdout_pairs, **fit_options)
    ).drop("similarities")
    predictions = skew_join(
        test_set,
        lists.withColumnRenamed("product_id", "seed_id"),
        "seed_id",
        "left",
        costly_rows=True,
    )
    hit_rank = nullifzero(array_position("recommendations", col("target_id"))).cast(
        "int"
    )
    return predictions.select(
        *test_set.columns,
        isnotnull("recommendations").alias("covered"),
        hit_rank.alias("hit_rank")
    )


def get_neighbour_reviews(
    reviews: DataFrame, lists: DataFrame, product_id: str
) -> DataFrame:
    """Return the reviews of a product (at ``rank_no`` 0) and of each product recommended for it.

    The product's list is collected first so that its ids can be pushed down as a filter on the reviews scan.
    """
    list_row = lists.filter(col("product_id") == product_id).first()
    ranked_ids = [product_id, *(list_row.recommendations if list_row else ())]
    ranks = [
        when(col("product_id") == item_id, rank_no)
        for rank_no, item_id in enumerate(ranked_ids)
    ]
    matched = reviews.filter(
        col("product_id").isin(
            [item_id for item_id in ranked_ids if item_id is not None]
        )
    )
    return matched.select(
        explode(array(*ranks)).alias("rank_no"), *reviews.columns
    ).dropna(subset="rank_no")


def find_neighbour_groups(lists: DataFrame) -> DataFrame:
    """Return the connected components of the mutual recommendation graph as ``product_id, group_id, group_size``."""
    entries = lists.select(
        "product_id", explode(_distinct_ids("recommendations")).alias("other_id")
    )
    pairs = entries.groupBy(
        least(*entries.columns).alias("low"), greatest(*entries.columns).alias("high")
    ).count()
    components = connected_components(
        pairs.filter(col("count") == 2).drop("count")
    ).toDF("product_id", "group_id")

    members = lists.select("product_id").join(components, "product_id", "left")
    members = members.withColumn("group_id", coalesce("group_id", "product_id"))
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    joined = skew_join(members, group_sizes, "group_id", "left", row_count="group_size")
    return joined.select(
        "product_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def find_uncovered_products(
    baskets: DataFrame, versioned_lists: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return first basket items with no list in the latest version, with basket and review counts and last version."""
    last_versions = versioned_lists.groupBy("product_id").agg(
        F.max("version_id").alias("last_version_id")
    )
    is_outdated = (
        col("last_version_id") < versioned_lists.select(F.max("version_id")).scalar()
    )
    requested = _count_baskets_by_first_item(baskets).join(
        last_versions, "product_id", "left"
    )
    uncovered = requested.filter(col("last_version_id").isNull() | is_outdated)
    return uncovered.join(
        count_reviews(reviews, "product_id"), "product_id", "left"
    ).select(
        "product_id",
        "n_baskets",
        zeroifnull("n_reviews").alias("n_reviews"),
        "last_version_id",
    )


def recommendation_exposure(baskets: DataFrame, lists: DataFrame) -> DataFrame:
    """For each seed or recommended product, count the lists that contain it and the baskets it is recommended for."""
    demand = lists.join(_count_baskets_by_first_item(baskets), "product_id", "left")
    # Prepend the seed product so that it gets an output row even if it is never recommended.
    product_ids = array_prepend(_distinct_ids("recommendations"), col("product_id"))
    is_recommended = col("position") > 0
    by_product = demand.select(
        "n_baskets", posexplode(product_ids).alias("position", "product_id")
    ).groupBy("product_id")
    exposure = by_product.agg(
        count_if(is_recommended).alias("n_lists"),
        zeroifnull(F.sum(when(is_recommended, col("n_baskets")))).alias("n_baskets"),
    )
    return exposure.withColumn(
        "basket_share", col("n_baskets") / demand.select(F.sum("n_baskets")).scalar()
    )


def basket_hit_rate(baskets: DataFrame, versioned_lists: DataFrame) -> DataFrame:
    """Compute each version's hit rate and mean reciprocal rank for predicting a basket's other items from its first."""
    seed = first_item("basket")
    targets = array_remove(_distinct_ids("basket"), seed)
    test_set = baskets.select(
        seed.alias("product_id"), targets.alias("targets")
    ).filter(array_size("targets") > 0)
    predictions = skew_join(test_set, versioned_lists, "product_id")
    hits = transform(
        "recommendations", lambda item_id: array_contains("targets", item_id)
    )
    hit_stats = (
        predictions.select("version_id", array_position(hits, True).alias("hit_rank"))
        .groupBy("version_id")
        .agg(
            count("*").alias("n_answered"),
            count_if(col("hit_rank") > 0).alias("n_hits"),
            F.sum(try_divide(lit(1), "hit_rank")).alias("reciprocal_ranks"),
        )
    )
    version_stats = (
        versioned_lists.select("version_id")
        .distinct()
        .join(hit_stats, "version_id", "left")
        .fillna(0)
    )
    return version_stats.withColumn(
        "n_baskets", test_set.select(count("*")).scalar()
    ).select(
        "version_id",
        "n_baskets",
        "n_answered",
        "n_hits",
        try_divide("n_hits", "n_baskets").alias("hit_rate"),
        try_divide("reciprocal_ranks", "n_baskets").alias("mean_reciprocal_rank"),
    )


def diff_versions(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    """Return the change type and the counts of shared, added and removed ids for each product in either version."""
    old, new = col("old"), col("new")
    joined = old_lists.select("product_id", col("recommendations").alias("old")).join(
        new_lists.select("product_id", col("recommendations").alias("new")),
        "product_id",
        "full",
    )
    old_ids = _distinct_ids(old)
    new_ids = _distinct_ids(new)
    n_gained = size(array_except(new_ids, old_ids))
    n_lost = size(array_except(old_ids, new_ids))
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
    )
    return joined.select(
        "product_id",
        change_kind.when(n_gained + n_lost == 0, "reordered")
        .otherwise("changed")
        .alias("change_kind"),
        size(array_intersect(old_ids, new_ids)).alias("n_shared"),
        n_gained.alias("n_gained"),
        n_lost.alias("n_lost"),
    )


def category_agreement(lists: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the distribution of recommended categories per seed category. ``categories`` has one row per product."""
    categories = materialize_for_reuse(categories)
    entries = lists.join(categories, "product_id", "left").select(
        "category", explode(array_compact("recommendations")).alias("other_id")
    )
    pairs = skew_join(
        entries,
        categories.toDF("other_id", "other_category"),
        "other_id",
        "left",
        costly_rows=True,
    )
    counts = (
        pairs.fillna(NO_CATEGORY)
        .groupBy("category", "other_category")
        .agg(count("*").alias("n_pairs"))
    )
    return counts.withColumn(
        "pair_share",
        col("n_pairs") / F.sum("n_pairs").over(Window.partitionBy("category")),
    )


def compute_user_overlap(lists: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute ``n_shared`` (the number of users who reviewed both products) and the ``jaccard`` index per list entry.

    Each distinct pair is expanded to the users of its less reviewed product, then semi-joined to those of the other.
    This avoids expanding a popular product once for every list it appears in, and avoids a self-join on user alone.
    """
    cells = materialize(drop_null_ids(reviews).select(*CELL_KEYS).distinct())
    user_counts = materialize_for_reuse(count_reviews(cells, "product_id"))
    entries = materialize(_with_user_counts(lists, user_counts))
    pairs = (
        entries.filter(col("minor") != col("major"))
        .select("minor", "major", "n_minor")
        .distinct()
    )
    # Rows per join key: all of the product's cells, matched or not, plus the same number for each of its pairs.
    join_row_counts = user_counts.union(pairs.select("minor", "n_minor")).toDF(
        "minor", "n_rows"
    )
    candidate_users = skew_join(
        cells.toDF("user_id", "minor"), pairs, "minor", row_count=join_row_counts
    )
    shared_users = candidate_users.join(
        cells.toDF("user_id", "major"), ["user_id", "major"], "left_semi"
    )

    overlap = entries.join(
        shared_users.groupBy("minor", "major").count(), ["minor", "major"], "left"
    )
    n_shared = when(col("minor") == col("major"), col("n_minor")).otherwise(
        zeroifnull("count")
    )
    jaccard = try_divide(n_shared, col("n_minor") + col("n_major") - n_shared)
    return overlap.select(
        "product_id",
        "rank_no",
        "other_id",
        n_shared.alias("n_shared"),
        jaccard.alias("jaccard"),
    )


def _with_user_counts(lists: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Return non-null list entries with their less (``minor``) and more (``major``) reviewed products and user counts."""
    entries = list_entries(lists.select("product_id", "recommendations")).dropna(
        subset="other_id"
    )
    joined = entries.join(user_counts.toDF("product_id", "n_own"), "product_id", "left")
    joined = skew_join(
        joined,
        user_counts.toDF("other_id", "n_other"),
        "other_id",
        "left",
        costly_rows=True,
    )
    seed = struct(zeroifnull("n_own").alias("n"), col("product_id").alias("id"))
    neighbour = struct(zeroifnull("n_other").alias("n"), col("other_id").alias("id"))
    minor = least(seed, neighbour)
    major = greatest(seed, neighbour)
    pair_cols = {
        "minor": minor["id"],
        "n_minor": minor["n"],
        "major": major["id"],
        "n_major": major["n"],
    }
    return joined.withColumns(pair_cols).select(*entries.columns, *pair_cols)
