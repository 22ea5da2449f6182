"""Match URLs against allowlists and blocklists of any size.

Each rule is converted to a regex and indexed by its rarest literal token, an alphanumeric run that every matching
URL must contain. URLs are joined to this inverted index on their tokens, so only the candidate rules' regexes
are evaluated.

A ``site`` rule such as ``example.com/en/`` matches URLs on that host or its subdomains with that path prefix.
A ``pattern`` rule such as ``^casino^*.php`` matches anywhere in the host, path and query, case-insensitively;
``*`` matches any text, and ``^`` matches the start, the end, or one character other than an ASCII letter or digit.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from reviewloom.llm.tables import stored
from reviewloom.runtime.joins import skew_join

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
TOKEN_PATTERN = "[a-z0-9]+"
WHOLE_TOKEN_PATTERN = f"(?<![a-z0-9*]){TOKEN_PATTERN}(?![a-z0-9*])"
CATCH_ALL_TOKEN = ""
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Keywords and file names that indicate gambling, adult, drug, spam, advertising and login pages.
BLOCKLIST_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^pills^",
    "^viagra^",
    "^spam^",
    "^warez^",
    "^ads^",
    "^adserver^",
    "/wp-login.php^",
    ".exe^",
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(kind, verdict, rule)``. Read long lists with Spark instead."""
    rows = explode(
        lit([list(rule) for rule in rules]).cast("array<array<string>>")
    ).alias("row")
    return (
        spark.range(1, numPartitions=1)
        .select(rows)
        .select(*(col("row")[i] for i in range(3)))
        .toDF("kind", "verdict", "rule")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id, host, path, kind, rule, verdict`` for each page, including duplicates and null ids.

    ``rules`` has ``kind``, ``verdict`` and ``rule``; rows with a null in any of them are ignored. Precedence goes
    to site rules over pattern rules, then to the longest rule, then to ``block``. If no rule matches, kind and rule
    are null and the verdict is ``default``.

    The host follows the first ``://``, keeps any port, and has A-Z lowercased. A URL that is null or has no ``://``
    gets an empty host and path. URLs are never truncated. Other columns are ignored. If ``pages`` is empty, so is
    the result; if ``rules`` is empty, every page gets ``default``.
    """
    host, path, query = (
        regexp_extract(coalesce("url", lit("")), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    urls = pages.select(
        "page_id",
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    urls = urls.withColumn("address", concat("host", "path", "query"))
    url_tokens = urls.select(
        "address", explode(_tokens(col("address"), TOKEN_PATTERN)).alias("token")
    )

    candidates = skew_join(url_tokens, stored(index_rules(rules, url_tokens)), "token")
    precedence = struct(
        col("kind") == "site", length("rule"), "verdict", "rule", "kind"
    )
    best_matches = (
        candidates.filter(regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("by"))
    )
    verdict = coalesce("by.verdict", lit(default)).alias("verdict")
    # Use a sort-merge join, as matches grow with the pages. Both sides come straight from a shuffle, so AQE handles skew.
    urls_with_rules = urls.join(stored(best_matches).hint("merge"), "address", "left")
    return urls_with_rules.select(
        "page_id", "host", "path", "by.kind", "by.rule", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return ``kind, verdict, rule, regex, token``, indexing each rule by its token that occurs in the fewest URLs.

    Ties go to the longest token. A rule with no complete token uses the catch-all token, which every URL has.
    """
    rule = col("rule")
    is_site = col("kind") == "site"
    host = _ascii_lower(substring_index(rule, "/", 1))
    path = regexp_extract(rule, "(?s)/.*", 0)
    site_regex = concat(
        lit(r"\A(?:[^/?]*\.)?"),
        _escape_regex(host),
        lit("(?![^/?])"),
        _escape_regex(path),
    )
    wildcard_regex = replace(_escape_regex(rule), lit(r"\*"), lit(".*"))
    pattern_regex = concat(
        lit("(?is)"), replace(wildcard_regex, lit(r"\^"), lit(r"(?:\A|[^a-z0-9]|\z)"))
    )
    normalized_rule = when(is_site, concat(host, lit("^"), path)).otherwise(
        concat(lit("*"), rule)
    )
    rule_tokens = (
        rules.select("kind", "verdict", "rule")
        .dropna()
        .select(
            "*",
            when(is_site, site_regex).otherwise(pattern_regex).alias("regex"),
            explode(
                _tokens(concat(normalized_rule, lit("*")), WHOLE_TOKEN_PATTERN)
            ).alias("token"),
        )
    )
    rule_tokens = stored(rule_tokens)
    token_counts = stored(
        skew_join(url_tokens.select("token"), rule_tokens, "token", "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = struct(
        col("token") == CATCH_ALL_TOKEN, zeroifnull("count"), -length("token"), "token"
    )
    with_counts = rule_tokens.join(token_counts, "token", "left")
    return with_counts.groupBy("kind", "verdict", "rule", "regex").agg(
        min_by("token", sort_key).alias("token")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, UPPER_CASE, UPPER_CASE.lower())


def _tokens(text: Column, pattern: str) -> Column:
    return array_union(
        regexp_extract_all(_ascii_lower(text), lit(pattern), 0),
        array(lit(CATCH_ALL_TOKEN)),
    )


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
