import pytest
from pyspark.sql.functions import col, format_string, lit

from reviewloom.llm import queries
from reviewloom.llm.queries_sql import URL_VERDICTS_SQL
from reviewloom.llm.url_filter import index_rules, apply_url_rules, create_rule_table
from tests.helpers import assert_matches_sql, assert_rows, frame, sample_dir
from tests.llm.corpora import documents

SCHEMA = "page_id long, url string"
RULES = [
    *queries.SITE_RULES,
    ("site", "block", "Bare.example"),
    ("site", "block", "tie.example/"),
    ("site", "allow", "tie.example/"),
    ("site", "block", "odd.example/a+b(*"),
    ("pattern", "block", "^casino^"),
    ("pattern", "allow", "^casino^*history"),
    ("pattern", "block", "trac"),
    ("pattern", "block", None),
]
CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/casino", "", "", None, "allow"),
    ("http://EXAMPLE.com/en/1?x#y", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://example.org/x.net/es/", "example.org", "/x.net/es/", None, "allow"),
    (
        "http://example.org/?to=http://example.net/es/",
        "example.org",
        "/",
        None,
        "allow",
    ),
    ("x://É\n.NET/fr/\n", "É\n.net", "/fr/\n", "net/fr/", "block"),
    ("://net/es/" + "a/" * 50_000, "net", "/es/" + "a/" * 50_000, "net/es/", "block"),
    ("http://casino.example.com/", "casino.example.com", "/", "com/", "allow"),
    ("http://bare.example", "bare.example", "", "Bare.example", "block"),
    ("http://bare.examples/", "bare.examples", "/", None, "allow"),
    ("http://tie.example/", "tie.example", "/", "tie.example/", "block"),
    (
        "http://odd.example/a+b(*c",
        "odd.example",
        "/a+b(*c",
        "odd.example/a+b(*",
        "block",
    ),
    ("http://odd.example/aab(c", "odd.example", "/aab(c", None, "allow"),
    ("http://example.org/?q=CASINO", "example.org", "/", "^casino^", "block"),
    ("http://example.org/#casino", "example.org", "/", None, "allow"),
    ("http://example.org/casinos", "example.org", "/casinos", None, "allow"),
    (
        "http://casino.example/prehistory",
        "casino.example",
        "/prehistory",
        "^casino^*history",
        "allow",
    ),
    ("http://example.org/retracted", "example.org", "/retracted", "trac", "block"),
]


@pytest.mark.parametrize("joins", ["spark", "no_broadcast_joins"])
def test_applies_rules_to_edge_case_urls(spark, request, joins):
    request.getfixturevalue(joins)
    cases = [*enumerate(CASES), (2, CASES[2]), (None, CASES[3])]
    pages = documents(spark, [(page_id, case[0]) for page_id, case in cases], SCHEMA)
    verdicts = apply_url_rules(pages, create_rule_table(spark, RULES)).drop("kind")
    assert_rows(verdicts, [(page_id, *case[1:]) for page_id, case in cases])


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens = frame(
        spark,
        [(token,) for token in ["com"] * 9 + ["example"] * 5 + ["en"] * 2],
        "token string",
    )
    rules = ["example.com/en/", "example.com/en", "com/"]
    patterns = ["^example^*^rare^", "ads^com^ban", "trac"]
    table = create_rule_table(
        spark,
        [
            *(("site", "block", r) for r in rules),
            *(("pattern", "block", p) for p in patterns),
        ],
    )
    expected = zip(rules + patterns, ["en", "example", "com", "rare", "com", ""])
    assert_rows(index_rules(table, tokens).select("rule", "token"), expected)


def test_large_rule_table(spark):
    rule = format_string("site%d.example.com/", col("id") * 2).alias("rule")
    rules = spark.range(20_000).select(
        lit("site").alias("kind"), lit("block").alias("verdict"), rule
    )
    pages = frame(
        spark, [(n, f"https://m.site{n}.example.com/") for n in range(500)], SCHEMA
    )
    expected = [(n, "allow" if n % 2 else "block") for n in range(500)]
    assert_rows(apply_url_rules(pages, rules).select("page_id", "verdict"), expected)


def test_empty_tables(spark):
    assert apply_url_rules(
        documents(spark, [], SCHEMA), create_rule_table(spark, RULES)
    ).isEmpty()
    verdicts = apply_url_rules(
        documents(spark, [(1, "a://b/c")], SCHEMA),
        create_rule_table(spark, []),
        default="block",
    )
    assert_rows(verdicts, [(1, "b", "/c", None, None, "block")])


def test_report_matches_sql(spark):
    data_dir = sample_dir("sf0.1")
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), data_dir, URL_VERDICTS_SQL
    )
