"""Small test tables covering edge cases. All reviews, IDs, requests and malformed records are synthetic."""

import itertools
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from reviewloom.functions.categories import ALLOWED_CATEGORIES
from reviewloom.sources.tables import SCHEMAS
from tests.helpers import frame

HOT_PRODUCT = "B00RDR2E9B"
PRODUCTS = [HOT_PRODUCT, HOT_PRODUCT.lower(), *(f"B00P{i:02}" for i in range(18))]
RARE_PRODUCTS = [
    "B00P01 ",
    "0123456789",
    "",
    "B00É",
    "B00𐐨",
    "B00Ｘ",
    *(f"B00R{i:02}" for i in range(12)),
]
USERS = [f"U{i:02}" for i in range(45)]
TOPICS = dict(
    zip(
        ALLOWED_CATEGORIES,
        ("crib bib nap", "serum crème skin", "nuts cereal maté", "leash dog kibble"),
    )
)
COMMON_WORDS = "the and DON'T good bad 5mg m² a_b x naïve ХОРОШО 𐐀𐐁 ＸＬ 好用 café <br/> 🙂 1½".split()
SCORES = ["5.0", "4.0", "3.0", "2.0", "1.0"] * 8 + [
    " 4.0 ",
    "3.7",
    "NaN",
    "Infinity",
    "-2",
    "n/a",
    "4,5",
    "",
]
VOTES = [
    "0/0",
    "2/3",
    "1/1",
    "3/2",
    "1/",
    "/",
    "1/2/3",
    " 1/2",
    "1234567890/1234567890",
    "007/9",
    "٣/٤",
]
PATHS = [
    "  Pet Supplies, Dogs, Toys, Chew Toys",
    "  PET SUPPLIES, Dogs, Toys",
    "  Grocery & Gourmet Food",
    "\tBeauty, Crème Care ",
    "  Baby Products, Gifts, B00 Series",
    "  Baby Products, , 4 & Up",
]
START_TIME = datetime(2023, 5, 8, tzinfo=UTC)


def record(
    product="B00A",
    title="Rope Toy",
    user="U1",
    votes="2/3",
    score="4.0",
    text="Fine",
    time=1,
) -> str:
    """Build a well-formed raw review record."""
    return (
        f"product/productId: {product}\nproduct/title: {title}\nproduct/price: 4.99\nreview/userId: {user}\n"
        f"review/profileName: Sam\nreview/helpfulness: {votes}\nreview/score: {score}\nreview/time: {time}\n"
        f"review/summary: Fine\nreview/text: {text}"
    )


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "reviews": _generate_reviews(rng),
        "review_dump": _generate_review_dump(rng),
        "taxonomy_dump": _generate_taxonomy_dump(rng),
        "baskets": [
            (i, rng.choice(["c1", "guest", None]), _random_basket(rng))
            for i in range(150)
        ]
        + [(-1, "c1", None)],
        "basket_requests": _generate_requests(rng, _generate_basket_payloads(rng)),
        "text_requests": _generate_requests(rng, _generate_text_payloads(rng)),
        "stop_words": [("the",), ("and",), ("don",), ("don't",), ("the",)],
        **_generate_model_tables(rng),
    }


def write(spark: SparkSession, output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a directory of two Parquet files. Omitted tables are written with no rows."""
    for name, ddl in SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in (0, 1):
            df = frame(spark, tables.get(name, [])[part::2], ddl)
            pq.write_table(
                df.toArrow(), output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def _random_product(rng: random.Random) -> str:
    return rng.choice([HOT_PRODUCT] * 9 + PRODUCTS + [rng.choice(RARE_PRODUCTS)] * 2)


def _random_user(rng: random.Random) -> str:
    return rng.choice(
        ["unknown"] * 4 + [rng.choice(USERS)] * 7 + [f"V{rng.randrange(40)}"]
    )


def _random_text(rng: random.Random, label: str | None = None) -> str:
    topic_words = TOPICS[
        label if label and rng.random() < 0.8 else rng.choice(ALLOWED_CATEGORIES)
    ].split()
    words = (
        topic_words * 4 + COMMON_WORDS + [f"rare{rng.randrange(400)}" for _ in range(4)]
    )
    return rng.choice([" ", ", ", "\t", ": "]).join(
        rng.choices(words, k=rng.choice([0, 1, 3, 6, 12]))
    )


def _generate_reviews(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1400):
        label = rng.choice(ALLOWED_CATEGORIES)
        title = rng.choice(["Toy", "toy", "Toy "])
        values = (
            _random_product(rng),
            title,
            _random_user(rng),
            rng.choice(VOTES),
            rng.choice(SCORES),
            _random_text(rng, label),
            label,
        )
        rows.append(tuple(None if rng.random() < 0.03 else value for value in values))
    rows += (
        rng.choices(rows, k=80)
        + [(None,) * 7] * 2
        + [("B00N", None, None, "1/2\n", None, "odd one", "Beauty")]
    )
    return [(3 * i - 100, *row) for i, row in enumerate(rows)]


def _generate_review_dump(rng: random.Random) -> list[tuple]:
    texts = [
        record(
            _random_product(rng),
            rng.choice(["Toy", "Toy: Large", ""]),
            _random_user(rng),
            "1/2",
            rng.choice(SCORES),
            _random_text(rng),
        )
        for _ in range(1300)
    ]
    valid = record(HOT_PRODUCT, text="a lone \r stays")
    texts += rng.choices(texts, k=60) + [
        valid,
        record(HOT_PRODUCT, text="a lone \r stays", time=2),
        f"{valid}\nmore",
    ]
    texts += [
        "stub",
        "stub",
        valid.rpartition("\n")[0],
        valid.replace("price: ", ""),
        f"extra: line\n{valid}",
    ]
    texts += [
        valid.replace("score: ", "score:").replace("text: ", ""),
        valid.replace("productId: ", ""),
    ]
    rng.shuffle(texts)
    file_names = ["Baby_0.txt", "Baby_1.txt", "Pets_0 (crlf).txt", "Pets_1+[a].txt"]
    rows = []
    for i, text in enumerate(texts):
        name = rng.choice(file_names)
        rows.append(
            (
                7 * i,
                name[:4],
                name,
                text.replace("\n", "\r\n") if "crlf" in name else text,
            )
        )
    return rows


def _generate_taxonomy_dump(rng: random.Random) -> list[tuple]:
    line_ids = itertools.accumulate(
        (rng.choice([1, 1, 2, 30_000, 200_000]) for _ in itertools.count()),
        initial=-500,
    )
    rows = []
    products_by_file = {
        "tree_0.txt": PRODUCTS + RARE_PRODUCTS[:4],
        "tree_1.txt": PRODUCTS[:6] + RARE_PRODUCTS[6:],
    }
    for name, products in products_by_file.items():
        lines = ["  Beauty, Without Owner"]
        for product in products:
            paths = (
                PATHS
                if product in PRODUCTS
                else ["", " \t", "  Books, Cooking", *PATHS[:2]]
            )
            lines += [
                product,
                *rng.choices(
                    paths, k=rng.choice([1, 2, 7] if product in PRODUCTS else [0, 1, 3])
                ),
            ]
        rows += [
            (next(line_ids), name, line.encode("latin-1"))
            for line in [*lines, "B00LAST"]
        ]
    return rng.sample(rows, len(rows))


def _random_basket(rng: random.Random) -> list[str | None]:
    return [
        None if rng.random() < 0.1 else _random_product(rng)
        for _ in range(rng.choice([0, 1, 2, 3, 8]))
    ]


def _generate_basket_payloads(rng: random.Random) -> list[str | None]:
    customers = ["c1", 7, "", False, {"id": 1}, None]
    valid = [
        json.dumps(
            {
                "inputs": {
                    "basket": _random_basket(rng),
                    "customer_id": rng.choice(customers),
                }
            }
        )
        for _ in range(90)
    ]
    return valid + [
        *(
            None,
            "",
            "null",
            "[]",
            valid[0][:-3],
            f"{valid[0]} trailing",
            f"[{valid[0]}]",
            valid[0].replace('"', "'"),
        ),
        '{"inputs": {"customer_id": 1, "basket": "B00P01"}}',
        '{"inputs": {"customer_id": 1, "Basket": ["B00P01"]}}',
        '{"x": [1], "inputs":\n {"customer_id": 1, "basket": ["B00P\\u00301", 5]}}',
    ]


def _generate_text_payloads(rng: random.Random) -> list[str | None]:
    valid = [
        json.dumps({"inputs": [_random_text(rng) for _ in range(rng.randrange(4))]})
        for _ in range(40)
    ]
    return valid + [
        *(
            None,
            "",
            '{"inputs": "dog"}',
            '{"Inputs": ["dog"]}',
            '{"inputs": ["dog"]}}',
            "{'inputs': ['dog']}",
        ),
        '{"inputs": [null, 12345, true, {"dog": "leash"}, ["nuts"], ""], "client": "app"}',
    ]


def _generate_requests(rng: random.Random, payloads: list[str | None]) -> list[tuple]:
    rows = [
        (i, START_TIME + timedelta(minutes=30 * rng.randrange(300)), payload)
        for i, payload in enumerate(payloads)
    ]
    return rows + rng.choices(rows, k=12)


def _generate_model_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def days_after_start(days: float) -> datetime:
        return START_TIME + timedelta(days=days)

    labels_by_version = {
        1: ALLOWED_CATEGORIES[:2],
        3: (*ALLOWED_CATEGORIES, "Toys"),
        4: ALLOWED_CATEGORIES,
        8: (*ALLOWED_CATEGORIES[1:], "é"),
    }
    vocabulary = [
        *" ".join(TOPICS.values()).split(),
        "the",
        "m²",
        "𐐨𐐩",
        "ｘｌ",
        "хорошо",
        "rare1",
    ]
    return {
        "model_versions": [
            (1, "classifier", days_after_start(-9), "a/b c", "7", "abc", "t1"),
            (2, "recommender", days_after_start(1), "a/b c", "8", None, "t2"),
            (3, "classifier", days_after_start(1), "other", "7", "abc", "t3"),
            (4, "classifier", days_after_start(2), "a/b c", None, "def", None),
            (5, "recommender", days_after_start(4.5), "..", "8", "def", "t5"),
            (6, "recommender", days_after_start(4.5), "..", "8", "def", "t6"),
            (0, "recommender", days_after_start(4.75), "no lists", "8", "def", "t0"),
            (7, "recommender", days_after_start(3), None, None, None, None),
            (8, "classifier", days_after_start(5), None, None, None, None),
        ],
        "recommender_lists": [
            (
                version,
                product,
                _random_basket(random.Random(f"{product}{version * (i % 3)}"))[
                    :: 1 - 2 * (version * i % 2)
                ],
            )
            for version in (2, 5, 6, 7)
            for i, product in enumerate(PRODUCTS + RARE_PRODUCTS[:8])
            if product == HOT_PRODUCT or rng.random() < 0.8
        ],
        "classifier_terms": [
            (version, term, 1 + 5 * rng.random(), [rng.gauss(0, 2) for _ in labels])
            for version, labels in labels_by_version.items()
            for term in rng.sample(vocabulary, 15)
        ],
        "classifier_classes": [
            (version, label, 0.25 if version == 8 else rng.random())
            for version, labels in labels_by_version.items()
            for label in reversed(labels)
        ],
    }
