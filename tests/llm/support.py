"""Small test corpora. All text is synthetic, and any corruption is intentional."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsieve.session import create_literal_df

# Intermediate and output column names that may collide with input columns.
CLASHING_NAMES = [
    "key",
    "row",
    "score",
    "words",
    "fingerprint",
    "kept",
    "block",
    "label",
    "a.b",
]

_SYLLABLES = "ka lo mi ren tus ver dan pho sil gu".split()
_FUNCTION_WORDS = "the of and to in is".split()


def generate_prose(seed: int, num_words: int = 60) -> str:
    """Generate sentences of synthetic words, different for each seed."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        return f"{word}." if position % 12 == 0 or position == num_words else word

    return " ".join(map(generate_word, range(1, num_words + 1)))


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\v\f "),
    (903, "one"),
    (
        904,
        "Ünï İ ß ΟΔΟΣ 📦📦 門\u00a0x\u2028y \x00\x1f e\u0301 \u0301 \ufeff▁ it's <|endoftext|>",
    ),
    (905, generate_prose(905, 30_000)),
    (906, "x" * 20_000),
    (907, generate_prose(907)),
    (907, generate_prose(907)),
    (907, generate_prose(908)),
    (None, generate_prose(909)),
    (None, None),
    (-(2**63), generate_prose(910)),
    (2**63 - 1, generate_prose(910)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of doc_id, text, `extra_ddl` and `CLASHING_NAMES` columns."""
    df = create_literal_df(
        spark, rows, f"doc_id bigint, text string{extra_ddl}"
    ).repartition(3)
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_NAMES])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
