"""Small document tables for the operator tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, ids string, start int, length int"


def word(rng: random.Random) -> str:
    return "".join(rng.choice(["ta", "ro", "mi", "ken", "sol", "é", "ß"]) for _ in range(rng.randint(1, 4)))


def prose(rng: random.Random, n: int) -> str:
    return " ".join(word(rng) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty, white space of all kinds, signs, special tokens' own text, and long texts."""
    rng = random.Random(1)
    alphabet = "ab é'sS1 \t\n\r\x85\xa0\x1c\u2003\u3000,.!▁ﬁ\u0301Σσ漢🙂\x00<|"
    noise = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(200)]
    long = [prose(rng, 6000), "x" * 30_000, "so " * 5000]
    return [None, "", " ", "  \n", "a<|endoftext|> b  <|endoftext|>", *noise, *long, long[0]]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """The texts with ids from 0, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in enumerate(texts)], DOCUMENTS)
