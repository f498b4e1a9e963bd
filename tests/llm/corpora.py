"""Small invented corpora for the tests, with the odd rows that every operator must take."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)
WORDS = "river stone Lamp été green walks über slowly under bridge 日本 while it rains and then stops again café".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "x", "42"]) for _ in range(n))


def texts(seed: int = 1, n: int = 60) -> list:
    """Invented texts with copies, shared lines, empty, blank, null and long ones."""
    rng = random.Random(seed)
    passage = sentence(rng, 40)
    made = [sentence(rng, rng.randint(1, 120)) for _ in range(n)]
    made = [t + ("\n  Shared Footer \n" if i % 4 == 0 else "\n") + sentence(rng, 5) for i, t in enumerate(made)]
    made += [made[3], made[3].replace(" ", "  "), made[3] + "\t", made[5], passage, sentence(rng, 9) + " " + passage]
    return made + ["", None, " \n\t ", "\n\n", "one", "Two words", "a" * 5000, "shared footer\n" * 300, sentence(rng, 30_000)]


def documents(spark, rows):
    """A documents table from texts, numbered from 1, or from whole (doc_id, text) pairs."""
    pairs = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows, 1)]
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in pairs], SCHEMA)
