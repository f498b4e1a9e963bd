import random

import numpy as np
from pyspark.sql import functions as F

from shelfwise.llm.quality import FactorisationMachine, features, fit, quality_scores

from .corpora import documents, sentence


def test_learns_to_tell_noise_from_prose(spark):
    rng = random.Random(6)
    rows = [(sentence(rng, rng.randint(20, 150)).capitalize() + ".", 1) for _ in range(300)]
    rows += [(" | ".join(sentence(rng, 1) + "$$$" for _ in range(rng.randint(20, 150))), 0) for _ in range(100)]
    rng.shuffle(rows)
    docs = documents(spark, [t for t, _ in rows] + ["", None])
    labels = spark.createDataFrame([(i, q) for i, (_, q) in enumerate(rows, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality_scores(docs, labels).collect()}
    assert len(found) == len(rows) + 2 and all(0 <= r.score <= 1 for r in found.values())
    held = [(found[i].predicted, q) for i, (_, q) in enumerate(rows, 1) if found[i].held_out]
    assert len(held) > 50 and sum(p == q for p, q in held) >= 0.95 * len(held)


def test_held_out_labels_change_nothing(spark):
    docs = documents(spark, [f"text number {i} here" for i in range(60)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    other = labels.withColumn("quality", F.when(held, 1 - F.col("quality")).otherwise(F.col("quality")))
    first, second = (sorted(map(tuple, quality_scores(docs, x).collect())) for x in (labels, other))
    assert first == second


def test_pairs_cost_linear_time_but_equal_their_sum():
    at, values = features("some words and some more", 24.0)
    model = fit([(at, values)] * 8, np.array([1.0, 0.0] * 4), epochs=2)
    assert isinstance(model, FactorisationMachine)
    slow = sum(float(model.linear[i]) * v for i, v in zip(at, values))
    for i in range(len(at)):
        for j in range(i):
            slow += float(model.factors[at[i]] @ model.factors[at[j]]) * values[i] * values[j]
    fast = model.margins(at, values, np.zeros(1, int))[0][0]
    assert abs(slow - fast) < 1e-4


def test_no_labels_and_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_scores(documents(spark, [(None, "a"), (1, None)]), labels).collect()
    assert len(found) == 2 and all(abs(r.score - 0.5) < 0.1 and r.held_out is not None for r in found)
    assert quality_scores(documents(spark, []), labels).count() == 0
