import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm.components import connected_components
from orderlens.llm.importance_resampling import kth_largest, resample
from orderlens.llm.repeated_passages import remove_repeated_passages
from orderlens.llm.simhash_groups import close_pairs, keep_one_per_group, near_duplicate_groups
from orderlens.llm.toxicity import toxicity_scores
from tests.llm.rows import documents, odd_texts, prose


def components_of(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                high, low = sorted((find(a), find(b)), reverse=True)
                root[high] = low
    return {n: find(n) for n in nodes}


def test_crowded_fingerprints_link_exactly(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(4)]
    # a crowd near one fingerprint, chains of two-bit steps, and strangers
    prints = {centres[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    step = centres[1]
    for _ in range(30):
        step ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
        prints.add(step)
    prints |= {rng.getrandbits(64) for _ in range(50)} | {0, 3, 7}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    found = {r.node: r.root for r in connected_components(close_pairs(table)).collect()}
    expected = components_of(signed, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {p: found.get(p, p) for p in signed} == expected


def test_fingerprints_follow_their_definition(spark):
    texts = odd_texts() + ["One two THREE four", "one\ttwo three\x0bfour"]
    rows = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lower = re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
        words = re.findall(rb"[^\x20\x09-\x0D]+", lower)
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert rows[i].fingerprint == f"{bits:016x}"
    assert rows[len(texts) - 1].component_id == rows[len(texts) - 2].component_id == len(texts) - 2
    kept = keep_one_per_group(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in rows.values()}
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_near_duplicates_do_not_pass_through_the_driver(spark):
    rng = random.Random(8)
    texts = [prose(rng, 12) for _ in range(3000)]
    limits = {"spark.sql.autoBroadcastJoinThreshold": "200k", "spark.sql.maxBroadcastTableSize": "4m"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        groups = near_duplicate_groups(documents(spark, [*texts, *texts[:9]]))
        assert groups.where("doc_id <> component_id").count() == 9
        kept = keep_one_per_group(documents(spark, [*texts, *texts[:9]]))
        assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == 3000
        assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "200k"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(4)
    shared, loop = prose(rng, 60), "abc" * 200
    texts = [prose(rng, rng.randint(0, 200)) for _ in range(40)]
    texts = [t[:k] + shared[rng.randrange(9) :] + t[k:] if i % 3 else t for i, t in enumerate(texts) for k in [len(t) // 2]]
    texts += [None, "", loop, texts[1], texts[1], "é" * 150, prose(rng, 4000)]
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i : i + 200]] = seen.get(d[i : i + 200], 0) + 1
    got = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    for n, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        assert bytes(got[n].kept) == np.frombuffer(d, np.uint8)[~gone].tobytes()
        assert (got[n].n_bytes, got[n].n_removed) == (len(d), gone.sum())
        assert got[n].n_spans == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def labelled(spark, n=900):
    """Made-up prose; every seventh text is shouted junk, every fifth of the others holds an insult."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(n):
        text = prose(rng, rng.randint(20, 120))
        junk, toxic = i % 7 == 0, i % 7 != 0 and i % 5 == 0
        if junk:
            text = text.upper().replace(" ", "!! ")
        if toxic:
            text = text.replace(" ", " you blockhead ", 1)
        texts.append(text)
        labels.append((i, int(not junk), int(toxic)))
    labels = labels[: n // 2] + [(None, 1, 1), (3, None, None)]
    return documents(spark, [*texts, None, ""]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_resampling_keeps_good_documents(spark):
    docs, labels = labelled(spark)
    kept = {r.doc_id for r in resample(docs, labels).collect()}
    assert kept == {i for i in range(902) if i % 7 or i >= 900}
    assert resample(docs, labels.limit(0)).count() == 902
    assert resample(docs.limit(0), labels).count() == 0


def test_kth_largest_value_is_exact(spark):
    values = [float(x) for x in np.random.default_rng(1).normal(size=3000)] + [0.5] * 50
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 700, 3050):
        assert kth_largest(table, "v", k) == sorted(values)[-k]


def test_toxicity_on_texts_it_has_not_seen(spark):
    docs, labels = labelled(spark)
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, labels).collect()}
    right = [(scores[i] >= 0.3) == (i % 7 != 0 and i % 5 == 0) for i in range(450, 900)]
    assert np.mean(right) > 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 902
    assert toxicity_scores(docs, labels.where(F.col("toxic") == 0)).where("score = 0").count() == 902
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_columns_of_any_name_and_few_labels(spark):
    """Columns named like those that the models add, and labels that leave a part of the learning empty."""
    docs, labels = labelled(spark, 300)
    taken = ["good", "prediction", "features", "probability", "rawPrediction", "chance", "row", "toxic", "text "]
    docs = docs.select("doc_id", "text", *(F.lit(i).alias(c) for i, c in enumerate(taken)))
    for found in (toxicity_scores(docs, labels), resample(docs, labels).drop("log_weight", "draw")):
        assert found.columns[: len(docs.columns)] == docs.columns
        assert {tuple(r)[2:11] for r in found.collect()} == {tuple(range(9))}
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10))
    scores = toxicity_scores(docs, labels.where(part < 8)).select("score").distinct().collect()
    assert len(scores) > 1 and all(0 <= s.score <= 1 for s in scores)


def test_pipeline_stages_take_and_return_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd_dir)
        assert left.columns == docs.columns, name
        assert left.count() <= docs.count()
    placed = corpus_pipeline.run(spark, odd_dir)
    assert placed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
