import random

import numpy as np

from orderlens.llm import minhash_groups
from orderlens.llm.minhash_groups import alike_groups, band_keys
from tests.llm.rows import documents, odd_texts, prose, word


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected_groups(texts):
    """Smallest reachable document of each, from comparing all with all."""
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and group[i] != group[j] and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


def edited(rng, words, edits):
    """A copy with words changed, dropped or added."""
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.choice([0, 1, 1, 1])] = rng.choice([[], [word(rng)], [word(rng)]])
    return words


def check(spark, texts):
    sets, group = expected_groups(texts)
    rows = {r.doc_id: r for r in alike_groups(documents(spark, texts)).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == list(map(len, sets))
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())


def test_groups_equal_brute_force(spark):
    rng = random.Random(8)
    texts = odd_texts() + [prose(rng, rng.randint(1, 30)) for _ in range(40)]
    for _ in range(12):
        base = prose(rng, rng.randint(20, 120)).split()
        texts += [" ".join(edited(rng, base, rng.randint(0, 4))) for _ in range(8)]
    check(spark, texts + texts[-5:] + ["One TWO", "one\ttwo", "two one"])
    assert alike_groups(documents(spark, [])).count() == 0


def test_crowd_around_one_text_and_its_versions(spark):
    """Copies of copies and shortened ones: many are alike without being alike to the first text."""
    rng = random.Random(9)
    base = prose(rng, 150).split()
    versions = [base, edited(rng, base, 8), base[:120], edited(rng, base[:125], 6), base[20:]]
    texts = [" ".join(edited(rng, v, rng.randint(0, 7))) for v in versions for _ in range(60)]
    rng.shuffle(texts)
    check(spark, texts)


def test_bands_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(3)
    for size in (30, 3000):
        same = 0
        for _ in range(200):
            pool = np.unique(rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2))
            rng.shuffle(pool)
            x, y = np.sort(pool[: int(size * 0.9)]), np.sort(pool[int(size * 0.1) :])
            same += (band_keys(x, 100, 1) == band_keys(y, 100, 1)).mean()
        assert abs(same / 200 - 0.8) < 0.03


def test_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (None, "x"), (None, None)], "doc_id long, text string")
    found = {tuple(r) for r in alike_groups(docs).collect()}
    assert found == {(None, 1, 4, False), (4, 1, 4, True), (None, 1, None, True), (None, 0, None, True)}
