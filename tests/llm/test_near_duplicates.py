"""Near duplicates against a comparison of all pairs of texts. All texts are made up."""

import random
import re

import pytest

from rowtide.llm.near_duplicates import _sets_of, near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}


@pytest.mark.parametrize("width", [4, 5])
def test_groups_match_a_comparison_of_all_pairs(spark, width):
    rng = random.Random(width)
    texts = [None, "", "Two words", "two  WORDS", "one"]
    for i in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 120))]
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 1, 2, 8])):  # copies that drift away from each other
            words = [w if rng.random() > 0.02 else f"n{rng.randrange(3000)}" for w in words]
            texts.append("\n".join(words) if rng.random() < 0.3 else " ".join(words))
    sets = [shingles(text, width) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert len(set(group)) < len(texts) - 20


def test_texts_are_picked_without_a_shuffle(spark):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(500)] + [(None, "no id")], "doc_id long, text string")
    wanted = [0, 7, 499]
    sets = _sets_of(docs, spark.createDataFrame([(i,) for i in wanted], "doc_id long"), 2)
    assert "Exchange" not in sets._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id: len(r.shingles) for r in sets.collect()} == dict.fromkeys(wanted, 2)
