"""Corpus operators on small made-up rows, odd ones included, against brute-force versions."""

import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rowtide.llm import (decontaminate, exact_duplicates, language, lines, mixture, near_duplicates, quality,
                         quotations, shards, toxicity)
from rowtide.llm.text_index import TextIndex

DDL = "doc_id long, text string, source string, row string, shard int"
WORDS = [f"w{i}" for i in range(400)]
LINE = "this line stands in many documents and is long"
# Made up for the test: nulls, empty texts, copies, a repeated row, a missing id, a long text, near copies.
ROWS = [
    (1, " ".join(WORDS[:60]), "a", "x", 1), (2, " ".join(WORDS[:59] + ["new"]), "a", None, 1),
    (3, " ".join(WORDS[:60]), "b", "x", None), (4, None, None, "x", 1), (5, "", "b", "x", 1), (5, "", "b", "x", 1),
    (None, "no id", "b", "x", 1), (6, " ".join(WORDS) * 200, "b", "x", 1), (7, "Only two", "", "x", 1),
    *[(10 + i, f"own {i}\n  {LINE.upper() if i % 2 else LINE} \nend", "c", "x", 1) for i in range(6)],
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DDL)


def test_shards_are_equal_and_gapless(spark, docs):
    got = shards.stratified_shards(docs, 4).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(ROWS) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.stratified_shards(docs.limit(0), 4).count() == 0


@pytest.mark.parametrize("weights", [
    {"a": 5, "b": 3, "c": 0.01}, {"a": 1}, {"big": 1 / 3} | {f"s{i}": 2 / 3 / 600 for i in range(600)}])
def test_every_source_stays_within_a_block_of_its_exact_weight(spark, weights):
    tree = mixture.merge_tree(spark.createDataFrame([(k, float(w)) for k, w in weights.items()], "queue string, weight double"))
    slots, total = 5000, sum(weights.values())
    order = [r.queue for r in tree.selectExpr("*", f"explode(sequence(0L, {slots}L)) as n").selectExpr(
        "queue", f"{mixture._MERGED.format(n='n')} as slot").filter(f"slot < {slots}").orderBy("slot").collect()]
    assert len(order) == slots
    block = mixture.BLOCK_BYTES / mixture.SLOT_BYTES
    for name, weight in weights.items():
        done = np.cumsum([queue == name for queue in order])
        assert np.abs(done - np.arange(1, slots + 1) * weight / total).max() < block


def test_mixing_keeps_every_row(spark, docs):
    assert sorted(map(str, mixture.in_mixed_order(docs).collect())) == sorted(map(str, docs.collect()))
    assert mixture.mix_sources(docs, {"a": 1.0}).filter("mix_slot is null").count() == len(ROWS) - 2
    assert mixture.in_mixed_order(docs.limit(0)).count() == 0


def test_shards_follow_the_target_weights(spark, monkeypatch):
    rows = spark.createDataFrame([(i, "x" * 9999, "ab"[i % 2]) for i in range(800)], "doc_id long, text string, source string")
    for share in (0.5, 0.8):
        monkeypatch.setattr(corpus_pipeline, "WEIGHTS", {"a": share, "b": 1 - share})
        mixed = corpus_pipeline.mixing(spark, rows, "")
        got = corpus_pipeline.sharding(spark, mixed, "").collect()
        places = sorted((r.slot, r.shard) for r in got)
        assert places == [(i // 8, i % 8) for i in range(800)] and set(got[0].asDict()) == {*rows.columns, "shard", "slot"}
        for shard in range(8):
            first = [r.source for r in got if r.shard == shard and r.slot < 50]
            assert abs(first.count("a") / 50 - share) < 0.08
    unweighted = shards.mixed_shards(mixture.mix_sources(rows, {"a": 1}), 8).collect()
    assert {r.source for r in unweighted if r.slot < 50} == {"a"} and len(unweighted) == 800


def test_mixed_shards_hold_equal_parts_of_each_source(spark):
    rows = spark.createDataFrame([(i, "x" * (i % 7 * 900), "aaab"[i % 4]) for i in range(803)], "doc_id long, text string, source string")
    got = shards.mixed_shards(mixture.mix_sources(rows, {"a": 0.4, "b": 0.6}), 8).collect()
    for chosen in ("a", "b", "ab"):
        sizes = [sum(r.shard == shard and r.source in chosen for r in got) for shard in range(8)]
        assert max(sizes) - min(sizes) <= 1 and min(sizes) > 0


def test_near_duplicates_keep_one_of_each_group(spark, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got[1] == (56, 1, True) and got[2] == (56, 1, False) and got[3] == (56, 1, False)
    assert got[4] == got[5][:1] + (4, True) == (0, 4, True) and got[None] == (1, None, True)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.filter("source is null or source <> 'c'").collect()) == [0, 1, 4, 5, 6, 7]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_parities_never_overstate_how_much_two_sets_differ():
    rng = np.random.default_rng(3)
    for size in (1, 50, 3000):
        a = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        b = np.unique(np.r_[a[: size // 2], rng.integers(0, 2**63, size // 3, dtype=np.uint64)])
        bits = sum(int(x).bit_count() for x in (near_duplicates.parities(a) ^ near_duplicates.parities(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_last_pass_proposes_every_link_of_a_crowded_bucket(spark):
    # Made-up texts: all share a passage, every tenth is a near copy of the one before.
    own = [[f"t{i - (i % 10 == 9)}-{k}" for k in range(15)] for i in range(60)]
    texts = [" ".join(WORDS[:40] + words[:-1] + [f"end{i}"]) for i, words in enumerate(own)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketches = near_duplicates.sketch(docs, 5)
    sets = near_duplicates._sets_of(docs, docs.select("doc_id"), 5)
    for buckets in (1, 6):  # one crowded bucket, or small ones of ten texts
        placed = sketches.selectExpr("doc_id", f"doc_id * {buckets} div 60 as band", "doc_id as component",
                                     "n_shingles", "parity", "80 as percent")
        pairs = {(r.a, r.b) for r in near_duplicates._remaining_pairs(placed, sets).collect()}
        assert pairs >= {(i, i - 1) for i in range(9, 60, 10)} and len(pairs) < 60


def test_a_passage_that_many_texts_share_hides_no_link(spark):
    # Each text is a shared passage and its own words; every tenth has a near copy.
    shared = " ".join(f"s{i}" for i in range(100))
    texts = [(i, f"{shared} " + " ".join(f"t{i}x{k}" for k in range(40))) for i in range(100)]
    texts += [(1000 + i, text + " more") for i, text in texts[::10]]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert got == {i: i % 1000 for i, _ in texts}


def test_exact_duplicates_split_buckets_and_keep_the_smallest_id(spark, docs):
    for entries in (1, 100):
        got = {(r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates.exact_duplicates(docs, entries).collect()}
        assert {(3, 1, 2), (1, 1, 2), (4, 4, 3), (5, 4, 3), (None, None, 1)} <= got


def test_repeated_lines_stay_in_the_last_document_only(spark, docs):
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert [got[10 + i].n_dropped for i in range(6)] == [1] * 5 + [0]
    assert got[10].kept_text == "own 0\nend" and got[15].n_lines == 3
    assert (got[4].n_lines, got[4].kept_text) == (1, "")
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_text_index_finds_what_a_scan_finds():
    rng = np.random.default_rng(1)
    codes = np.r_[rng.integers(0, 4, 500), 0]
    phrases = np.unique(rng.integers(1, 4, (40, 3)), axis=0)
    found = sorted(zip(*map(np.ndarray.tolist, TextIndex(codes).find(phrases, np.full(len(phrases), 3))), strict=True))
    assert found == [(p, i) for p in range(len(phrases)) for i in range(499) if (codes[i:i + 3] == phrases[p]).all()]


def test_benchmark_words_are_counted_in_any_number_of_blocks(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:25])), (2, "only TWO!"), (3, None), (4, " ".join(WORDS[20:34]))],
                                  "item_id long, text string")
    for words in (10**6, 1):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", words)
        found = decontaminate.benchmark_overlap(docs, items).select(
            "row.doc_id", "n_words", decontaminate.hit_words().alias("hit"), "items").collect()
        got = {r.doc_id: (r.n_words, r.hit, r["items"]) for r in found}
        assert got[1] == (60, 29, ["1", "4"]) and got[7] == (2, 2, ["2"]) and got[4] == (0, 0, [])
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and {1, 2, 3, 7}.isdisjoint(r.doc_id for r in kept.collect())


def test_toxicity_learns_an_insult_and_its_variants():
    # The insults and sentences are made up for the test.
    rng = np.random.default_rng(2)
    plain = ["river", "table", "window", "garden", "letter", "number", "summer", "corner", "paper", "silver"]
    texts = [" ".join(rng.choice(plain, 12)) + (" grumblefink" if i % 3 == 0 else "") for i in range(300)]
    model = toxicity.train_toxicity(pa.array(texts, pa.large_string()), np.array([int(i % 3 == 0) for i in range(300)]))
    score = model.score(pa.array(["you grumblefink", "g r u m b l e f i n k", "you grumble-fiink", "a summer garden", "",
                                  None], pa.large_string()))
    assert (score[:3] > 0.5).all() and (score[3:] < 0.5).all()


@pytest.mark.parametrize("insult, variant", [("грубиянище", "ГРУБИЯНИИЩЕ"), ("βλακομούτρης", "βλακομουτρης")])
def test_toxicity_learns_insults_in_other_scripts(insult, variant):
    # The insults and sentences are made up for the test.
    rng = np.random.default_rng(2)
    plain = ["река", "столик", "окошко", "садовник", "письмо", "νερό", "παράθυρο", "τραπέζι", "γράμμα", "κήπος"]
    texts = [" ".join(rng.choice(plain, 12)) + (f" {insult}" if i % 3 == 0 else "") for i in range(300)]
    model = toxicity.train_toxicity(pa.array(texts, pa.large_string()), np.array([int(i % 3 == 0) for i in range(300)]))
    score = model.score(pa.array([insult, variant, "садовник письмо", "κήπος νερό"], pa.large_string()))
    assert (score[:2] > 0.5).all() and (score[2:] < 0.5).all()


def test_scores_without_labels_are_defined(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.drop_toxic(docs, labels).count() == len(ROWS)
    assert {r.score for r in quality.quality_scores(docs, labels).collect()} == {0.5}


def test_languages_of_unlike_texts_are_told_apart():
    model = language.learn_languages({"one": "the house and the garden of the king " * 9,
                                      "two": "das haus und der garten des koenigs " * 9})
    names, lead = language.predict_languages(model, pa.array(["The garden of the house", "Der Garten und das Haus", "12 !",
                                                              None]))
    assert names == ["one", "two", "und", "und"] and (lead >= 0).all() and (lead <= 1).all()


def test_quoted_messages_are_linked_to_what_they_quote(spark):
    # Messages made up for the test.
    mails = [(1, "Shall we meet?"), (2, "Yes, at noon.\n> Shall we meet?"),
             (3, "Fine.\n> Yes,  at noon.\n> > Shall we meet?"), (4, "Hello"), (5, "What?\n> never written"), (6, None)]
    rows = spark.createDataFrame([(i, i, t) for i, t in mails], "message_id long, sent long, text string")
    got = {r.message_id: (r.conversation_id, r.depth, r.reply_to, r.text) for r in quotations.link_quotations(rows).collect()}
    assert got == {1: (1, 0, None, "Shall we meet?"), 2: (1, 1, 1, "Yes, at noon."), 3: (1, 2, 2, "Fine."),
                   4: (4, 0, None, "Hello"), 5: (5, 0, None, "What?"), 6: (6, 0, None, "")}


def test_answers_between_quoted_paragraphs_are_linked(spark):
    # Messages made up for the test: answers after each paragraph, and one in the middle of a paragraph.
    mails = [(1, "Where do we\nmeet?\n\nWho brings the map?"), (2, "> Where do we\n> meet?\nAt the gate.\n> Who brings the map?\nI do."),
             (3, "> At the gate.\nWhich one?\n> I do."), (4, "> Where do we\nWe?\n> meet?")]
    rows = spark.createDataFrame([(i, i, t) for i, t in mails], "message_id long, sent long, text string")
    got = {r.message_id: (r.conversation_id, r.reply_to) for r in quotations.link_quotations(rows).collect()}
    assert got == {1: (1, None), 2: (1, 1), 3: (1, 2), 4: (1, 1)}


def test_word_statistics_match_a_plain_count():
    texts = ["One two two", "", None, "a | b\na | b\n1"]
    got = quality.text_statistics(pa.array(texts, pa.large_string()))
    assert np.allclose(np.expm1(got[:, 0]), [len(re.findall(r"\S+", t or "")) for t in texts])
    assert np.isclose(got[0, 3], 1 / 3) and np.isclose(got[3, 7], 1 / 3)
