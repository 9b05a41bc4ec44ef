"""Cases that once went wrong: large alphabets, leading line ends, repeated message ids, map columns. All rows are made up."""

import random

import numpy as np
import pyarrow as pa

from rowtide.llm import language, mixture, quality, quotations, shards


def test_languages_with_thousands_of_characters_are_told_apart():
    rng = random.Random(1)
    scripts = {name: [chr(c) for c in range(first, first + 3000)] for name, first in (("one", 0x4E00), ("two", 0xAC00))}
    words = {name: ["".join(rng.choices(letters, k=3)) for _ in range(3000)] for name, letters in scripts.items()}

    def text(name, size):
        return " ".join(rng.choices(words[name], k=size))

    model = language.learn_languages({name: text(name, 5000) for name in words})
    wanted = [name for name in words for _ in range(50)]
    names, _ = language.predict_languages(model, pa.array([text(name, 6) for name in wanted]))
    assert names == wanted


def test_phrases_are_the_longest_pieces_of_the_sample():
    rng = random.Random(2)
    sample = "".join(rng.choices("abc", k=60))
    model = language.learn_languages({"one": sample})
    parser = model.parsers[0]
    for _ in range(200):
        text = "".join(rng.choices("abcx", k=30))
        state, begun = 0, 1
        for code in model.codes[[ord(c) for c in text]]:
            place = parser.base[state] + code
            move = parser.target[place] if parser.owner[place] == state else parser.restart[code]
            begun, state = begun + (move & 1), move >> 1
        phrases, at = 1, 0
        for i in range(len(text)):
            if text[at:i + 1] not in sample:
                phrases, at = phrases + 1, i if text[i] in sample else i + 1
        assert begun == phrases


def test_a_text_is_scored_by_itself():
    texts = ["\n\n| a\nb", None, "\n", "One, two.\n\n", "\n\n\nlast"]
    together = quality.text_statistics(pa.array(texts, pa.large_string()))
    alone = np.concatenate([quality.text_statistics(pa.array([text], pa.large_string())) for text in texts])
    assert np.array_equal(together, alone)


def test_a_repeated_message_id_makes_no_circle(spark):
    mails = [(1, 1, "First words"), (1, 9, "> Second words"), (2, 5, "Second words\n> First words"), (1, 9, None)]
    rows = spark.createDataFrame(mails, "message_id long, sent long, text string")
    got = quotations.link_quotations(rows).collect()
    assert len(got) == 4 and {r.conversation_id for r in got} == {1}
    assert {r.reply_to for r in got if r.message_id == 2} == {1}


def test_map_columns_are_carried_along(spark):
    docs = spark.createDataFrame([(i, "text", "ab"[i % 2], {"k": i}) for i in range(20)] + [(1, None, None, None)],
                                 "doc_id long, text string, source string, notes map<string,int>")
    assert shards.stratified_shards(docs, 3).count() == 21
    assert shards.mixed_shards(mixture.mix_sources(docs), 3).filter("notes is not null").count() == 20
