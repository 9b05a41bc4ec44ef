"""Personal data: the patterns against plain regular expressions, the field on disguised data. All data is made up."""

import hashlib
import random
import re

import pytest

from rowtide.llm import personal_data
from rowtide.llm.personal_data import KINDS, find_spans, pattern_spans, train_field

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
CARD = "4539 1488 0343 6467"


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def plain_spans(text):
    found = [[m.span() for m in re.finditer(pattern, text)] for pattern in PLAIN]

    def digits(span):
        return re.sub("[^0-9]", "", text[slice(*span)])

    return [found[0], [s for s in found[1] if all(int(p) <= 255 for p in text[slice(*s)].split("."))],
            [s for s in found[2] if 16 <= len(digits(s)) <= 19 and luhn(digits(s))],
            [s for s in found[3] if 8 <= len(digits(s)) <= 15]]


def test_patterns_find_what_plain_expressions_find():
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab@@..-+_1234567890 ()é\n", k=rng.randrange(60))) for _ in range(20000)]
    texts += ["".join(rng.choices("0123456789 -", [9] * 10 + [4, 4], k=24)) for _ in range(5000)]
    texts += [f"x{CARD}x", "a@b@c.com.", "@a.b", "1.2.3.4.5.6.7.8", "300.1.2.3.4", "0001.2.3.4", "a@b.c_d@e.f"]
    assert [pattern_spans(t) for t in texts] == [plain_spans(t) for t in texts]
    assert all(any(plain_spans(t)[k] for t in texts) for k in range(4))


@pytest.fixture(scope="module")
def known():
    rng = random.Random(6)
    numbers = [f"{rng.randrange(10**9, 10**10)}" for _ in range(120)]
    cards = [n * 2 for n in numbers]
    cards = [next(c[:15] + str(d) for d in range(10) if luhn(c[:15] + str(d))) for c in cards]
    return [text for i, n in enumerate(numbers) for text in (
        f" user.{n[:3]}@mail{n[3]}.example.com ", f" {n[0:2]}.{n[2]}.{n[3:5]}.1{n[5]} ", f" {cards[i]} ",
        f" +1 ({n[:3]}) {n[3:6]}-{n[6:]} ", f" {cards[i][:-1]}{(int(cards[i][-1]) + 1) % 10} ")]


def test_the_field_adds_disguised_and_adjoining_data(known):
    field = train_field(known)
    for text, wanted in {
        "write to jane.doe at example dot com": [("email", "jane.doe at example dot com")],
        "mail joe[at]mail[dot]example[dot]org now": [("email", "joe[at]mail[dot]example[dot]org")],
        "call (415) 555-2671 today": [("phone", "(415) 555-2671")],
        f"two cards: {CARD.replace(' ', '')} {CARD.replace(' ', '')}": [("card", CARD.replace(" ", ""))] * 2,
        "we met at noon. Then 3 of 12 left": [], "on 2024-01-05 12:30:11": [], "order 9807915762804490": [], "": [],
    }.items():
        base, spans = find_spans(text, field)
        assert base == [[], [], [], []]
        assert [(kind, text[a:b]) for kind, found in zip(KINDS, spans) for a, b in found] == wanted


def test_documents_keep_their_rows_and_their_plain_finds(spark, known):
    texts = [None, "", "é a@b.example and 1.2.3.4", "no data", "no data", f"{'x ' * 50000}{CARD}", *known]
    # A column may bear the name of a result.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.row.doc_id: r for r in personal_data.personal_data(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[2].known_spans == rows[2].spans == "email:2:13,ip:18:25" and (rows[2].n_email, rows[2].n_ip) == (1, 1)
    assert rows[5].known_spans == "card:100000:100019" and {rows[i].spans for i in (0, 1, 3, 4)} == {""}
    assert all(set(filter(None, r.known_spans.split(","))) <= set(r.spans.split(",")) for r in rows.values())
    assert personal_data.personal_data(docs.limit(0)).count() == 0


def test_the_corpus_query_gives_checksums_of_the_plain_finds(spark, tmp_path):
    spark.createDataFrame([(1, "a@b.example"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data.documents_with_personal_data(spark, str(tmp_path)).collect()}
    assert got[1].base_sha256 == hashlib.sha256(b"email:0:11").hexdigest() and got[1].n_email == 1
    assert got[2].base_sha256 == hashlib.sha256(b"").hexdigest() and got[2].spans == ""
