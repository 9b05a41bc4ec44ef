"""Telling the language of texts by cross-parsing against sample texts.

Each language has a sample, held as the automaton of all its substrings. A text
is cut into phrases, each the longest piece that the sample contains from where
the last one ended. A text in the sample's language falls into few long phrases,
a foreign one into many short ones; the language with the fewest phrases, each
weighed by the sample's length, wins. Texts are parsed in pieces of equal
length, a whole slice of the corpus at a time.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.labelled import fold
from rowtide.llm.texts import map_texts

SAMPLE_TEXTS = 64
SAMPLE_CHARS = 300
PIECE = 512
UNKNOWN = "und"


class Parser(NamedTuple):
    """An automaton's moves: from ``state`` with ``code``, place ``base[state] + code`` holds one if ``owner`` says so.

    A move is the next state, twice, plus 1 where a phrase begins; ``restart`` has those that begin one.
    """

    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    restart: np.ndarray


class Languages(NamedTuple):
    """Each language's parser and weight. ``codes`` numbers all characters of the samples from 1; 0 is any other."""

    names: list[str]
    codes: np.ndarray
    parsers: list[Parser]
    weights: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """True for each code point that is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def substring_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Moves of the smallest automaton of all substrings: for each state, the next one by code."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for code in codes:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            to = moves[at][code]
            if length[to] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and moves[at].get(code) == to:
                    moves[at][code] = copy
                    at = link[at]
                link[to] = copy
                to = copy
            link[new] = to
        last = new
    return moves


def _parser(codes: np.ndarray, alphabet: int) -> Parser:
    """The automaton with its moves packed into one row; states without a move for a code begin a phrase there."""
    moves = substring_automaton(codes.tolist())
    restart = np.ones(alphabet + 2, np.int32)
    restart[list(moves[0])] = np.array(list(moves[0].values()), np.int32) * 2 + 1
    restart[alphabet + 1] = 0  # pads pieces
    # States with several moves are placed first, each after the one before; single moves fill the gaps.
    places, base, front, gap = {}, np.zeros(len(moves), np.int32), 0, 0
    for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):
        row = moves[state]
        if not row:
            break
        low = min(row)
        if len(row) > 1:
            while any(front - low + code in places for code in row):
                front += 1
            at = front - low
        else:
            while gap in places:
                gap += 1
            at = gap - low
        base[state] = at
        for code, to in row.items():
            places[at + code] = state, to * 2
    # Codes reach from the lowest base to beyond the last place.
    shift = -int(base.min())
    owner = np.full(max(places, default=0) + shift + 2 * alphabet + 4, -1, np.int32)
    target = np.zeros(len(owner), np.int32)
    for place, (state, move) in places.items():
        owner[place + shift], target[place + shift] = state, move
    return Parser(base + shift, owner, target, restart)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def learn_languages(samples: dict[str, str]) -> Languages:
    """Parsers from a sample text for each language."""
    lowered = {name: _code_points(text.lower()) for name, text in samples.items()}
    points, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *lowered.values()]), return_counts=True)
    codes = np.zeros(0x110000, np.int32)
    # Frequent characters have small codes, which packs moves closely.
    for code, point in enumerate(points[np.argsort(-counts, kind="stable")], 1):
        codes[point] = code
        upper = chr(point).upper()
        if len(upper) == 1:
            codes[ord(upper)] = code
    names = sorted(lowered)
    return Languages(names, codes, [_parser(codes[lowered[name]], len(points)) for name in names],
                     np.array([np.log2(len(lowered[name]) + 2) for name in names]))


def predict_languages(model: Languages, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language of each text and the winner's lead in phrases over the next, from 0 to 1.

    Texts that are null or have no letter are ``und``, with a lead of 0.
    """
    strings = [text or "" for text in texts.to_pylist()]
    size = np.array([len(text) for text in strings], np.int64)
    points = _code_points("".join(strings))
    bounds = np.r_[0, np.cumsum(size)]
    letters = np.r_[0, np.cumsum(_letters()[points])]
    known = letters[bounds[1:]] > letters[bounds[:-1]]
    if not model.names or not known.any():
        return [UNKNOWN] * len(strings), np.zeros(len(strings))
    pieces = -(-size // PIECE)
    text = np.repeat(np.arange(len(size)), pieces)
    row = np.repeat(np.cumsum(pieces) - pieces, size) + (np.arange(len(points)) - np.repeat(bounds[:-1], size)) // PIECE
    column = (np.arange(len(points)) - np.repeat(bounds[:-1], size)) % PIECE
    grid = np.full((PIECE, len(text)), len(model.parsers[0].restart) - 1, np.int32)
    grid[column, row] = model.codes[points]
    phrases = np.empty((len(model.names), len(size)))
    for k, parser in enumerate(model.parsers):
        state, begun = np.zeros(len(text), np.int32), np.ones(len(text), np.int32)
        for codes in grid:
            place = parser.base[state] + codes
            move = np.where(parser.owner[place] == state, parser.target[place], parser.restart[codes])
            begun += move & 1
            state = move >> 1
        phrases[k] = np.bincount(text, begun, len(size)) * model.weights[k]
    order = np.sort(phrases, axis=0)
    second = order[1] if len(order) > 1 else order[0] * 2
    lead = np.where(known, 1 - order[0] / np.maximum(second, 1), 0)
    best = phrases.argmin(axis=0)
    return [model.names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)], np.clip(lead, 0, 1)


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """For each value of ``lang``, passages of ``SAMPLE_CHARS`` from ``SAMPLE_TEXTS`` texts at most.

    A hash decides where in its text a passage begins.
    """
    starts = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    passage = F.substr("text", (F.pmod(F.xxhash64(F.lit(2), "doc_id"), starts) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SAMPLE_TEXTS))
    passages = (labelled.filter("lang is not null and text is not null")
                .groupBy("lang", place.alias("place"))
                .agg(F.min_by(passage, F.xxhash64(F.lit(1), "doc_id")).alias("passage")))
    samples: dict[str, str] = {}
    for r in passages.orderBy("lang", "place").toLocalIterator():
        samples[r["lang"]] = f"{samples.get(r['lang'], '')} {r['passage']}"
    return samples


def identify_languages(docs: DataFrame, labelled: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``carry``, or all), ``lang_pred`` and ``score`` for each row of ``docs``.

    The languages are the values of ``lang`` in ``labelled``. Null texts are ``und``; of languages
    that do equally well, the first by name wins; repeated rows get the same.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(language_samples(labelled)))

    def predict(texts: pa.Array) -> list[pa.Array]:
        names, lead = predict_languages(model.value, texts)
        return [pa.array(names, pa.string()), pa.array(lead, pa.float64())]

    return map_texts(docs, predict, "lang_pred string, score double", carry)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labelled ones is held out from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, docs.filter(fold("doc_id", 4) != 2), carry=["doc_id"])
    return found.select("row.doc_id", (fold("row.doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
