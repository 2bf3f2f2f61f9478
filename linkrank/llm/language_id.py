"""Identify the language of texts by cross-parsing them with labelled text.

A suffix automaton holds every substring of a language's sample.  A text is
cut greedily into the longest phrases that occur in the sample; the language
whose sample needs the fewest phrases, each weighted with the cost of pointing
into that sample, wins.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PASSAGES = 400  # passages learned per language, drawn from all of its labelled text
PASSAGE_CHARS = 200
BLOCK = 256  # texts are parsed in blocks of this many characters, all blocks at once
SPACE, UNKNOWN = 0, 1
TARGET = (1 << 32) - 1


def _automaton(text: np.ndarray, alphabet: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix automaton of ``text`` as one sparse table, and where each character leads from the root.

    A state is a place in the table.  The step over character ``c`` stands at
    ``table[state + c]``: the state it belongs to in the upper 32 bits and the
    next state in the lower ones.  If it belongs to another state, no substring
    goes on this way.  States so share one table whatever the alphabet's size.
    """
    moves: list[dict[int, int]] = [{}, {}]
    link, longest = [0, 0], [0, 0]
    last = 1
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        at = last
        while at and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at:
            to = moves[at][c]
            if longest[to] == longest[at] + 1:
                link[new] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                longest.append(longest[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
        last = new
    room = 3 * sum(map(len, moves)) + 2 * len(moves)
    taken, filled = bytearray(room + 1), bytearray(room + 1 + alphabet)
    places = [0] * len(moves)
    draw = random.Random(0).random
    for state in sorted(range(1, len(moves)), key=lambda s: -len(moves[s])):  # states with many steps are hardest to fit
        place = 1 + int(draw() * room)
        while taken[place] or any(filled[place + c] for c in moves[state]):
            place = 1 + int(draw() * room)
        places[state] = place
        taken[place] = 1
        for c in moves[state]:
            filled[place + c] = 1
    table = np.full(len(filled), -1, dtype=np.int64)
    for place, steps in zip(places, moves):
        for c, to in steps.items():
            table[place + c] = place << 32 | places[to]
    first = np.zeros(alphabet, dtype=np.int64)  # no step belongs to 0, so an unknown character is a phrase of its own
    for c, to in moves[1].items():
        first[c] = places[to]
    return table, first


class CrossParser:
    """Counts the phrases that texts need under each language's sample."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for s in samples.values() for c in s.lower() if c.isalpha()})
        self.codes = np.full(0x110000, SPACE, dtype=np.int32)
        self.codes[[c for c in range(0x110000) if chr(c).isalpha()]] = UNKNOWN
        for code, letter in enumerate(letters, UNKNOWN + 1):
            self.codes[[ord(c) for c in {letter, letter.upper()} if len(c) == 1]] = code
        self.automata, self.costs = [], []
        for language in self.languages:
            text = self.encode([samples[language]])[0]
            self.automata.append(_automaton(text, UNKNOWN + 1 + len(letters)))
            self.costs.append(np.log2(len(text) + 2))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Character codes of all texts, runs of non-letters as one space, and the end of each text."""
        raw = "".join(t + "\n" for t in texts).encode("utf-32-le", "surrogatepass")
        codes = self.codes[np.frombuffer(raw, dtype=np.uint32)]
        keep = codes != SPACE
        keep[1:] |= codes[:-1] != SPACE
        ends = np.cumsum(keep)[np.cumsum([len(t) + 1 for t in texts]) - 1]
        return codes[keep], ends

    def costs_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cost in bits of each text (row) in each language (column), and its number of characters."""
        codes, ends = self.encode(texts)
        sizes = np.diff(ends, prepend=0)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        starts = np.repeat(ends - sizes, blocks) + (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
        lengths = np.minimum(BLOCK, ends[owner] - starts)
        order = np.argsort(-lengths, kind="stable")  # blocks still being parsed stay in front
        owner, starts, lengths = owner[order], starts[order], lengths[order]
        phrases = np.ones((len(self.languages), len(owner)))
        states = [np.zeros(len(owner), dtype=np.int64) for _ in self.languages]
        for k in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-lengths, -k))
            c = codes[starts[:n] + k]
            for (table, first), state, count in zip(self.automata, states, phrases):
                if k == 0:
                    state[:] = first[c]
                    continue
                step = table[state[:n] + c]
                ended = step >> 32 != state[:n]
                count[:n] += ended
                # The character that ended a phrase begins the next one.
                state[:n] = np.where(ended, first[c], step & TARGET)
        bits = np.stack([np.bincount(owner, p * cost, len(texts)) for p, cost in zip(phrases, self.costs)], axis=1) if self.languages else np.zeros((len(texts), 0))
        return bits, sizes


def _letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, str]:
    """``SAMPLE_PASSAGES`` different passages of text per language, or all where there are fewer.

    Every passage of every labelled text is as likely as any other, wherever it
    stands.  Passages are chosen by a hash, so the same rows give the same
    sample.  Null or empty texts and null languages are left out.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text != '' and lang is not null")
    known = known.withColumn("key", F.xxhash64("text")).withColumn("passages", F.ceil(F.length("text") / PASSAGE_CHARS))
    # Copies of a text choose the same passages, so a language's different texts are what counts.
    totals = known.groupBy("lang").agg((F.approx_count_distinct("key") * F.avg("passages")).alias("total"))
    draw = F.expr("pmod(xxhash64(key, passage), 1000000000)")
    ranked = (
        known.join(F.broadcast(totals), "lang")
        .withColumn("passage", F.explode(F.expr("sequence(0, passages - 1)")))
        .where(draw < F.lit(4e9 * SAMPLE_PASSAGES) / F.col("total"))
        .select("lang", F.expr(f"substring(text, int(passage * {PASSAGE_CHARS} + 1), {PASSAGE_CHARS})").alias("text"), draw.alias("draw"))
        .groupBy("lang", "text").agg(F.min("draw").alias("draw"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")))
    )
    samples: dict[str, list[str]] = {}
    for r in ranked.where(F.col("rank") <= SAMPLE_PASSAGES).orderBy("lang", "rank").collect():
        samples.setdefault(r["lang"], []).append(r["text"])
    return {lang: "\n".join(texts) for lang, texts in samples.items()}


def identify_language(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every text.

    ``samples`` maps languages to text in them, as :func:`language_samples`
    collects it.  Returns one row per row of ``docs``: ``id_col``,
    ``lang_pred`` and ``score``, the winner's share of the likelihood (0 to 1).

    * A text that is null or has no letter, or any text without samples, is
      ``und`` with score 0.
    * Equal costs go to the language first in the alphabet.
    * Repeated rows and null ids get a row each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(CrossParser(samples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = batch.column(1).to_pylist()
                bits, sizes = parser.costs_of([t or "" for t in texts])
                predicted, scores = [], []
                for text, cost, size in zip(texts, bits, sizes):
                    if not len(cost) or not _letters(text):
                        predicted.append("und")
                        scores.append(0.0)
                        continue
                    best = int(cost.argmin())
                    predicted.append(parser.languages[best])
                    # Phrases depend on each other, so their evidence counts by its square root.
                    scores.append(float(1 / np.exp2((cost[best] - cost) / np.sqrt(size)).sum()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(predicted, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"]
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_col)
