"""Runs of repeated words: stretches of a text that repeat with a fixed period.

A text's word ids are compressed by pair replacement into a grammar.  Every run
crosses the boundary between the two halves of some grammar symbol, so runs
are searched once a symbol, around that boundary, then copied to all places
where the symbol stands, and pieces of one run are merged.

Only stretches in which some words occur twice in a row of ``SEED`` can hold a
run, so the rest of a text is never compressed.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12  # a run has at least so many words, and two periods
SEED = LEAST_WORDS // 2  # consecutive words that every run repeats one period later

Run = tuple[int, int, int]  # start, end, period


def repeating_stretches(ids: Sequence[int], start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts of ``ids[start:end]`` that can hold a run: each word in a seed that occurs twice in the part."""
    todo = [(start, end)]
    while todo:
        start, end = todo.pop()
        if end - start < LEAST_WORDS:
            continue
        part = ids[start:end]
        seeds = list(zip(*(part[k:] for k in range(SEED))))
        if len(set(seeds)) == len(seeds):
            continue
        counts = Counter(seeds)
        found: list[list[int]] = []
        for at, seed in enumerate(seeds, start):
            if counts[seed] > 1:
                if found and at <= found[-1][1]:
                    found[-1][1] = at + SEED
                else:
                    found.append([at, at + SEED])
        if found == [[start, end]]:
            yield start, end
        else:
            todo += map(tuple, found)


class Grammar:
    """A sequence compressed by replacing its most frequent pair of neighbours, again and again.

    ``pairs[s]`` are the two halves of symbol ``s``, ``size[s]`` its number of
    words and ``first[s]`` a place where it stands in the sequence.  ``top``
    lists the symbols that spell the whole sequence, with their places.
    """

    def __init__(self, ids: Sequence[int]):
        self.pairs: dict[int, tuple[int, int]] = {}
        self.size: dict[int, int] = defaultdict(lambda: 1)
        self.first: dict[int, int] = {}
        self.fresh = max(ids) + 1
        n = len(ids)
        symbols, after, before = list(ids), list(range(1, n + 1)), list(range(-1, n - 1))
        places: dict[tuple[int, int], set[int]] = defaultdict(set)
        for at in range(n - 1):
            places[symbols[at], symbols[at + 1]].add(at)
        # Of equally frequent pairs the oldest goes first, which keeps the grammar shallow.
        age = 0
        queue = []
        for pair, at in places.items():
            age += 1
            if len(at) > 1:
                queue.append((-len(at), age, pair))
        heapify(queue)
        while queue:
            count, _, pair = heappop(queue)
            where = places.get(pair, ())
            if len(where) != -count:
                if len(where) > 1:
                    age += 1
                    heappush(queue, (-len(where), age, pair))
                continue
            chosen = sorted(where)
            if pair[0] == pair[1]:  # neighbours in a row of one symbol overlap
                chosen, last = [], -1
                for at in sorted(where):
                    if at != last:
                        chosen.append(at)
                        last = after[at]
            if len(chosen) < 2:
                del places[pair]
                continue
            new = self._symbol(*pair, chosen[0])
            touched = set()
            for at in chosen:
                right = after[at]
                left, beyond = before[at], after[right]
                if left >= 0:
                    places[symbols[left], symbols[at]].discard(left)
                if beyond < n:
                    places[symbols[right], symbols[beyond]].discard(right)
                    before[beyond] = at
                symbols[at], after[at] = new, beyond
                if left >= 0:
                    places[symbols[left], new].add(left)
                    touched.add((symbols[left], new))
                if beyond < n:
                    places[new, symbols[beyond]].add(at)
                    touched.add((new, symbols[beyond]))
            places.pop(pair, None)
            for other in touched:
                if len(places.get(other, ())) > 1:
                    age += 1
                    heappush(queue, (-len(places[other]), age, other))
        self.top, at = [], 0
        while at < n:
            self.top.append((symbols[at], at))
            at = after[at]

    def _symbol(self, left: int, right: int, at: int) -> int:
        new, self.fresh = self.fresh, self.fresh + 1
        self.pairs[new] = left, right
        self.size[new] = self.size[left] + self.size[right]
        self.first[new] = at
        return new

    def join_top(self) -> int:
        """Pair up the symbols of ``top`` until one symbol spells the whole sequence."""
        top = self.top
        while len(top) > 1:
            paired = [(self._symbol(a, b, at), at) for (a, at), (b, _) in zip(top[::2], top[1::2])]
            top = paired + top[len(top) - len(top) % 2 :]
        self.top = top
        return top[0][0]


def _matches(ids: Sequence[int]) -> list[int]:
    """For every place, how many words from there on equal the first ones."""
    n = len(ids)
    same = [n] + [0] * (n - 1)
    left = right = 0
    for at in range(1, n):
        k = min(right - at, same[at - left]) if at < right else 0
        while at + k < n and ids[k] == ids[at + k]:
            k += 1
        same[at] = k
        if at + k > right:
            left, right = at, at + k
    return same


def runs_across(left: Sequence[int], right: Sequence[int]) -> list[Run]:
    """The runs of ``left + right`` that hold words of both, in time linear in their length."""
    a, b = len(left), len(right)
    found: dict[tuple[int, int], int] = {}
    back_left, back_right = left[::-1], right[::-1]
    from_right = _matches(right)  # right[q:] against right
    onto_left = _matches([*back_left, None, *back_right, *back_left])  # what ends before right[q] against the end of left
    for q in range(1, b + 1):
        before = min(onto_left[a + 1 + b - q], a)
        length = before + (from_right[q] if q < b else 0)
        if before and length >= q and length + q >= LEAST_WORDS:
            found.setdefault((a - before, a - before + length + q), q)
    from_left = _matches([*right, None, *left, *right])  # left[a - q:] and what follows against right
    own_left = _matches(back_left)
    for q in range(1, a + 1):
        beyond = min(from_left[b + 1 + a - q], b)
        before = own_left[q] if q < a else 0
        length = before + beyond
        if beyond and length >= q and length + q >= LEAST_WORDS:
            place = a - q - before, a + beyond
            found[place] = min(q, found.get(place, q))
    return [(start, end, q) for (start, end), q in found.items()]


def find_runs(ids: Sequence[int]) -> list[Run]:
    """All maximal runs of a sequence as ``(start, end, smallest period)``, sorted by start, then period."""
    pieces: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for start, end in repeating_stretches(ids, 0, len(ids)):
        part = ids[start:end]
        grammar = Grammar(part)
        whole = grammar.join_top()
        runs, holds = {}, set()
        for symbol, (left, right) in grammar.pairs.items():  # halves come before what they form
            size = grammar.size[symbol]
            if size >= LEAST_WORDS:
                at, middle = grammar.first[symbol], grammar.first[symbol] + grammar.size[left]
                runs[symbol] = runs_across(part[at:middle], part[middle : at + size])
                if runs[symbol] or left in holds or right in holds:
                    holds.add(symbol)
        todo = [(whole, start)]
        while todo:
            symbol, at = todo.pop()
            if symbol in holds:
                for s, e, q in runs[symbol]:
                    pieces[q].append((at + s, at + e))
                left, right = grammar.pairs[symbol]
                todo += [(left, at), (right, at + grammar.size[left])]
    merged = []
    for q, found in pieces.items():
        start, end = -1, -1
        for s, e in sorted(found):
            if start >= 0 and s <= end - q:
                end = max(end, e)
            else:
                if start >= 0:
                    merged.append((start, end, q))
                start, end = s, e
        merged.append((start, end, q))
    return sorted((run for run in merged), key=lambda run: (run[0], run[2]))


def word_ids(words: Sequence[bytes]) -> list[int]:
    known: dict[bytes, int] = {}
    return [known.setdefault(word, len(known)) for word in words]


def without_repeats(words: Sequence[bytes], runs: Sequence[Run]) -> list[bytes]:
    """The words left when each run keeps only its first period."""
    dropped = bytearray(len(words))
    for start, end, q in runs:
        dropped[start + q : end] = b"\1" * (end - start - q)
    return [word for word, gone in zip(words, dropped) if not gone] if runs else list(words)


FIELDS = {"n_runs": "long", "start": "long", "length": "long", "period": "long", "exponent_milli": "long",
          "runs_sha256": "string", "collapsed": "string"}


def _described(text: str | None) -> tuple:
    words = (text or "").encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    runs = find_runs(word_ids(words))
    listed = "".join(f"{start},{end - start},{q}\n" for start, end, q in runs)
    longest = min(runs, key=lambda run: (run[0] - run[1], run[0], run[2]), default=None)
    if longest is None:
        place = (None,) * 4
    else:
        start, end, q = longest
        place = start, end - start, q, 1000 * (end - start) // q
    collapsed = b" ".join(without_repeats(words, runs)).decode("utf-8", "surrogatepass")
    return len(runs), *place, hashlib.sha256(listed.encode()).hexdigest(), collapsed


def describe_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    for batch in batches:
        rows = [_described(text.as_py()) for text in batch.column("text")]
        columns = zip(*rows) if rows else [[]] * len(FIELDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *[pa.array(column, kinds[kind]) for column, kind in zip(columns, FIELDS.values())]], ["id", *FIELDS]
        )


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of repeated words in every text, and the text without them.

    A run is a stretch of at least twelve words and two periods that cannot
    be longer with the same period.  Returns one row per row of ``docs``:
    ``id_col``, ``n_runs``; ``start, length, period`` and ``exponent_milli``
    (a thousand times length by period, rounded down) of the longest run (the
    first of equally long ones, then the one with the smallest period; null
    without runs); ``runs_sha256`` of all runs as lines ``start,length,period``;
    and ``collapsed``, the words joined by spaces, each run cut to its first
    period.

    * Null, empty and wordless texts have no runs and collapse to ''.
    * Repeated rows and null ids are treated like any other row; other columns
      are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = ", ".join(f"{name} {type_}" for name, type_ in {"id": kind, **FIELDS}.items())
    return texts.mapInArrow(describe_runs, schema).withColumnRenamed("id", id_col)
