"""Run detection, quality rules and spelling variants against brute force on invented rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from linkrank.llm.periodic_runs import find_runs, periodic_runs
from linkrank.llm.quality_rules import RULES, Rule, judge_quality
from linkrank.llm.spelling_variants import group_variants, spelling_variants
from tests.llm.test_corpus_operators import ODD, documents, prose


def plain_runs(words):
    """Every period at every place."""
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - at >= q and end - at + q >= 12:
                runs.setdefault((at, end + q), q)
            at = end + 1
    return sorted(((s, e, q) for (s, e), q in runs.items()), key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force():
    rng = random.Random(5)
    for _ in range(1500):
        n, kinds = rng.randint(0, 80), rng.choice([1, 2, 3, 5, 9, 40])
        words = [rng.randrange(kinds) for _ in range(n)]
        for _ in range(rng.randint(0, 2)):
            start, q = rng.randint(0, n), rng.randint(1, 14)
            for i in range(start + q, min(n, start + q * rng.randint(2, 6))):
                words[i] = words[i - q]
        assert find_runs(words) == plain_runs(words), words


def test_long_repeats_are_found_in_little_time():
    block = list(range(30_000))
    assert find_runs(block * 3 + [-1]) == [(0, 90_000, 30_000)]
    assert find_runs([7] * 200_000) == [(0, 200_000, 1)]


def test_run_columns(spark):
    phrase = "buy now and save a lot "
    texts = ODD + ["so " + phrase * 4 + "end", "x\x1cy " * 12, phrase * 2 + "again " + phrase * 3, None]
    got = {r["doc_id"]: r for r in periodic_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, row = plain_runs(words), got[i]
        dropped = {at for s, e, q in runs for at in range(s + q, e)}
        assert row["collapsed"] == " ".join(w for at, w in enumerate(words) if at not in dropped)
        assert row["n_runs"] == len(runs)
        assert row["runs_sha256"] == hashlib.sha256("".join(f"{s},{e - s},{q}\n" for s, e, q in runs).encode()).hexdigest()
    row = got[len(ODD) + 1]
    assert (row["start"], row["length"], row["period"], row["exponent_milli"]) == (1, 24, 6, 4000)
    assert got[1]["start"] is None and periodic_runs(documents(spark, texts).limit(0)).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {at for i, w in enumerate(windows) if counts[w] > 1 for at in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_quality_rules(spark):
    plain = "the history of the town is told in a small museum and it was opened by the mayor on a cold day"
    texts = ODD + [plain, f"{plain}\n{plain}", plain.replace(" ", "$ "), f"{prose(60)}\n \n{plain}\n\n", prose(400), "a b c d e " * 30, plain + "\n" + "same line\n" * 6]
    texts += [prose(50) + " one two three four five one two three four five one two", plain * 900]
    rows = {r["doc_id"]: r for r in judge_quality(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for i, text in enumerate(texts, 1):
        assert tuple(rows[i][n] for n in names) == plain_measures(text), text
    kept = [rows[i]["kept"] for i in range(len(ODD) + 1, len(texts) + 1)]
    # Good prose stays; symbols, words without function words and repeats go.
    assert kept[:3] == [True, False, False] and not kept[4] and not kept[5] and not kept[6]
    assert not any(rows[i]["kept"] for i in range(1, len(ODD) + 1))
    strict = judge_quality(documents(spark, texts), rules=[*RULES, Rule("long", "n_words", most=5)])
    assert strict.where("kept").isEmpty() and judge_quality(documents(spark, texts).limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("abné", k=rng.randint(5, 7))) for _ in range(350)} | {"colour", "color", "colours", "aaaaa", "aaaaaa", "listen", "silent"}
    counts = {w: rng.choice([1, 2, 3, 4, 9, 20, 60]) for w in words}
    got = {r["word"]: tuple(r)[1:] for r in group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    form, alike = {}, {}
    for w in words:
        alike[w] = [v for v in words if near(w, v)]
        best = min(alike[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {w: (form[w], root(w), counts[w], len(alike[w]), counts.get(form[w])) for w in words}
    assert any(form[f] for f in form.values() if f)


def test_spelling_variants_of_texts(spark):
    texts = ODD + ["Color COLOR color3color", "colour " * 6 + "colr" * 3, "colour_Colour", "ÉTUDE étude Étude " * 3]
    got = {r["word"]: (r["form"], r["n"]) for r in spelling_variants(documents(spark, texts)).collect()}
    assert got == {"color": ("colour", 4), "colour": (None, 8), "étude": ("Étude", 3), "Étude": (None, 6)}
    assert spelling_variants(documents(spark, ODD)).count() == 0
