"""Corpus operators against brute force on small invented rows, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import sys
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from linkrank.llm import components, corpus_jobs, near_duplicates, tokens
from linkrank.llm.components import component_roots
from linkrank.llm.decontamination import contamination, drop_contaminated
from linkrank.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from linkrank.llm.exact_packing import exact_complement_plan, pack_documents
from linkrank.llm.language_id import CrossParser, identify_language, language_samples
from linkrank.llm.main_text import extract_main_text, page_parts
from linkrank.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from linkrank.llm.quality import drop_low_quality, quality_score
from linkrank.llm.sharding import balanced_shards
from linkrank.llm.token_matrices import best_fit_decreasing_plan, pack_token_matrix
from linkrank.llm.tokens import read_tokenizer, text_encoder
from linkrank.llm.toxicity import toxicity_scores

RANDOM = random.Random(3)
VOCABULARY = ["".join(RANDOM.choices("aeiourstln", k=RANDOM.randint(2, 7))) for _ in range(900)]
# Columns whose names an operator might use itself.
CLASHING = "row long, id string, bucket int, host string, length double, label int"
SCHEMA = f"doc_id long, text string, {CLASHING}"


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(VOCABULARY, k=words))


def edited(text: str, changes: int) -> str:
    words = text.split(" ")
    for at in RANDOM.sample(range(len(words)), changes):
        words[at] = RANDOM.choice(VOCABULARY)
    return " ".join(words)


def documents(spark, texts, first=1):
    rows = [(i, t, None, "x", i, None, 1.5, 0) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [None, "", "  \n\t", "one", "one two", "One  TWO", " ", "né 数据 <|endoftext|> can't"]


@pytest.fixture(scope="module")
def texts():
    base = [prose(n) for n in (40, 60, 90, 200, 25)]
    copies = [edited(b, k) for b in base for k in (0, 0, 1, 2, 3, 5, 8)]
    chain = [base[1]]
    for _ in range(6):
        chain.append(edited(chain[-1], 2))
    return ODD + base + copies + chain + [prose(20_000)] + [prose(30) for _ in range(20)]


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def linked_groups(texts, k, threshold):
    """Per text its number of shingles, its group by comparing all pairs, and whether it stays."""
    sets = {i: shingles(t, k) for i, t in enumerate(texts, 1)}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


@pytest.mark.parametrize("k,threshold", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, texts, k, threshold):
    got = near_duplicate_groups(documents(spark, texts), shingle_words=k, similarity=threshold / 100).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == linked_groups(texts, k, threshold)


def test_near_duplicates_of_a_family_larger_than_a_block(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    family = [prose(200)]
    for _ in range(159):
        family.append(edited(RANDOM.choice(family), 4))
    got = near_duplicate_groups(documents(spark, family), shingle_words=3, similarity=0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == linked_groups(family, 3, 85)


def test_linked_members_of_a_large_bucket_do_not_meet_again(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    bands = spark.createDataFrame([(i, 0, 7) for i in range(60)], "id long, band int, bucket long")
    roots = spark.createDataFrame([(i, 0) for i in range(1, 54)], "node long, root long")
    rows = near_duplicates._blocks_met(near_duplicates._open_buckets(bands, roots)).collect()
    pairs = Counter()
    for meeting in {(r.low, r.high) for r in rows}:
        low, high = ([r.id for r in rows if (r.low, r.high) == meeting and r.block == side] for side in meeting)
        pairs.update({frozenset((a, b)) for a in low for b in high if a != b})
    assert {frozenset((a, b)) for a in range(60) for b in range(54, 60) if a != b} == set(pairs)
    assert set(pairs.values()) == {1}


def test_near_duplicates_joined_by_one_pair_among_near_misses(spark):
    families = []
    for f in range(6):
        core, *own = ([f"{side}{f}x{i}" for i in range(n)] for side, n in (("c", 820), ("a", 90), ("b", 90)))
        for words in own:  # two groups, 0.82 alike, and a member of each that are 0.854 alike
            families += [" ".join(core + words + [f"{words[0]}n{i}"]) for i in range(25)] + [" ".join(core + words[:70])]
    RANDOM.shuffle(families)
    got = near_duplicate_groups(documents(spark, families), shingle_words=1, similarity=0.85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == linked_groups(families, 1, 85)
    assert sum(r["kept"] for r in got) == 6


def test_near_duplicates_of_odd_tables(spark, texts):
    docs = documents(spark, texts)
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    repeated = docs.where("doc_id <= 12").union(docs.where("doc_id <= 12")).selectExpr("nullif(doc_id, 9) as doc_id", "text")
    got = near_duplicate_groups(repeated).collect()
    assert len(got) == 24 and sum(r["doc_id"] is None and r["kept"] and r["component_id"] is None for r in got) == 2
    kept = drop_near_duplicates(docs)
    assert kept.schema["doc_id"].dataType == docs.schema["doc_id"].dataType and set(kept.columns) == set(docs.columns)


@pytest.mark.parametrize("task_edges", [components.TASK_EDGES, 5])
def test_components_of_a_long_chain(spark, monkeypatch, task_edges):
    monkeypatch.setattr(components, "TASK_EDGES", task_edges)
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 55), (70, 70)], "u long, v long")
    roots = {r["node"]: r["root"] for r in component_roots(edges).collect()}
    assert roots == {**{i: 1 for i in range(2, 41)}, 55: 50, 60: 50}


def test_contamination_matches_brute_force(spark, texts):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    items = [(1, prose(40)), (2, "Tiny item"), (3, None), (4, "?!"), (10, prose(13)), (11, texts[9][:120]), (12, texts[9][:120])]
    docs = list(texts) + [
        prose(100) + ", " + items[0][1].upper() + ". " + prose(50), "so tiny; ITEM tiny item", items[4][1],
        " ".join(items[0][1].split()[5:18]) + " " + prose(400), " ".join(items[0][1].split()[5:17]) + " zz",
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in contamination(documents(spark, docs), benchmark).collect()}
    assert len(got) == len(docs)
    for i, text in enumerate(docs, 1):
        w, hit, found = words(text), set(), set()
        for item, t in items:
            v = words(t)
            n = min(13, len(v))
            grams = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if n and tuple(w[k : k + n]) in grams:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        r = got[i]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(w), len(hit), sorted(found)), text[:80]
        assert r["contaminated"] == (bool(hit) and 20 * len(hit) >= len(w))
        edges = [(k + 1 in hit) != (k in hit) for k in range(-1, len(w))]
        at = [k + 1 for k, edge in enumerate(edges) if edge]
        assert [(span["first"], span["last"]) for span in r["spans"]] == [(a, b - 1) for a, b in zip(at[::2], at[1::2])]
    dirty = {i for i, r in got.items() if r["contaminated"]}
    left = drop_contaminated(documents(spark, docs), benchmark)
    assert {r["doc_id"] for r in left.select("doc_id").collect()} == set(got) - dirty
    cut = {r["doc_id"]: r["text"] for r in drop_contaminated(documents(spark, docs), benchmark, spans_only=True).collect()}
    assert cut[len(docs) - 3] == "so " and len(cut) == len(docs) and cut[5] == docs[4]
    assert not contamination(documents(spark, docs), benchmark.limit(0)).where("contaminated").count()
    assert contamination(documents(spark, docs).limit(0), benchmark).count() == 0


def test_many_separate_benchmark_passages_in_one_text(spark):
    benchmark = spark.createDataFrame([(1, "tiny item"), (2, "item x"), (3, "tiny")], "item_id long, text string")
    docs = documents(spark, ["tiny item . word word " * 40_000])
    start = time.monotonic()
    found = contamination(docs, benchmark).selectExpr("n_hit", "size(spans) as spans", "items").first()
    assert (found["n_hit"], found["spans"], found["items"]) == (80_000, 40_000, ["1", "3"])
    assert time.monotonic() - start < 15


def test_exact_duplicates_match_brute_force(spark):
    docs = ODD + ["a b c", "ab c", "abc", "a  bc", "A b c", "a bc", "a  bc"]
    got = {r["doc_id"]: r for r in exact_duplicate_groups(documents(spark, docs)).collect()}
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in enumerate(docs, 1)}
    for i, p in plain.items():
        same = [j for j in plain if plain[j] == p]
        best = min(same, key=lambda j: (-len(docs[j - 1] or ""), j))
        r = got[i]
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (best, len(same), best == i, hashlib.sha256(p.encode()).hexdigest())
    both = documents(spark, docs).union(documents(spark, docs))
    kept = [r["doc_id"] for r in drop_exact_duplicates(both).collect()]
    assert sorted(kept) == sorted(i for i, r in got.items() if r["kept"])
    assert exact_duplicate_groups(both.limit(0)).count() == 0
    assert exact_duplicate_groups(both.selectExpr("cast(null as long) as doc_id", "text")).where("kept").count() == len(set(plain.values()))


def test_exact_duplicates_with_shared_and_missing_ids(spark):
    rows = [(1, "a b"), (1, "c"), (1, "ab"), (None, "d"), (None, "d"), (2, "c"), (None, "e")]
    left = drop_exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r["text"], r["doc_id"] or 0) for r in left) == [("a b", 1), ("c", 1), ("d", 0), ("e", 0)]


def test_shards_are_even_and_keep_equal_texts_together(spark, texts):
    docs = ["same text here"] * 400 + [prose(RANDOM.randint(1, 80)) for _ in range(1500)] + ["twin", "twin", None]
    rows = balanced_shards(documents(spark, docs), 4).collect()
    assert len(rows) == len(docs)
    by_text, sizes, slots = {}, [0] * 4, [[] for _ in range(4)]
    for r in rows:
        text = docs[r["doc_id"] - 1] or ""
        assert r["size"] == len(text.encode()) + 1 and r["text_crc32"] == zlib.crc32(text.encode())
        by_text.setdefault(text, set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in by_text.values())
    assert max(sizes) <= 1.01 * min(sizes)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    crowd = balanced_shards(documents(spark, ["copied"] * 300 + ["other"] * 10), 3).groupBy("shard").sum("size").collect()
    assert len(crowd) == 3
    assert balanced_shards(documents(spark, ["a"]).limit(0), 4).count() == 0


def test_shards_share_the_tokens_of_unspaced_text(spark):
    from tokenizers import Tokenizer

    unspaced = ["".join(map(chr, RANDOM.choices(range(0x4E00, 0x5E00), k=RANDOM.randint(5, 60)))) for _ in range(700)]
    docs = unspaced + [prose(RANDOM.randint(1, 60)) for _ in range(700)]
    tokenizer = Tokenizer.from_str(read_tokenizer(spark))
    held = [0] * 4
    for r in balanced_shards(documents(spark, docs), 4).collect():
        assert r["tokens"] == len(tokenizer.encode(docs[r["doc_id"] - 1], add_special_tokens=False).ids)
        held[r["shard"]] += r["tokens"]
    assert max(held) <= 1.05 * min(held)


@pytest.mark.parametrize("plan", [exact_complement_plan, best_fit_decreasing_plan])
def test_plans_hold_every_piece_once(plan):
    for capacity, n in ((10, 30), (64, 400), (4096, 3000)):
        counts: dict[int, int] = {}
        for _ in range(n):
            length = min(capacity, 1 + int(RANDOM.expovariate(4 / capacity)))
            counts[length] = counts.get(length, 0) + 1
        held: dict[int, int] = {}
        sequences = 0
        for layout, times in plan(dict(counts), capacity):
            assert sum(layout) <= capacity and times > 0
            sequences += times
            for length in layout:
                held[length] = held.get(length, 0) + times
        assert held == counts
        least = -(-sum(k * v for k, v in counts.items()) // capacity)
        assert sequences <= least * 1.02 + 2
    assert list(plan({}, 10)) == []


def test_packing_is_lossless(spark, texts):
    encode = text_encoder(read_tokenizer(spark))
    ids = {i: np.frombuffer(encode(t or "") + np.uint32(1).tobytes(), dtype="<u4") for i, t in enumerate(texts, 1)}
    rows = pack_documents(documents(spark, texts), capacity=256).collect()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
        assert r["start"] == 256 * r["piece"]
    assert max(ends.values()) <= 256 and sum(r["length"] for r in rows) == sum(map(len, ids.values()))

    both = documents(spark, texts).union(documents(spark, texts).where("doc_id = 4"))
    parts: dict[int, dict[int, np.ndarray]] = {}
    total = 0
    for r in pack_token_matrix(both, capacity=256).collect():
        matrix_row = np.frombuffer(r["token_ids"], dtype="<u2")
        assert len(matrix_row) == 256 and r["segment_ends"][0] == 0 and r["segment_ends"][-1] == r["n_tokens"]
        assert list(r["position_resets"]) == list(r["segment_ends"][:-1]) and not matrix_row[r["n_tokens"] :].any()
        total += r["n_tokens"]
        for part, a, b in zip(r["documents"], r["segment_ends"], r["segment_ends"][1:]):
            parts.setdefault(part["id"], {})[part["piece"]] = matrix_row[a:b]
    assert total == sum(map(len, ids.values())) + len(ids[4])
    for i, want in ids.items():
        assert np.array_equal(np.concatenate([p for _, p in sorted(parts[i].items())]), want)
    assert pack_documents(both.limit(0)).count() == 0 and pack_token_matrix(both.limit(0)).count() == 0


def test_word_lookup_gives_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    definition = read_tokenizer(spark)
    tokenizer, encode = Tokenizer.from_str(definition), text_encoder(definition)
    alphabet = "aAzZ019 \t\n.,'!?éÉßẞİΣ数́  <|>"
    for text in ODD[3:] + ["it's can't. A<|endoftext|>b", "ǅ ﬁ Å K"] + ["".join(RANDOM.choices(alphabet, k=40)) for _ in range(300)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_remembered_words_hold_their_memory_limit(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "CACHE_BYTES", 20_000)
    definition = read_tokenizer(spark)
    tokenizer = Tokenizer.from_str(definition)
    words = tokens._Words(tokenizer, "<u4")
    unspaced = ["".join(map(chr, RANDOM.choices(range(0x4E00, 0x5E00), k=n))) for n in (3, 80, 5_000) for _ in range(40)]
    for word in unspaced + VOCABULARY:
        assert np.frombuffer(words[word], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids
        assert sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in words.items()) <= 20_000
    assert words and max(map(len, words)) < 1_000


def test_languages_of_held_out_text(spark):
    # Invented languages: words over different syllables.
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schen", "ung", "ver", "lich"], "cc": ["ção", "nhe", "lo", "qui"]}
    made = lambda lang, n: " ".join("".join(RANDOM.choices(syllables[lang], k=3)) for _ in range(n))
    learned = spark.createDataFrame([(made(k, 60), k) for k in syllables for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    samples = language_samples(learned)
    held = [(k, made(k, n)) for k in syllables for n in (8, 40, 3000)]
    got = {r["doc_id"]: r for r in identify_language(documents(spark, [t for _, t in held] + [None, "", "12 !?"]), samples).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 10)] == [k for k, _ in held]
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (10, 11, 12))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert identify_language(documents(spark, ["abc"]), {}).first()["lang_pred"] == "und"


def test_phrase_counts_match_brute_force():
    samples = {"aa": prose(300), "bb": prose(200).upper(), "cc": "数据 仓库 données"}
    parser = CrossParser(samples)

    def phrases(text: str, sample: str) -> int:
        """Longest matches from left to right; an unknown character is a phrase of its own."""
        count, at = 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1] in sample:
                end += 1
            count, at = count + 1, end
        return count

    texts = [prose(n) for n in (1, 5, 30)] + ["q", "qq数据z", "数据仓库", "données x données", edited(samples["aa"][:180], 3)]
    bits, _ = parser.costs_of(texts)
    for text, row in zip(texts, bits):
        for language, cost, unit in zip(parser.languages, row, parser.costs):
            assert round(cost / unit) == phrases(text.lower() + " ", samples[language].lower() + " "), (text, language)


def test_languages_that_differ_late_or_in_rare_letters(spark):
    """Invented languages: two that share 5,000 characters of opening text, two with 900 letters each."""
    opening = prose(1_000)
    letters = {"cc": range(0x4E00, 0x4E00 + 900), "dd": range(0x4E00 + 600, 0x4E00 + 1_500)}
    words = {"aa": ["kalomi", "tuka", "milotu"], "bb": ["schenung", "verlich", "ungver"]}

    def made(language: str) -> str:
        if language in letters:
            return "".join(map(chr, RANDOM.choices(letters[language], k=400)))
        return f"{opening} {' '.join(RANDOM.choices(words[language], k=900))}"

    learned = spark.createDataFrame([(made(k), k) for k in ("aa", "bb", "cc", "dd") for _ in range(40)], "text string, lang string")
    held = [k for k in ("aa", "bb", "cc", "dd") for _ in range(5)]
    got = identify_language(documents(spark, [made(k) for k in held]), language_samples(learned)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == held


def test_quality_and_toxicity_of_odd_tables(spark, texts):
    docs = documents(spark, texts)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r[0] for r in docs.select(quality_score(docs, none)).collect()} == {0.5}
    assert {r["score"] for r in toxicity_scores(docs, none).collect()} == {0.0}
    both = spark.createDataFrame([(1, 0), (2, 1), (901, 1)], "doc_id long, toxic int")
    assert toxicity_scores(docs.limit(0), both).count() == 0
    assert {round(r["score"], 3) for r in toxicity_scores(docs.where("doc_id > 2"), both).collect()} == {0.667}
    assert toxicity_scores(docs, both).where("score between 0 and 1").count() == len(texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality")
    assert drop_low_quality(docs, labels, 0.0).count() == len(texts)


def test_held_out_quality_and_toxicity(spark):
    """Invented documents: bad ones shout, toxic ones hold made-up insults."""
    rows = []
    for i in range(900):
        bad, toxic = i % 3 == 0, i % 4 == 0
        text = prose(60)
        if toxic:
            text = edited(text, 1).replace(" ", " you zworg ", 2).replace(" ", " blarf ", 1)
        rows.append((i, text.upper().replace(" ", "!! ") if bad else text, int(not bad), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(4).cache()
    docs, labels = table.select("doc_id", "text"), table.where("doc_id % 5 > 0").select("doc_id", "quality", "toxic")
    scored = table.where("doc_id % 5 = 0").select("quality", quality_score(docs, labels).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored)
    toxic = toxicity_scores(docs, labels).join(table, "doc_id").where("doc_id % 5 = 0").collect()
    assert sum((r["score"] >= 0.7) == (r["toxic"] == 1) for r in toxic) >= 0.97 * len(toxic)


def test_telling_words_late_in_long_texts(spark):
    """Invented documents that differ only after their first 20,000 characters."""
    start = prose(4_000)
    rows = []
    for i in range(160):
        bad, toxic = i % 2 == 0, i % 4 < 2
        end = prose(1_500)
        rows.append((i, f"{start} {end.upper().replace(' ', '!! ') if bad else end} {'you zworg blarf ' * 3 * toxic}", int(not bad), int(toxic)))
    assert len(start) > 20_000
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").repartition(4).cache()
    docs, labels = table.select("doc_id", "text"), table.where("doc_id % 5 > 0").select("doc_id", "quality", "toxic")
    scored = table.where("doc_id % 5 = 0").select("quality", quality_score(docs, labels).alias("score")).collect()
    assert all((r["score"] >= 0.5) == (r["quality"] == 1) for r in scored)
    toxic = toxicity_scores(docs, labels).join(table, "doc_id").where("doc_id % 5 = 0").collect()
    assert all((r["score"] >= 0.7) == (r["toxic"] == 1) for r in toxic)


def test_main_text(spark):
    template = '<div id="x1"><p>Our site since 1999</p></div>'
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav>' + template
        + '<article class="post"><h1>Head&amp;line</h1><p>First <b>bo</b>ld\n text<br>next<p>Second&nbsp;&lt;one&gt;</p>'
        '<div class="comments"><p>Nice post</p></div><form>Sign up</form><script>var a="</p>";</script></article>'
        '<aside>More</aside><div class="cookie-notice">Cookies</div><footer>&copy; me</footer>'
    )
    plain = template + "<div><p>Story {0} alone</p></div>"
    rows = [(i, f"https://a.example/{i}", page) for i in range(3)]
    rows += [(i, f"http://A.example/{i}", plain.format(i)) for i in range(3, 20)]
    rows += [(20, None, None), (21, "odd", ""), (22, "https://b.example", template), (22, "https://b.example", template), (None, None, "<p>a<")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    assert texts[0] == "Head&line First bold text next Second <one>"
    assert texts[7] == "Story 7 alone" and texts[20] == texts[21] == "" and texts[22] == "Our site since 1999" and texts[None] == "a<"


def test_main_text_keeps_a_story_served_many_times(spark):
    story = "<div><p>The same story</p></div>"
    rows = [(i, f"https://copies.example/{i}", story) for i in range(12)]
    rows += [(i, f"https://large.example/{i}", (story if i < 32 else "") + f"<div><p>Page {i}</p></div>") for i in range(20, 80)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert texts[3] == "The same story" and texts[25] == "The same story Page 25" and texts[70] == "Page 70"


def test_main_text_drops_repeated_lines_and_keeps_wrapped_articles(spark):
    page = (
        "<body><p>Read daily since 1999</p><div class='layout has-sidebar'><article><h1>Story {0}</h1><p>Told<br>once {0}"
        "<p>Write to the editor</p></article><div class='sidebar'>Other {0}</div></div></body>"
    )
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {i: f"Story {i} Told once {i} Write to the editor" for i in range(12)}


@pytest.mark.parametrize("html, text", [
    ('<article><section id="search">Found</section><div class="market-share">Shares</div></article>', "Found Shares"),
    ('<article><div class="mt-4 hidden md:block">Wide</div><div hidden>Gone</div><div style="display: none">Gone</div></article>', "Wide"),
    ("<article><p data-x=it's>Don't go</p></article>", "Don't go"),
    ('<article><p title="5" tall">Tall</p></article>', "Tall"),
    ('<article>Story<section class="comments"><article class="comment">Nice</article></section></article><article class="comment">Me too</article>', "Story"),
    ('<div class="comments"><article>Nice</article></div><form><main><header>Title</header>Story</main></form><div class="header">Site</div>', "Title Story"),
    ('<article>Story<div class="sidebar">More</div><form>Sign up</form></article><aside><article>Teaser</article></aside>', "Story"),
])
def test_what_counts_as_article_text(html, text):
    assert " ".join(part for part, _, may in page_parts(html) if may) == text


def test_text_in_articles_is_never_template_and_subtrees_elsewhere_are(spark):
    rng = random.Random(8)
    boxes = [f"<div><p>{name}</p><ul><li>{name} 1<li>{name} 2</ul></div>" for name in "abcdefgh"]
    chosen = [[i for i in range(8) if rng.random() < (i + 1) / 10] for _ in range(40)]
    rows = [(n, f"https://a.example/{n}", "".join(boxes[i] for i in of_page) + f"<article><h1>Weather</h1><p>Dry and sunny.</p>{n}</article>") for n, of_page in enumerate(chosen)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    recurring = {i for i in range(8) if sum(i in of_page for of_page in chosen) >= 10}
    assert 2 < len(recurring) < 8
    for n, of_page in enumerate(chosen):
        kept = "".join(f"{'abcdefgh'[i]} {'abcdefgh'[i]} 1 {'abcdefgh'[i]} 2 " for i in of_page if i not in recurring)
        assert got[n] == f"{kept}Weather Dry and sunny. {n}"


def test_unclosed_tags_are_read_in_little_time():
    assert page_parts("<p>a</p>" + "<a " * 400_000)[0][0] == "a"
    assert len(page_parts("<div><p>x" * 50_000)) == 50_000


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the corpus tables")
def test_jobs_return_a_row_per_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (corpus_jobs.document_languages, corpus_jobs.document_quality, corpus_jobs.document_shards, corpus_jobs.benchmark_contamination):
        assert job(spark, folder).select("doc_id").distinct().count() == n
