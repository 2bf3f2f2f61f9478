"""Group the spelling variants of a corpus's words.

Words are near if one inserted, deleted or replaced letter turns one into the
other.  Seen as a vector that counts its letters, a word then differs from a
near word of the same length in two places at most, and from a shorter or
longer one in one.  The places are dealt over a few parts, all but two (or one)
of which must be equal: each vector is listed under every such choice of parts,
and the words of vectors listed alike are compared.  Words with the same letters
in another order share one vector and are never near each other.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import written

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Parts of the vector, and how many of them may differ.
REPLACED = (7, 2)
INSERTED = (4, 1)


def count_words(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """How often each word of the column ``word`` occurs: ``word, n``; short and rare words are left out."""
    counts = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least_count)


def lower_words(text: Column) -> Column:
    """All runs of Latin letters of a text, A-Z in lower case (null: none)."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0)), F.array().cast("array<string>"))


def _choices(places: Column, parts: int, differing: int) -> Column:
    """A hash of the places for each choice of the parts that must be equal."""

    def part(n: int) -> Column:
        return F.xxhash64(F.array_sort(F.filter(places, lambda place: F.pmod(place, F.lit(parts)) == n)))

    def chosen(hashes: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(parts), F.lit(n), *[hashes[p] for p in kept]) for n, kept in enumerate(combinations(range(parts), parts - differing))])

    return F.transform(F.array(F.array(*[part(n) for n in range(parts)])), chosen)[0]


def signatures(letters: Column) -> Column:
    """The hashes under which the sorted ``letters`` of a word are listed.

    Vectors of one length meet under it; a vector meets longer ones under its
    own length and shorter ones under one letter less.
    """
    size = F.char_length(letters)

    def listed(letters: Column) -> Column:
        # The k-th occurrence of a letter is a place of its own.
        places = F.transform(letters, lambda letter, i: F.xxhash64(letter, i - F.array_position(letters, letter)))
        return F.transform(F.array(places), lambda p: F.concat(
            F.transform(_choices(p, *REPLACED), lambda s: F.xxhash64(s, size)),
            F.flatten(F.transform(_choices(p, *INSERTED), lambda s: F.array(F.xxhash64(s, size), F.xxhash64(s, size - 1)))),
        ))[0]

    return F.transform(F.array(F.split(letters, "")), listed)[0]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words in both directions: ``word, near, near_n``.

    ``vocabulary`` holds ``word, n``, one row per word.
    """
    words = written(vocabulary.select(F.array_join(F.array_sort(F.split("word", "")), "").alias("letters"), "word", "n"), "word-letters")
    vectors = words.select("letters").distinct()
    listed = written(vectors.select("letters", F.explode(signatures(F.col("letters"))).alias("signature")), "word-signatures")
    alike = listed.join(listed.select("signature", F.col("letters").alias("others")), "signature").where("letters < others")
    others = words.select(F.col("letters").alias("others"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = written(alike.select("letters", "others").distinct(), "word-vectors").join(words, "letters").join(others, "others").where(
        F.levenshtein("word", "near", 1) == 1
    )
    both = F.explode(F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("p")).select("p.*")


def root_forms(forms: DataFrame) -> DataFrame:
    """Where each word's chain of forms ends: ``word, root``; ``forms`` holds ``word, form``, null at an end.

    Each pass lets a word jump to where its form has got to, so the passes grow
    with the logarithm of the longest chain.
    """
    at = written(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        ahead = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = written(at.join(ahead, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "word-roots")
        at = jumped.select("word", "root")
        if jumped.where("moved").isEmpty():
            return at


def group_variants(vocabulary: DataFrame) -> DataFrame:
    """The usual form of each word of ``vocabulary`` (``word, n``, one row per word).

    Returns ``word, form, root, n, n_near, form_n``.  A word's form is its most
    frequent near word (the first in code-point order of equally frequent
    ones), if that occurs at least twice as often, else null; ``root`` is where
    following the forms ends.  An empty vocabulary gives an empty result.
    """
    vocabulary = written(vocabulary.select("word", "n"), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = -F.col("best.less") >= 2 * F.col("n")
    forms = written(vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.less")).alias("form_n"),
    ), "word-forms")
    return forms.join(root_forms(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")


def variants_of_words(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Spelling variants among all rows of the column ``word``, as :func:`group_variants` returns them."""
    return group_variants(count_words(words, least_letters, least_count))


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Spelling variants among the words of all texts, as :func:`group_variants` returns them.

    Null and empty texts have no words, repeated rows count each, and other
    columns are ignored.
    """
    return variants_of_words(docs.select(F.explode(lower_words(F.col(text_col))).alias("word")), least_letters, least_count)
