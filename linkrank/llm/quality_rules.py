"""Quality rules: a table of thresholds on simple measures of a text.

The table becomes one projection of Spark expressions over the rows, so a text
is measured where it is read and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words of a passage that counts as repeated

# Frequent function words of English, German, Spanish and French.
STOP_WORDS = (
    "a and are as at be by for in is it of on that the this to was with "
    "das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "con de del el en la las los no para por que se su un una y "
    "dans du est et le les par pas pour qui sur une"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure (SQL over the measured columns) and the range in which a text passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# A text fails these two outright.
BASE_RULES = (
    Rule("words", "n_words", least=10),
    Rule("repeated_words", "100 * n_repeat_words - 20 * n_words", most=0),
)
RULES = (
    Rule("word_length", "word_chars / n_words", least=3, most=10),
    Rule("symbols_a_word", "n_symbols / n_words", most=0.1),
    Rule("stop_words", "n_stop_words / n_words", least=0.05),
    Rule("words_with_letters", "n_letter_words / n_words", least=0.7),
    Rule("repeated_lines", "n_dup_lines / n_lines", most=0.3),
    Rule("cut_off_lines", "n_cut_lines / n_lines", most=0.3),
)


def _given(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in a run of ``window`` words that occurs twice or more in the text.

    Runs are compared by 64-bit hashes.  Only texts in which some hash occurs
    twice are looked at closer: sorted, equal hashes are neighbours, so the work
    grows with the length of the text and not with its square.
    """

    def runs(hashes: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.when(F.size(hashes) > window, F.transform(at, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)])))

    def placed(runs: Column) -> Column:
        each = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), F.sort_array(each))

    def repeated(runs: Column) -> Column:
        same = F.filter(runs, lambda x, i: (x["run"] == F.when(i > 0, F.get(runs, i - 1)["run"])) | (x["run"] == F.get(runs, i + 1)["run"]))
        return F.sort_array(F.transform(same, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        # A run adds the words up to the next run's start.
        added = F.transform(starts, lambda at, i: F.least(F.lit(window), F.get(starts, i + 1) - at))
        return F.aggregate(added, F.lit(0), lambda total, n: total + n)

    found = F.transform(words, lambda word: F.xxhash64(word))
    for step in (runs, placed, repeated, covered):
        found = _given(found, step)
    return F.coalesce(found, F.lit(0)).cast("long")


def _measures(text: Column) -> Column:
    """All measures of one text, which is split into words and lines once."""
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def count(found: Column) -> Column:
        return F.size(found).cast("long")

    def measured(split: Column) -> Column:
        words, lines = split["words"], split["lines"]
        return F.struct(
            count(words).alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.size(F.split(text, f"[{SYMBOLS}]")) - 1).cast("long").alias("n_symbols"),
            (count(lines) - count(F.array_distinct(lines))).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            count(lines).alias("n_lines"),
            count(F.filter(lines, lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"))).alias("n_cut_lines"),
            count(F.filter(words, lambda word: word.rlike(r"\p{L}"))).alias("n_letter_words"),
            count(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
        )

    return _given(F.struct(words.alias("words"), lines.alias("lines")), measured)


def _passes(rules: Sequence[Rule]) -> Column:
    """One condition for a whole table of rules."""
    kept = F.lit(True)
    for rule in rules:
        measure = F.expr(rule.measure)
        if rule.least is not None:
            kept = kept & (measure >= rule.least)
        if rule.most is not None:
            kept = kept & (measure <= rule.most)
    return kept


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Measure every text and judge it by ``rules``.

    Returns one row per row of ``docs``: ``id_col``, the counts that rules may
    use (``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_lines``, ``n_cut_lines``, ``n_letter_words``,
    ``n_stop_words``), ``base_failed`` (fewer than ten words, or more than a
    fifth of them in repeated passages) and ``kept``.

    * Null, empty and wordless texts count 0 everywhere and fail.
    * Repeated rows and null ids are judged like any other row; other columns
      are ignored; an empty table gives an empty result.
    """
    measured = docs.select(F.col(id_col).alias("id"), _measures(F.coalesce(F.col(text_col), F.lit(""))).alias("m"))
    judged = measured.select("id", "m.*").withColumn("base_failed", ~_passes(BASE_RULES))
    verdict = F.when(F.col("base_failed"), False).otherwise(_passes(rules))
    return judged.withColumn("kept", verdict).withColumnRenamed("id", id_col)
