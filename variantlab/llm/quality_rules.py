"""Quality rules for whole texts: measures, bounds, one projection.

Measures are built-in column expressions, the bounds stand in a table, and both
together become a single projection without any function of our own in it.

Results: a NULL text has no words.  A text without words fails.  Ratios of texts
without words or lines are NULL and never fail a text by themselves.  Rows are
judged one by one, so repeated rows get equal verdicts; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantlab.llm.common import WORD, bound

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MARKS = "[!?]"

# Frequent function words of English, German, French and Spanish, counted as they
# stand here, not in capitals or before a comma.
STOP_WORDS = (
    "the of and to in is that for it with as was on are be this by from or an "
    "der die das und ist nicht ein eine zu den mit von auf für im sich auch dem "
    "le la les des et est une dans que pour pas du sur au plus qui en de un "
    "el los las una por con para del se no al lo su es y"
).split()

Rule = tuple[str, str, float, float]

# What is counted, per what, and the least and most of this ratio in a good text.
RULES: tuple[Rule, ...] = (
    ("word_chars", "n_words", 2.5, 15.0),
    ("n_symbols", "n_words", 0.0, 0.1),
    ("n_marks", "n_words", 0.0, 0.5),
    ("n_stop_words", "n_words", 0.03, 1.0),
    ("n_dup_lines", "n_lines", 0.0, 0.5),
)


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def _covered(places: Column, width: int) -> Column:
    """How many words windows of ``width`` words cover, given their ascending places."""
    steps = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(width)), F.lit(width)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _with_equal_neighbour(ordered: Column, equal: Callable[[Column, Column], Column]) -> Column:
    """Elements of a sorted array that equal the one before or after them."""
    return F.filter(ordered, lambda x, i: equal(x, F.get(ordered, i + 1)) | equal(x, F.get(ordered, i - 1)))


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that the text has twice or more.

    Windows are sorted as numbers first, some bits of a hash before the place;
    only those that share these bits with another are compared word by word.
    """
    place_bits = 30  # a text has fewer than 2^30 words

    def window(i: Column) -> list[Column]:
        return [F.get(words, i + k) for k in range(width)]

    numbers = F.slice(
        F.transform(words, lambda _, i: F.shiftleft(F.xxhash64(*window(i)), place_bits).bitwiseOR(i.cast("bigint"))),
        F.lit(1),
        F.greatest(F.size(words) - (width - 1), F.lit(0)),
    )
    alike = bound(F.sort_array(numbers), lambda s: _with_equal_neighbour(s, lambda x, y: F.shiftright(x.bitwiseXOR(y), place_bits) == 0))
    spelled = F.transform(
        F.transform(alike, lambda x: x.bitwiseAND((1 << place_bits) - 1).cast("int")),
        lambda i: F.struct(F.struct(*window(i)).alias("words"), i.alias("i")),
    )
    found = bound(F.sort_array(spelled), lambda s: _with_equal_neighbour(s, lambda x, y: x["words"] == y["words"]))
    return bound(F.sort_array(F.transform(found, lambda w: w["i"])), lambda places: _covered(places, width))


def _counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_marks": F.regexp_count(text, F.lit(MARKS)),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(words),
    }
    return F.struct(*(c.cast("bigint").alias(name) for name, c in counts.items()))


def counts(text: Column) -> Column:
    """Struct of everything that rules may count in a text."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD))
    return bound(F.struct(whole.alias("text"), words_of(whole).alias("words"), lines.alias("lines")), lambda t: _counts(t["text"], t["words"], t["lines"]))


def passes(found: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether every ratio of ``counts`` lies within the bounds of its rule."""
    verdict = F.lit(True)
    for part, whole, least, most in rules:
        ratio = F.try_divide(found[part], found[whole])
        verdict &= F.coalesce(ratio.between(least, most), F.lit(True))
    return verdict


def judged(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Add the counts, ``base_failed`` (fewer than ``min_words`` words, or more
    than ``max_repeated`` percent of them in repeated windows) and ``kept``, as the
    struct ``quality``."""
    def verdict(found: Column) -> Column:
        failed = (found["n_words"] < min_words) | (100 * found["n_repeat_words"] > max_repeated * found["n_words"])
        return found.withField("base_failed", failed).withField("kept", ~failed & passes(found, rules))

    return docs.withColumn("quality", bound(counts(docs["text"]), verdict))
