"""Cleans texts line by line, then judges documents by what is left.

Each line is checked on its own for decoration, navigation, shouting and boilerplate. Lines
that fail are taken out, and a document that loses too much of its text that way is rejected
as a whole. Documents that are very short or repeat the same few words are rejected as well.
Everything is a Column expression over one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.columns import SPACE, let, words

SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
#: Most words, in percent, that may stand in 3-word windows found twice or more.
MOST_REPEATED_PERCENT = 50
#: Most words, in percent, that may stand in lines that fail.
MOST_LOST_PERCENT = 30
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept cookies|we use cookies"
    r"|enable javascript|subscribe to our newsletter|log ?in to (comment|continue)|back to top|lorem ipsum)\b"
)


def _repeated_words(found: Column) -> Column:
    """Words that stand in a 3-word window which the text has twice or more."""
    n = F.size(found)
    window = lambda i: F.struct(F.xxhash64(found[i], found[i + 1], found[i + 2]).alias("key"), i.alias("at"))
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window))
    twice = lambda all_: F.filter(
        F.transform(
            all_,
            lambda w, i: F.when((w["key"] == F.get(all_, i - 1)["key"]) | (w["key"] == F.get(all_, i + 1)["key"]), w["at"]),
        ),
        lambda at: at.isNotNull(),
    )
    # Each window adds its three words, or as many as stand before the next repeated window.
    covered = lambda at: F.aggregate(
        F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x
    )
    return F.when(n >= 3, let(windows, lambda w: let(F.sort_array(twice(w)), covered))).otherwise(0)


def _line_fails(line: Column) -> Column:
    """Decoration, navigation, shouting and boilerplate, or no end to a scrap of a sentence."""
    size = F.length(line)
    return (
        (20 * F.regexp_count(line, F.lit(SYMBOLS)) > size)
        | (F.regexp_count(line, F.lit(r"\x20[|»>•·]\x20")) >= 3)
        | (20 * F.regexp_count(line, F.lit("!")) > size)
        | ((size >= 20) & (2 * F.regexp_count(line, F.lit("[A-Z]")) > size))
        | line.rlike(BOILERPLATE)
        | ((size < 20) & ~line.rlike(r"""[.!?:;,"'”»。！？…)]\s*$""") & ~line.rlike(r"[^\x00-\x7F]"))
    )


def judge_lines(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (with ``text``) plus counts and a verdict.

    Added are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words``, ``base_failed`` (too
    few words or too many repeated), ``n_lost_words`` (in lines that fail), ``clean_text`` (the
    other lines) and ``kept``. Null and empty texts have no words and fail. Other columns pass
    through; those of the added names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    count_words = lambda line: F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))
    lines = lambda: F.filter(F.split(text, "\n", -1), has_word)
    failing = F.filter(lines(), _line_fails)
    counted = docs.withColumns(
        {
            "_of_words": let(words(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))),
            "_lines": let(lines(), lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_lost_words": F.aggregate(failing, F.lit(0), lambda a, line: a + count_words(line)).cast("long"),
        }
    )
    judged = counted.withColumns(
        {
            "n_words": F.col("_of_words.n").cast("long"),
            "word_chars": (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": F.col("_lines").cast("long"),
            "n_repeat_words": F.col("_of_words.repeated").cast("long"),
        }
    ).drop("_of_words", "_lines")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumns(
        {
            "base_failed": failed,
            "clean_text": F.array_join(F.filter(F.split(text, "\n", -1), lambda line: ~has_word(line) | ~_line_fails(line)), "\n"),
            "kept": ~failed & (100 * F.col("n_lost_words") <= MOST_LOST_PERCENT * F.col("n_words")),
        }
    )
