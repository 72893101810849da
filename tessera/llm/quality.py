"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

A line fails if it is boilerplate (licence, copyright, cookie and sign-up notices),
navigation (short labels between separators), or wrong in punctuation (symbols stuck to
many of its words, or a long run of words without any sentence mark). Repeated lines and
word windows are counted for the whole text. Everything is column expressions within the
row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import WHITE_SPACE, let, word_count, words

SYMBOLS = "#*$%&|<>"
BOILERPLATE = (r"(?i)\b(licen[sc]ed? under|(public|mit|apache|bsd) licen[sc]e|all rights reserved|copyright|"
               r"privacy policy|terms of (use|service)|use of cookies|accept cookies|enable javascript|"
               r"(sign|log) (in|up) to|subscribe to|share this)\b|©")
NAVIGATION = r"(?:[|»›·•>]|::)[^|»›·•>]{0,40}(?:[|»›·•>]|::)"
SENTENCE_MARK = r"[.!?;:,…。！？؟।]"
MARKED_WORD = r"[#*$%&|<>]{2,}"


def line_fails(line: Column) -> Column:
    """Whether a line that has words breaks a rule."""
    count = word_count(line)
    marked = F.regexp_count(line, F.lit(MARKED_WORD))
    return (line.rlike(BOILERPLATE) & (count <= 40)
            | line.rlike(NAVIGATION) & (F.regexp_count(line, F.lit(r"[|»›·•>]|::")) * 5 >= count)
            | (marked * 4 > count)
            | (count > 60) & ~line.rlike(SENTENCE_MARK))


def repeated_words(tokens: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Texts without a repeat, the usual case, are done
    after one pass; else equal windows are brought together by sorting, and the places they
    cover are added up in order.
    """
    hashes = F.transform(F.sequence(F.lit(1), F.size(tokens) - width + 1), lambda i: F.xxhash64(
        *[F.element_at(tokens, (i + k).cast("int")) for k in range(width)]))
    return F.when(F.size(tokens) < width, F.lit(0)).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(_repeated_places(h), width))))


def _repeated_places(hashes: Column) -> Column:
    """Places whose hash occurs more than once, in order."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(placed, lambda s: F.sort_array(F.filter(
        F.transform(s, lambda x, k: F.when(
            (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull())))


def _covered(places: Column, width: int) -> Column:
    return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(width), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])


def clean_lines(docs: DataFrame, max_lost: float = 0.5, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """All columns of ``docs`` with counts, cleaned_text, base_failed and kept.

    Counts are n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with
    a word that equal an earlier one) and n_repeat_words. A text fails the base rules with
    fewer than ``min_words`` words or more than ``max_repeated`` of them in repeated windows.
    It is kept if it passes these and its failed lines hold at most ``max_lost`` of its word
    characters. Null, empty and blank texts have counts 0 and fail. Rows are independent:
    repeats and nulls elsewhere pass through; columns named like the new ones are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, WHITE_SPACE, "")
    lines = F.split(text, "\n", -1)
    worded = F.filter(lines, lambda x: F.translate(x, WHITE_SPACE, "") != "")
    good = F.filter(lines, lambda x: (F.translate(x, WHITE_SPACE, "") == "") | ~line_fails(x))
    return (docs
            .withColumn("n_words", word_count(F.col("text")))
            .withColumn("n_repeat_words", let(words(F.col("text")), repeated_words).cast("bigint"))
            .withColumn("word_chars", F.length(bare).cast("bigint"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"))
            .withColumn("n_dup_lines", (F.size(worded) - F.size(F.array_distinct(worded))).cast("bigint"))
            .withColumn("cleaned_text", F.array_join(good, "\n"))
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (F.col("n_repeat_words") > max_repeated * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (
                F.length(F.translate("cleaned_text", WHITE_SPACE, "")) >= (1 - max_lost) * F.col("word_chars"))))
