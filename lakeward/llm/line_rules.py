"""Line-first cleaning: judge lines before judging documents.

Web text is often a good article wrapped in menus and notices. Lines that
look like navigation, notices or symbol noise are removed first, and only a
document that loses too much of its text that way is rejected. Everything is
expressed with SQL functions over one row per document, so a document of any
length is cleaned where it is scanned, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.session import read_table

#: Word separators: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50
#: A line is a menu when this many link separators stand in it.
NAVIGATION = r"(?:[|»›•·][^|»›•·]*){3}"
#: Notices found on most sites whatever their subject.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|use of cookies|accept cookies"
    r"|enable javascript|log ?in to|sign up for|subscribe to our|click here|back to top|share this)\b"
)
SENTENCE_MARK = r"[.!?:;,…。！？]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ``SPACE``."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def repeated_window_words(ws: Column) -> Column:
    """How many words stand in a run of three that occurs twice or more in ``ws``."""

    def positions(entries: Column, same: Callable[[Column, Column], Column], at: Callable[[Column], Column]) -> Column:
        # Equal runs are neighbours once sorted; the comparison with a missing neighbour is null.
        twice = F.filter(entries, lambda a, i: same(a, F.get(entries, i - 1)) | same(a, F.get(entries, i + 1)))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda a: F.array(at(a), at(a) + 1, at(a) + 2)))))

    def count(hashes: Column) -> Column:
        # Texts of up to 2^16 words sort plain numbers, 47 bits of hash before 16 of position.
        packed = F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 17), 16) + i))
        short = _let(packed, lambda e: positions(e, lambda a, b: a.bitwiseXOR(b) < 1 << 16, lambda a: a.bitwiseAND(0xFFFF)))
        paired = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i"))))
        long = _let(paired, lambda e: positions(e, lambda a, b: a["h"] == b["h"], lambda a: a["i"]))
        none = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(none, 0).when(F.size(hashes) < 1 << 16, short).otherwise(long)

    runs = F.transform(
        F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2))
    )
    return F.when(F.size(ws) < 4, 0).otherwise(_let(runs, count))


def symbol_count(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def line_passes(line: Column) -> Column:
    """Whether a line reads as text; short lines such as headings need no punctuation.

    The costly patterns run only on lines that a cheap test singles out.
    """
    n = F.size(F.split(line, " "))
    menu = line.rlike("[|»›•·]") & line.rlike(NAVIGATION)
    notice = (F.length(line) <= 200) & line.rlike(BOILERPLATE)
    noise = line.rlike(f"[{SYMBOLS}]") & (symbol_count(line) * 5 > n)
    return ~(menu | notice | noise | (~line.rlike(SENTENCE_MARK) & (n >= 10)))


def clean(documents: DataFrame) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a
    word that equal an earlier line), n_repeat_words, base_failed (under 50
    words, or over half of them in repeated runs), lost_words, kept and
    clean_text (the lines that passed). A null text counts as empty, fails the
    base rules and has an empty clean text. Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))

    def judge(t: Column) -> Column:
        def measure(ws: Column) -> Column:
            full = F.filter(F.split(t, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
            return F.struct(
                F.size(ws).cast("long").alias("n_words"),
                F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
                symbol_count(t).cast("long").alias("n_symbols"),
                _let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeated_window_words(ws).cast("long").alias("n_repeat_words"),
                F.array_join(F.filter(F.split(t, "\n"), line_passes), "\n").alias("clean_text"),
            )

        return _let(words(t), measure)

    # One generated row per document keeps the measures from being computed once per use.
    m = documents.select("doc_id", F.inline(F.array(_let(text, judge))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = F.col("n_words") - F.size(words(F.col("clean_text")))
    return m.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        lost.alias("lost_words"), (~failed & (100 * lost <= MAX_LOST_PERCENT * F.col("n_words"))).alias("kept"), "clean_text",
    )


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, without the texts."""
    return clean(read_table(spark, tables_dir, "documents")).drop("clean_text")
