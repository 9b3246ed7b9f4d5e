"""Clean texts line by line, then reject documents of which too little is left.

Every line is judged on its own: running text ends in punctuation, menus are strings of short
entries between separators, and notices repeat stock phrases. Failing lines are removed. A
document is rejected if it is too short, repeats itself, or loses too much of its text. All of it
is built-in SQL functions, so no text leaves the JVM.

Most texts are measured in place, in arrays with an entry per word. Very long ones would not fit in
memory that way: they are cut into pieces at line ends and words, which become rows of their own.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.common import WORD_SPACE

SYMBOLS = "#*$%&|<>"

# Phrases of notices and page furniture, in lower case.
BOILERPLATE = [
    "all rights reserved", "accept cookies", "click here", "cookie policy", "enable javascript",
    "gnu general public license", "licensed under", "log in", "privacy policy", "read more",
    "sign up", "subscribe to", "terms of service", "terms of use",
]
_NOTICE = r"(?<![\p{L}\p{N}])(?:" + "|".join(BOILERPLATE) + r")(?![\p{L}\p{N}])"
# A closing mark, possibly followed by quotes or brackets.
_SENTENCE_END = r"[.!?:;…][\"'»”’)\]]*\s*$"
# The marks of other scripts; Thai and Lao have none. Apart, as most lines need only the quick search.
_OTHER_SENTENCE_END = (
    r"(?:[\u0589\u061B\u061F\u06D4\u0964\u0965\u0F0D\u0F0E\u104A\u104B\u1362\u1367\u1368\u17D4\u17D5\u3002\uFF01\uFF0E"
    r"\uFF1A\uFF1B\uFF1F\uFF61.!?:;…][\"'»”’)\]\u300D\u300F\uFF09]*|[\u0E00-\u0EFF])\s*$")

# Pieces of a text: this many characters, and on to the end of the line or word. The second group is
# the four words after the piece, which windows that begin in it reach into.
_LINE_PIECE = r"(?s).{1,65536}+[^\n]*+"
_WORD_PIECE = (r"(?s)(.{1,65536}+[^\x20\x09-\x0D]*+)"
               r"(?=((?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){0,4}+))")
TEXT_KEY = ["text_hash", "other_hash"]


def _chars(text: Column) -> Column:
    """Code points that are not white space."""
    return F.length(F.translate(text, WORD_SPACE, ""))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _has_notice(lower: Column) -> Column:
    return reduce(or_, (F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE))


def _is_notice(lower: Column) -> Column:
    """Whether stock phrases make up at least a fifth of a line's words."""
    phrases = F.array_join(F.regexp_extract_all(lower, F.lit(_NOTICE), F.lit(0)), " ")
    return (phrases != "") & (5 * (_count(phrases, " ") + 1) >= _count(F.trim(lower), " \t") + 1)


def failing_line(line: Column, min_words: int = 4) -> Column:
    """Whether a line is unfinished, a menu, or mostly symbols or shouting.

    Lines of fewer than `min_words` words may lack punctuation: they are often headings.
    """
    words = _count(F.trim(line), " \t") + 1
    shouting = (F.upper(line) == line) & (F.lower(line) != line)  # many scripts have no capitals
    return ((words >= min_words) & (~(line.rlike(_SENTENCE_END) | line.rlike(_OTHER_SENTENCE_END)) | shouting)
            | (_count(line, "|»•") >= 3)
            | (_count(line, SYMBOLS) * 10 > words * 2))


def clean_lines(text: Column, lower: Column) -> Column:
    """The lines of a text that pass every rule. `lower` is the text in lower case: lines are only
    searched for notices if the text has one somewhere."""
    passing = F.filter(F.split(text, "\n"), lambda s: (_chars(s) == 0) | ~failing_line(s))
    return F.when(_has_notice(lower), F.filter(passing, lambda s: ~_is_notice(F.lower(s)))).otherwise(passing)


def _windows(hashes: Column) -> Column:
    """A hash of every five neighbours in an array of word hashes."""
    size = F.size(hashes)
    shifted = [F.slice(hashes, i, F.greatest(size, F.lit(1))).alias(f"w{i}") for i in range(1, 6)]
    return F.slice(F.transform(F.arrays_zip(*shifted), lambda w: F.xxhash64(w)),
                   1, F.greatest(size - 4, F.lit(0)))


def _measure(docs: DataFrame) -> DataFrame:
    """What is left of each text, and its counts."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: _chars(s) > 0)
    counted = docs.select(
        F.struct("*").alias("row"), text.alias("whole"), F.lower(text).alias("lower"), lines.alias("lines"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    counted = counted.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    counted = counted.withColumn("windows", _windows(F.col("hashes")))
    size = F.size("windows")
    # Most texts repeat no window. In the others equal windows are neighbours once sorted, and
    # what matters is where the repeated ones start.
    counted = counted.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < size,
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    pairs = F.zip_with("placed", F.slice("placed", 2, size),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    counted = counted.withColumn("starts", F.coalesce(starts, F.array().cast("array<int>")))
    steps = F.zip_with("starts", F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))),
                       lambda a, b: F.least(F.lit(5), F.coalesce(b - a, F.lit(5))))
    clean = F.array_join(clean_lines(F.col("whole"), F.col("lower")), "\n")
    return counted.select(
        "row", clean.alias("clean_text"), F.size("words").cast("long").alias("n_words"),
        _chars(F.col("whole")).cast("long").alias("word_chars"),
        (F.length("whole") - F.length(F.translate("whole", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(steps, F.lit(0), lambda total, s: total + s).cast("long").alias("n_repeat_words"))


def _pieces(docs: DataFrame, pieces: Column) -> DataFrame:
    """An array of pieces of each text as rows (at, piece), those of equal texts once. Two hashes tell
    texts apart."""
    return docs.select(*_text_key(), F.posexplode(pieces).alias("at", "piece")).dropDuplicates([*TEXT_KEY, "at"])


def _text_key() -> list[Column]:
    return [F.xxhash64("text").alias("text_hash"), F.xxhash64("text", F.lit(1)).alias("other_hash")]


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Words per text, and how many of them lie in five-word windows found twice or more."""
    def words(text: Column) -> Column:
        return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")

    cut, following = (F.regexp_extract_all("text", F.lit(_WORD_PIECE), F.lit(group)) for group in (1, 2))
    before = Window.partitionBy(*TEXT_KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (_pieces(docs, F.arrays_zip(cut.alias("text"), following.alias("next")))
              .select(*TEXT_KEY, "at", words(F.col("piece.text")).alias("words"), words(F.col("piece.next")).alias("next"))
              .select(*TEXT_KEY, "at", F.size("words").alias("n"),
                      F.transform(F.concat("words", "next"), lambda w: F.xxhash64(w)).alias("hashes")))
    windows = (pieces.select(*TEXT_KEY, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
                             _windows(F.col("hashes")).alias("windows"))
               .select(*TEXT_KEY, "first", F.posexplode("windows").alias("place", "window")))
    same = Window.partitionBy(*TEXT_KEY, "window")
    starts = (windows.select(*TEXT_KEY, (F.col("first") + F.col("place")).alias("word"), F.count("*").over(same).alias("found"))
              .where("found > 1"))
    gap = F.lead("word").over(Window.partitionBy(*TEXT_KEY).orderBy("word")) - F.col("word")
    covered = (starts.select(*TEXT_KEY, F.least(F.lit(5), F.coalesce(gap, F.lit(5))).alias("step"))
               .groupBy(*TEXT_KEY).agg(F.sum("step").alias("n_repeat_words")))
    return pieces.groupBy(*TEXT_KEY).agg(F.sum("n").alias("n_words")).join(covered, TEXT_KEY, "left")


def _measure_long(docs: DataFrame) -> DataFrame:
    """The same as `_measure`, with the pieces and windows of the texts as rows."""
    pieces = (_pieces(docs, F.regexp_extract_all("text", F.lit(_LINE_PIECE), F.lit(0)))
              # Every piece but the first starts with the line break that ended the one before.
              .withColumn("piece", F.when(F.col("at") > 0, F.substr("piece", F.lit(2))).otherwise(F.col("piece"))))
    piece = F.col("piece")
    clean = F.when(F.size("lines") > 0, F.array_join("lines", "\n"))  # joining pieces skips those without lines
    texts = (pieces.select(*TEXT_KEY, "at", clean_lines(piece, F.lower(piece)).alias("lines"),
                           _chars(piece).alias("chars"), _count(piece, SYMBOLS).alias("symbols"))
             .withColumn("part", F.struct("at", clean.alias("clean")))
             .groupBy(*TEXT_KEY).agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("word_chars"),
                                     F.sum("symbols").alias("n_symbols"))
             .withColumn("clean_text", F.array_join("parts.clean", "\n")).drop("parts"))
    lines = (pieces.select(*TEXT_KEY, F.explode(F.split("piece", "\n")).alias("line")).where(_chars(F.col("line")) > 0)
             .groupBy(*TEXT_KEY).agg((F.count("*") - F.count_distinct(F.sha2("line", 256))).alias("n_dup_lines")))
    measured = docs.select(F.struct("*").alias("row"), *_text_key()).join(texts, TEXT_KEY)
    for part in (lines, _repeated_words(docs)):
        measured = measured.join(part, TEXT_KEY, "left")
    return measured.select("row", "clean_text", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")))


def line_metrics(docs: DataFrame, max_loss: float = 0.5, long_text: int = 2 << 20) -> DataFrame:
    """Judge every document: all columns of `docs` as the struct `row`, counts and verdicts.

    Returns row, clean_text, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed and kept. A missing or empty text has no words, so it fails. Repeated rows get
    equal results. An empty table gives an empty result. Texts of more than `long_text` bytes are
    measured piece by piece, with the same result.
    """
    is_long = F.coalesce(F.octet_length("text") > long_text, F.lit(False))
    measured = _measure(docs.where(~is_long)).unionByName(_measure_long(docs.where(is_long)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = _chars(F.col("clean_text"))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= (1 - max_loss) * F.col("word_chars"))))
