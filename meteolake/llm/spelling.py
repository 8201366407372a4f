"""Spelling variants: words one edit apart, found in the sorted rotations of all words.

A word with an end mark is rotated until the edited character comes last.  Words that differ in this character only
then start alike, and so does the word without it, rotated to the same place.  So the rotations are sorted by what
stands before the last character, and a scan finds all neighbours side by side: a place holds at most one word
for each letter.  No two words are ever compared, and each tells the others only how many and how frequent they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.term_blocks import written

#: Letters of the words: ASCII and Latin-1.  The end mark is none of them.
LETTERS, END = "A-Za-zÀ-ÿ", "$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case; other letters stay."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, UPPER, LOWER)).otherwise(word)


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and how often it occurs, ``n``: runs of letters of at least ``shortest`` code points that occur ``least`` times or more.

    A-Z count as lower case.  Null texts have no words.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{shortest},}}+"), F.lit(0))
    found = docs.select(F.explode(runs).alias("run")).select(lower_ascii(F.col("run")).alias("word"))
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _rotations(words: DataFrame) -> DataFrame:
    """Each word's rotations without their last character (``whole`` false), and with all of them.

    ``start`` is what a rotation begins with.  ``first`` marks characters that differ from the one before: taking any
    other of a run of equal characters out of a word gives the same word again.
    """
    at, word = F.col("at"), F.col("word")
    before, after = F.substring(word, F.lit(1), at - 1), lambda start: F.substring(word, start, F.length(word))
    skipped = F.struct(F.concat(after(at + 1), F.lit(END), before).alias("start"), F.lit(False).alias("whole"),
                       ((at == 1) | (F.substring(word, at, F.lit(1)) != F.substring(word, at - 1, F.lit(1)))).alias("first"))
    whole = F.struct(F.concat(after(at), F.lit(END), before).alias("start"), F.lit(True).alias("whole"), F.lit(False).alias("first"))
    places = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("at"))
    return places.select("word", "n", F.inline(F.when(at <= F.length(word), F.array(skipped, whole)).otherwise(F.array(whole))))


def neighbours(words: DataFrame) -> DataFrame:
    """For words one inserted, deleted or replaced character apart from others: ``word``, their number ``n_near``, and ``best``.

    ``best`` is the most frequent of them (``word``, and ``less``, minus its frequency), the smallest of equally frequent ones.
    ``words`` has ``word`` and ``n``, each word once.
    """
    rotations = _rotations(words).withColumn("own", F.struct((-F.col("n")).alias("less"), "word"))
    sorted_ = Window.partitionBy("start").orderBy("whole", "own")
    group = sorted_.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    of = lambda some: F.min(F.when(some, F.col("own"))).over(group)
    whole, first = F.col("whole"), F.col("first")
    scanned = rotations.select(
        "word", "whole", "first", F.row_number().over(sorted_).alias("place"), F.count_if(~whole).over(group).alias("replaced"),
        of(~whole).alias("top"), F.nth_value("own", 2).over(group).alias("second"),
        F.count_if(first).over(group).alias("longer"), of(first).alias("top_longer"), of(whole).alias("shorter"))
    other = F.when(F.col("replaced") > 1, F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("top")))
    shorter = F.when(first, F.col("shorter"))
    near = scanned.select(
        "word", F.when(whole, F.col("longer")).otherwise(F.col("replaced") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0)).alias("near"),
        F.when(whole, F.col("top_longer")).otherwise(F.least(other, shorter)).alias("best"))
    return near.where("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.  Forms are ever more frequent, so there is an end."""
    roots = written(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not roots.join(further, "root", "left_semi").limit(1).count():
            return roots
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``words`` (``word``, ``n``; each word once) with ``n_near``, ``form``, ``form_n`` and ``root``.

    A word's ``form`` is its most frequent neighbour, if that is at least ``times`` times as frequent; ``root`` is where
    forms end, the word itself if it has none.  Words without neighbours have ``n_near`` 0.
    """
    words = written(words.select("word", "n"))
    found = words.join(neighbours(words), "word", "left")
    form = -F.col("best.less") >= times * F.col("n")
    found = written(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(form, F.col("best.word")).alias("form"), F.when(form, -F.col("best.less")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").withColumn("root", F.coalesce("root", "word"))
