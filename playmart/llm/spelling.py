"""Group spelling variants: words one edit apart, and the common form each leads to.

Every word gets a terminator and all its rotations.  Rotated so that the edited
character comes last, words that differ in one replaced character share all but
that last character, and a word that lacks the character *is* that shared part.
So after sorting the rotations, all words one edit apart stand side by side under
a common prefix, and one pass over the groups finds them.  A group holds at most
one word for each character of the alphabet and one that lacks it, however large
the vocabulary.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir

#: Latin letters, accented ones included.
RUN = r"[A-Za-zÀ-ÿ]+"
#: Ends a word in its rotations; never part of one.
END = "\0"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """How often each word occurs in all texts: ``word`` and ``n``.

    A word is a whole run of Latin letters with A-Z lower-cased.  Words shorter
    than ``least_length`` characters or rarer than ``least_count`` are left out.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run")).where(F.length("run") >= least_length)
    as_written = runs.groupBy("run").agg(F.count("*").alias("n"))
    return as_written.groupBy(lower_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """For each word with others one edit away: how many, and the most frequent of them.

    ``words`` has distinct ``word`` and their ``n``.  An edit inserts, deletes or
    replaces one character.  Returns ``word``, ``n_near``, ``near`` and ``near_n``;
    of equally frequent words the smallest in code-point order counts.
    """
    marked, at = F.concat("word", F.lit(END)), F.col("at")
    turned = (
        words.select("word", "n", marked.alias("marked"), F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
        .select("word", "n", "at", "marked", F.concat(F.substr("marked", at + 1), F.substr("marked", F.lit(1), at)).alias("turned"))
    )
    # A deleted character of a run such as "ll" leaves the same word wherever it stood; only the first counts.
    edited, before = F.substr("marked", at, F.lit(1)), F.substr("marked", at - 1, F.lit(1))
    whole = turned.select(F.col("turned").alias("shared"), "word", "n", F.lit(True).alias("lacks"), F.lit(False).alias("first"))
    longer = turned.where("at > 0").select(
        F.expr("left(turned, length(turned) - 1)").alias("shared"), "word", "n", F.lit(False).alias("lacks"), ((at == 1) | (edited != before)).alias("first")
    )
    by_count = Window.partitionBy("shared").orderBy(F.desc("n"), "word")
    group = by_count.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    seen = whole.union(longer).select(
        "word", "lacks", "first",
        F.count_if(~F.col("lacks")).over(group).alias("n_longer"),
        F.count_if("first").over(group).alias("n_first"),
        F.count_if("lacks").over(group).alias("n_lacking"),
        F.row_number().over(by_count).alias("place"),
        F.first(F.struct("n", "word")).over(by_count).alias("top"),
        F.lead(F.struct("n", "word")).over(by_count).alias("next"),
    )
    best = F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("top"))
    others = F.when(F.col("lacks"), F.col("n_first")).otherwise(F.col("n_longer") - 1 + F.when(F.col("first"), F.col("n_lacking")).otherwise(0))
    found = seen.where("n_longer + n_lacking > 1").select("word", others.alias("others"), (-best["n"]).alias("less"), best["word"].alias("near"))
    total = found.groupBy("word").agg(F.sum("others").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    return total.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Where each chain of forms ends: ``from_word`` and ``root``.

    Each step doubles the length of chain that a word has followed.  Counts grow by a
    factor along a chain, so a few steps reach every end.
    """
    now = forms.select(F.col("word").alias("from_word"), F.col("form").alias("root")).checkpoint()
    while True:
        after = now.select(F.col("from_word").alias("via"), F.col("root").alias("further"))
        step = now.join(after, F.col("root") == F.col("via"), "left").select("from_word", F.coalesce("further", "root").alias("root"), F.col("via").isNotNull().alias("moved"))
        step = step.checkpoint()
        now = step.drop("moved")
        if step.where("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, ratio: int = 5, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Every word of the texts with the common form that it's likely a variant of.

    ``docs`` needs ``text``; other columns are ignored, null and empty texts have no
    words, and repeated rows count as often as they come.  A word's form is the most
    frequent word one edit away, if that is at least ``ratio`` times as frequent.
    Returns ``word``, ``form`` (null if none), ``root`` (the last of the chain of
    forms, or the word itself), ``n``, ``n_near`` (words one edit away) and
    ``form_n``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = count_words(docs, least_length, least_count).checkpoint()
    near = near_words(words).withColumnRenamed("word", "of_word")
    is_form = F.col("near_n") >= ratio * F.col("n")
    told = words.join(near, words["word"] == near["of_word"], "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
    )
    told = told.checkpoint()
    roots = _last_forms(told.where("form is not null"))
    return told.join(roots, told["word"] == roots["from_word"], "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
