"""Group the spelling variants of words under the common form.

Two words are near if one inserted, deleted or replaced character turns one into
the other. They are found without comparing all words: the longer word gives two
disjoint chunks, its halves, and one edit leaves one of them whole. The other
word gives the grams that such a chunk can have become, at most one place further
left. An edit leaves half of the damaged chunk whole too, so words meet only where both
the chunk and that half are equal; an edit distance verifies them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.session import materialize


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """How often each word occurs: ``word``, ``n``.

    A word is a maximal run of the letters A to Z and U+00C0 to U+00FF; only A to Z
    are lower-cased. Occurrences are counted before they are shuffled."""
    runs = F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{least_length},}}"), 0)
    found = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    lower = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return found.groupBy(lower.alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def damaged_forms(word: str, size: Column) -> Column:
    """What stays of a word of ``size`` characters if one edit hits its first, second, third or last quarter.

    The quarters are the halves of both chunks. ``word`` is the longer word itself or
    the other one, whose end has moved left if it is one character shorter."""
    middle = F.floor(size / 2).cast("int")
    cuts = [F.lit(0), F.floor(middle / 2).cast("int"), middle, F.floor((middle + size) / 2).cast("int"), size]
    return F.array(*[F.struct(F.lit(k).alias("quarter"), end.alias("upto"),
                              F.concat_ws(" ", F.left(word, start), F.right(word, size - end)).alias("rest"))
                     for k, (start, end) in enumerate(zip(cuts, cuts[1:]))])


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n) at edit distance one, each once: word, n, other, other_n."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), size.alias("size"),
                          F.inline(damaged_forms("word", size))).drop("upto")
    grams = (words.select("word", "n", F.explode(F.array(size, size + 1)).alias("size"))
             .select("word", "n", "size", F.inline(damaged_forms("word", F.col("size")))))
    # Words of one length meet twice. A letter missing from a run of equal ones may be
    # missing from two quarters; the last of them counts.
    once = (((F.length("word") < F.length("other")) | (F.col("word") < F.col("other")))
            & (F.left("word", F.col("upto")) != F.left("other", F.col("upto"))))
    return (grams.join(chunks, ["size", "quarter", "rest"]).filter(once)
            .filter(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the last form, doubling the step each time.

    A form is commoner than its word by a fixed factor, so chains are short and have no loops."""
    roots, moved = materialize(forms.select("word", F.col("form").alias("root")), "roots"), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = not roots.filter("moved").isEmpty()
    return roots.select("word", "root")


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """Add to each of ``words`` (word, n) its common form and the last form that follows from it.

    ``n_near`` counts the near words. ``form`` is the near word of largest ``n``, the first
    by its characters if several have it, and null unless its ``n`` is at least
    ``factor`` times that of the word; ``form_n`` is its count. ``root`` follows forms
    to the last; a word without a form is its own root.

    ``words`` holds each word once, as ``word_counts`` returns them; other columns are
    left out, and so are null words. An empty table gives an empty one."""
    words = materialize(words.select("word", "n").filter("word is not null"), "words")
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p"))
    best = both.select("p.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= factor * F.col("n")
    named = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(named.filter("form is not null"))
    return named.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
