"""Spelling variants: words one edit apart, found by chunks that the edit leaves alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import settled

#: Runs of letters of the Latin alphabet and its Western European additions.
WORD = "[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every word of every text with its document's id, A-Z in lower case; null texts have none."""
    runs = docs.select(id_column, F.explode(F.regexp_extract_all(text_column, F.lit(WORD), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", _UPPER, _UPPER.lower()))


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Per frequent word the more frequent word it is probably a misspelling of.

    ``words`` has one row per occurrence in column ``word``; nulls and other
    columns are ignored.  Words of fewer than ``least_length`` letters or
    ``least_count`` occurrences take no part.  Two words are near if one inserted,
    deleted or replaced letter turns one into the other.  Columns:

    * ``word`` and ``n``, its occurrences;
    * ``n_near``, how many words are near;
    * ``form`` and ``form_n``, the most frequent of them (of equally frequent ones
      the first in code-point order) if it occurs at least ``ratio`` times as
      often, else null;
    * ``root``, where following the forms ends; the word itself if it has none.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = settled(counted.where(F.col("n") >= least_count))
    near = _near_pairs(counted)
    both = F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near.select(F.inline(both)).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.order") >= ratio * F.col("n")
    found = settled(
        counted.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _keys(word: Column, length: Column) -> Column:
    """What a word of ``length`` letters and ``word`` have in common if one edit parts them.

    The word of that length has two disjoint chunks, its first and its last half.
    One edit leaves one of them alone, and ``word`` then has it as a gram at the
    same place or, if the edit came before it, one place off.  The letters beside
    the chunk hold the edit, and they are cut in the same way.  So a key
    covers about three quarters of a word, and even a chunk that very many words
    share, such as a common ending, makes no large group.
    """
    own = F.length(word)
    half = F.floor(length / 2).cast("int")
    quarter = F.floor((length - half) / 2).cast("int")
    keys = []
    for place, chunk, rest in (
        (0, F.substring(word, F.lit(1), half), F.substring(word, half + 1, own - half)),
        (1, F.substring(word, own - half + 1, half), F.substring(word, F.lit(1), own - half)),
    ):
        first, last = F.substring(rest, F.lit(1), quarter), F.substring(rest, own - half - quarter + 1, quarter)
        keys += [F.xxhash64(length, F.lit(2 * place), chunk, first), F.xxhash64(length, F.lit(2 * place + 1), chunk, last)]
    return F.array(*keys)


def _near_pairs(counted: DataFrame) -> DataFrame:
    """Each pair of near words once: ``word`` is the longer one, of equal ones the first in order."""
    length = F.length("word")
    chunks = counted.select("word", "n", F.explode(_keys(F.col("word"), length)).alias("key"))
    own = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.array(length, length + 1)).alias("length"))
    grams = own.select("other", "other_n", "length", F.explode(_keys(F.col("other"), F.col("length"))).alias("key"))
    once = (F.length("word") > F.length("other")) | (F.col("word") < F.col("other"))
    joined = chunks.join(grams, (chunks["key"] == grams["key"]) & once & (F.levenshtein("word", "other", 1) == 1))
    # Two words may have several keys in common.
    return joined.select("word", "n", "other", "other_n").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``root`` to its end.  Each round doubles the steps taken; forms grow more frequent, so they never meet again."""
    roots = forms
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        roots = settled(roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")
