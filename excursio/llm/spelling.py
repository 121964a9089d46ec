"""Spelling variants in a corpus: words that differ by one letter, and the usual form of each.

Every word is marked with ``$`` at its end and turned through all its rotations.  A letter that two words
do not share then stands last: the words' rotations agree in all that comes before it.  So all rotations
are sorted, each both whole and without its last letter, and every group of equal entries holds words
that differ by one replaced letter (both entries lack one) or by one inserted letter (one entry is whole).
A group has at most one member per letter of the alphabet, however many words there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

LETTERS = "A-Za-zÀ-ÿ"
# Letters and occurrences that a word needs, and how many times as frequent its usual form must be.
SHORTEST, OCCURRENCES, DOMINANCE = 7, 2, 10

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def long_words(documents: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every run of at least ``shortest`` letters in ``documents`` (doc_id, text): ``doc_id`` and ``word``.

    Runs are as long as possible, A-Z is lower-cased, and a repeated run is a row each time.  Null and
    empty texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return (documents.select("doc_id", F.explode(runs).alias("word"))
            .withColumn("word", F.translate("word", _UPPER, _UPPER.lower())))


def _neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``nearest`` (its most frequent near word) of each word that has near words."""
    turned = F.transform(F.sequence(F.lit(1), F.char_length("word") + 1),
                         lambda at: F.substr(F.concat("word", F.lit("$"), "word"), at, F.char_length("word") + 1))
    # Smaller structs are more frequent words, then words earlier in code-point order.
    member = F.struct((-F.col("n")).alias("rank"), "word")
    turns = words.select(member.alias("member"), F.explode(turned).alias("turn"))
    last = F.substr("turn", F.char_length("turn"))
    # Of a run of equal letters only the last one counts as inserted, or one pair would be found several times.
    inserted = last != F.substr("turn", F.lit(1), F.lit(1))
    entries = turns.select(F.explode(F.array(
        F.struct(F.col("turn").alias("key"), "member", F.lit(True).alias("whole"), F.lit(False).alias("inserted")),
        F.when(last != "$", F.struct(F.substr("turn", F.lit(1), F.char_length("turn") - 1).alias("key"), "member",
                                     F.lit(False).alias("whole"), inserted.alias("inserted"))))).alias("e")).select("e.*")
    groups = (entries.filter("key is not null").groupBy("key")
              .agg(F.min(F.when(F.col("whole"), F.col("member"))).alias("shorter"),
                   F.array_sort(F.collect_list(F.when(~F.col("whole"), F.struct("member", "inserted")))).alias("edited"))
              .filter((F.size("edited") > 1) | (F.col("shorter").isNotNull() & F.exists("edited", lambda e: e["inserted"]))))
    first, second = F.get("edited", F.lit(0))["member"], F.get("edited", F.lit(1))["member"]
    longer = F.filter("edited", lambda e: e["inserted"])

    def found(e):
        other = F.when(e["member"] == first, second).otherwise(first)
        dropped = F.when(e["inserted"], F.col("shorter"))
        return F.struct(e["member"]["word"].alias("word"), (F.size("edited") - 1 + dropped.isNotNull().cast("int")).alias("near"),
                        F.array_min(F.array(other, dropped)).alias("best"))
    of_shorter = F.struct(F.col("shorter.word").alias("word"), F.when(F.col("shorter").isNull(), 0).otherwise(F.size(longer)).alias("near"),
                          F.get(longer, F.lit(0))["member"].alias("best"))
    return (groups.select(F.explode(F.concat(F.transform("edited", found), F.array(of_shorter))).alias("f")).select("f.*")
            .filter("near > 0").groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("nearest")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from each word to the last one, twice as far in every round.

    Each form is more frequent than its word, so there are no circles and few rounds."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached = stored(reached, "roots")
        further = reached.join(reached.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        if further.filter("next is not null").isEmpty():
            return reached
        reached = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(occurrences: DataFrame, shortest: int = SHORTEST, fewest: int = OCCURRENCES,
                      dominance: int = DOMINANCE) -> DataFrame:
    """One row per distinct ``word`` of ``occurrences`` with at least ``shortest`` letters and ``fewest`` rows.

    Two words are near if one inserted, deleted or replaced letter turns one into the other.  ``n`` counts
    a word's rows and ``n_near`` its near words.  ``form`` is the near word with most rows, the first in
    code-point order among equals, if it has ``dominance`` times the word's rows or more, and ``form_n`` its
    rows; else both are null.  ``root`` is where the forms lead from the word, itself without a form.
    Null words are left out; no occurrences give no rows; other columns are ignored.
    """
    words = stored(occurrences.filter(F.char_length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                   .filter(F.col("n") >= fewest), "words")
    usual = -F.col("nearest.rank") >= dominance * F.col("n")
    near = stored(words.join(_neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("nearest.word")).alias("form"), F.when(usual, -F.col("nearest.rank")).alias("form_n")), "near-words")
    return near.join(_roots(near.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
