"""Quality rules as a ledger: every rule is judged once and stored as a bit beside its measurements.

A policy is a mask over the rules.  Applying another policy, or asking what a rule alone costs,
needs only the ledger and bitwise arithmetic, never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Rule name -> whether a document fails it, from the measurements.  A rule's bit is its place here,
# so new rules are only ever added at the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "symbols": lambda: 100 * F.col("n_symbols") > 20 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 30 * F.col("n_lines"),
}

# Policy name -> the rules it enforces.  A published policy never changes; a new version is added.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines"),
}


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` enforces."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_word_count(words: Column) -> Column:
    """Words of an array that lie in a run of five words found twice or more in it.

    Runs are compared by 64-bit hash.  Only texts in which some run repeats are sorted.
    """
    def covered(hashes: Column) -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(runs: Column) -> Column:
            same = lambda at, h: F.coalesce(F.get(runs, at)["h"] == h, F.lit(False))
            places = F.filter(runs, lambda r, k: same(k - 1, r["h"]) | same(k + 1, r["h"]))
            return F.sort_array(F.transform(places, lambda r: r["i"]))

        def width(places: Column) -> Column:
            reach = F.transform(places, lambda p, k: F.least(
                F.lit(REPEAT_WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(REPEAT_WINDOW))))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        some_repeat = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some_repeat, _bound(_bound(tagged, repeated), width)).otherwise(0)

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WINDOW)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > REPEAT_WINDOW, _bound(_bound(hashes, runs), covered)).otherwise(0)


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements the rules read: ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``,
    ``n_dup_lines`` and ``n_repeat_words``; a null text measures as an empty one."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed != "", F.split(trimmed, BLANKS)).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return documents.withColumns({"_words": words, "_lines": lines}).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_word_count(F.col("_words")).cast("long"),
    }).drop("_words", "_lines")


def ledger(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, the measurements and ``failed_rules``, the bits of failed rules.

    Null and empty texts have no words and so fail ``few_words``.  Repeated rows and null keys stay
    as they are; other columns of ``documents`` are not read.
    """
    measured = measure(documents.select(key, F.col(text).alias("_text")), "_text").drop("_text")
    bits = [F.when(failed(), F.lit(1 << i)).otherwise(0) for i, failed in enumerate(RULES.values())]
    failed_rules = bits[0]
    for bit in bits[1:]:
        failed_rules = failed_rules.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed_rules.cast("long"))


def fails(policy: str) -> Column:
    """Whether a ledger row breaks a rule that ``policy`` enforces."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def ablation(rows: DataFrame) -> DataFrame:
    """Per policy and rule of a ledger: documents that fail the rule, and those that only it rejects.

    The ledger is first counted by its bits, so at most 2^rules rows are compared with the policies.
    """
    counted = rows.groupBy("failed_rules").count()
    cases = F.array(*[F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                               F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"),
                               F.lit(policy_mask(policy)).cast("long").alias("mask"))
                      for policy, rules in POLICIES.items() for rule in rules])
    broken = F.col("failed_rules").bitwiseAND(F.col("case.mask"))
    return (counted.select("failed_rules", "count", F.explode(cases).alias("case"))
            .groupBy("case.policy", "case.rule")
            .agg(F.sum(F.when(broken.bitwiseAND(F.col("case.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
                 F.sum(F.when(broken == F.col("case.bit"), F.col("count")).otherwise(0)).alias("rejected_by_it_alone")))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base and the current policy."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return (ledger(documents).withColumn("base_failed", fails("base")).withColumn("kept", ~fails("v1")))


def keep_good_documents(documents: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that ``policy`` accepts, with their columns unchanged."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    judged = ledger(documents.select(row.alias("_row"), F.col("text").alias("_body")), "_row", "_body")
    return judged.filter(~fails(policy)).select("_row.*")
