"""Judges texts by simple rules, and keeps a ledger from which any policy can be applied later.

Each rule is evaluated once.  The ledger stores the measurements and one bit per failed rule.  A
policy is a set of rules, so applying it, or a new version of it, is a bitwise AND, and so is the
question how many documents each rule alone costs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.tables import documents

WINDOW = 8

#: Rule, and the condition under which a text fails it, over the ledger's measurements.  Bit k stands for the k-th rule.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "2 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 25 * n_words",
}
#: Versions of the policy: the rules that a kept text must pass.
POLICIES = {
    1: ("few_words", "repeated_windows"),
    2: ("few_words", "repeated_windows", "symbols", "duplicate_lines", "long_words"),
}
CURRENT_POLICY = 2


def policy_bits(version: int) -> int:
    """The bits of a policy's rules."""
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[version])


def _repeated_words(grams: Column, ordered: Column) -> Column:
    """Words covered by windows that occur twice or more; ``ordered`` has (hash, position) of all windows, sorted."""
    same = lambda x, k, step: F.coalesce(F.get(ordered, k + step)["gram"] == x["gram"], F.lit(False))
    places = F.sort_array(F.transform(F.filter(ordered, lambda x, k: same(x, k, -1) | same(x, k, 1)), lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))
    step = lambda s, at: F.struct((at + WINDOW).alias("end"), (s["words"] + F.least(F.lit(WINDOW), at + WINDOW - s["end"])).alias("words"))
    return F.when(ordered.isNull(), F.lit(0).cast("long")).otherwise(F.aggregate(places, start, step)["words"])


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements and ``failed``, the bits of the failed rules.

    Words are separated by ASCII white space.  n_words; word_chars (characters in words); n_symbols
    (characters of ``#*$%&|<>``); n_lines (with a word); n_dup_lines (equal to an earlier line, with a
    word); n_repeat_words (in windows of eight words that occur twice or more).  A null text has no
    words.  Columns other than doc_id and text are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cut = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.array_remove(F.split("text", r"[ \t\n\x0B\f\r]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")).alias("lines"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"))
    windows = F.when(F.size("words") >= WINDOW, F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda at: F.xxhash64(F.slice("words", at, WINDOW))))
    measured = cut.select(
        "doc_id", "n_symbols", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("grams"))
    pairs = F.sort_array(F.transform("grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
    measured = measured.withColumn("ordered", F.when(F.size(F.array_distinct("grams")) < F.size("grams"), pairs))
    ledger = measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", _repeated_words(F.col("grams"), F.col("ordered")).alias("n_repeat_words"))
    failed = sum((F.when(F.expr(fails), 1 << k).otherwise(0) for k, fails in enumerate(RULES.values())), F.lit(0))
    return ledger.withColumn("failed", failed)


def passes(failed: Column, version: int = CURRENT_POLICY) -> Column:
    """Whether a policy keeps a document with these failure bits."""
    return failed.bitwiseAND(F.lit(policy_bits(version))) == 0


def ablation(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """What each rule of a policy does: (rule, failed, only): documents that fail it, and those that fail no other rule.

    ``only`` is how many documents would come back without the rule.  An empty ledger gives zeros.
    """
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_bits(version))).alias("bits")).agg(F.count("*").alias("n"))
    rules = [(rule, 1 << list(RULES).index(rule)) for rule in POLICIES[version]]
    count = lambda hit: F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0))
    row = patterns.agg(F.array(*(F.struct(F.lit(rule).alias("rule"), count(F.col("bits").bitwiseAND(F.lit(bit)) != 0).alias("failed"), count(F.col("bits") == bit).alias("only")) for rule, bit in rules)).alias("rules"))
    return row.select(F.inline("rules"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges every document of a folder: the measurements, the two basic rules, and the current policy's verdict."""
    ledger = quality_ledger(documents(spark, data_dir))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(F.col("failed"), 1)).alias("base_failed"), passes(F.col("failed")).alias("kept"), "failed")
