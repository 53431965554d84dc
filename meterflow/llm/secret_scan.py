"""Finds passwords, keys and tokens in texts, and can blank them out.

Three kinds are known by their form: assignments to names like ``password``, access keys and
long hexadecimal strings.  Others are known by their disorder: over every long string with a
digit in it, a window slides whose Shannon entropy is kept up to date from the counts of the
character that enters and the one that leaves.  How high it must be depends on the characters
that the string is made of.  An allow-list names strings that are known to be harmless.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import documents

#: Kinds in the order in which spans with the same start are listed, and their patterns.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
    "entropy": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}",
}
#: Where a text has none of a kind, its pattern need not be applied in full.
_PRESENT = PATTERNS | {"access": r"AKIA[A-Z0-9]{12}", "hex": r"[0-9a-f]{32}"}
KINDS = list(PATTERNS)

WINDOW, SHORT_WINDOW = 20, 16
#: Bits per character that a window must reach, by the characters of the whole string; digits alone never do.
#: About 99 of 100 windows of random characters reach them: hexadecimal digits, base32 (one case), and letters
#: of both cases.  Words of one case joined by signs, as in paths, need more.
ENTROPY_OF = {r"^[0-9]+$": math.inf, r"^[0-9a-fA-F]+$": 2.9, r"^([A-Z0-9]+|[a-z0-9]+)$": 3.34, r"[A-Z].*[a-z]|[a-z].*[A-Z]": 3.64, r"": 3.9}
#: The same for strings shorter than the window.  Only those with both cases differ enough from a word with a number.
SHORT_ENTROPY_OF = {r"^[0-9a-fA-F]+$": math.inf, r"[A-Z].*[a-z]|[a-z].*[A-Z]": 3.32, r"": math.inf}
#: Strings that look random but are harmless: stand-ins in manuals, alphabets, and identifiers written as UUIDs.
ALLOWED = r"(?i)example|sample|dummy|placeholder|xxxx|0123456789|abcdefghij|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"

BLANK = "<secret>"


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` neighbouring characters; 0 if there are fewer."""
    characters = F.split(string, "")
    share = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    count = lambda part, c: F.size(part) - F.size(F.array_remove(part, c))

    def slide(state: Column, at: Column) -> Column:
        """``sum`` is that of n log n over the counts n of the characters in the window."""
        all_ = state["all"]
        full = at > window
        before = F.slice(all_, F.greatest(at - window, F.lit(1)), F.least(at - 1, F.lit(window)))
        stays = F.slice(all_, F.greatest(at - window + 1, F.lit(1)), F.least(at - 1, F.lit(window - 1)))
        leaves, enters = count(before, F.get(all_, F.greatest(at - window - 1, F.lit(0)))), count(stays, F.get(all_, at - 1))
        total = state["sum"] - F.when(full, share(leaves) - share(leaves - 1)).otherwise(0.0) + share(enters + 1) - share(enters)
        best = F.when(at >= window, F.greatest(state["best"], math.log2(window) - total / window)).otherwise(state["best"])
        return F.struct(all_.alias("all"), total.alias("sum"), best.alias("best"))

    start = F.struct(characters.alias("all"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(string), F.lit(1))), start, slide)["best"]


def _is_secret(kind: str, match: Column, value: Column) -> Column:
    if kind != "entropy":
        return F.length(value) >= {"assign": 8, "access": 16, "hex": 32}[kind]

    def disordered(bits_of: dict[str, float], window: int) -> Column:
        needed = F.coalesce(*(F.when(match.rlike(form), F.lit(bits)) for form, bits in bits_of.items()))
        return (needed < 5) & (highest_entropy(match, window) >= needed)

    return ~match.rlike(ALLOWED) & F.when(F.length(match) < WINDOW, disordered(SHORT_ENTROPY_OF, SHORT_WINDOW)).otherwise(disordered(ENTROPY_OF, WINDOW))


def _parts(text: Column, kind: str) -> Column:
    """Matches of a kind in order: (before, match, secret), ``before`` being the text since the last one.

    The last part has the rest of the text and a null match.  Null if the text has none of the kind.
    """
    pattern = PATTERNS[kind]
    all_of = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    matches = F.zip_with(all_of(0), all_of(2 if kind == "assign" else 0), lambda m, v: F.struct(m.alias("match"), _is_secret(kind, m, v).alias("secret")))
    parts = F.zip_with(F.split(text, pattern, -1), matches, lambda b, m: F.struct(b.alias("before"), m["match"].alias("match"), F.coalesce(m["secret"], F.lit(False)).alias("secret")))
    return F.when(text.rlike(_PRESENT[kind]), parts)


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, kind, end) sorted by start, then kind.

    ``kind`` is a position in KINDS; start and end count characters, the end is exclusive.  Spans of one
    kind do not overlap, those of different kinds may.  A null or empty text has none.  Columns other than
    doc_id and text are not read.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"))
    hit = lambda k, kind: F.transform(_parts(F.col("text"), kind), lambda p, at: F.struct(
        F.lit(k).alias("kind"), at.alias("at"), F.length(p["before"]).alias("before"), F.coalesce(F.length(p["match"]), F.lit(0)).alias("long"), p["secret"].alias("secret")))
    none = F.array().cast("array<struct<kind:int,at:int,before:int,long:int,secret:boolean>>")
    hits = rows.select("row", "doc_id", F.explode_outer(F.concat(*(F.coalesce(hit(k, kind), none) for k, kind in enumerate(KINDS)))).alias("hit"))
    hits = hits.select("row", "doc_id", "hit.*").repartition("row")
    end = F.sum(F.col("before") + F.col("long")).over(Window.partitionBy("row", "kind").orderBy("at"))
    span = F.when(F.col("secret"), F.struct((F.col("end") - F.col("long")).alias("start"), "kind", "end"))
    return hits.withColumn("end", end).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(span)).alias("spans")).drop("row")


def blank_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns, with every secret in ``text`` replaced by a fixed mark; null stays null."""
    text = F.col("text")
    for kind in KINDS:
        parts = F.transform(_parts(text, kind), lambda p: F.concat(p["before"], F.when(p["secret"], F.lit(BLANK)).otherwise(F.coalesce(p["match"], F.lit("")))))
        docs = docs.withColumn("text", F.coalesce(F.array_join(parts, ""), text))
    return docs


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans every document of a folder: counts per kind, all spans as text, and a digest of those known by form."""
    named = F.array(*(F.lit(kind) for kind in KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(named, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < KINDS.index("entropy"))), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
