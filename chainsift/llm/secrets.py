"""Secrets in texts: written as such, or bare copies of live-looking ones.

Three patterns find credentials by how they are written: assignments like
``password = ...``, access key ids and long hex strings.  Who holds a value over
the whole corpus tells whether it is live: a value found at many owners or in
many repositories is an example that people copy, one that few hold is a
credential of their own.  Wherever such a live value of 16 characters or more
stands without a keyword before it, it is found too, as kind ``bare``.

Spans count code points and exclude their end.  Values are compared by hash.

Edge cases: a null text is empty; null owners and repositories count as none;
repeated rows are kept and add no owners; an empty table gives an empty
result; only the key is taken over from ``docs``, so no column can clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainsift.session import ensure_checkpoint_dir

VALUE = "[A-Za-z0-9+/_.=-]"
# kind: (pattern, group that holds the value, shortest value), in the order
# that breaks ties between spans with the same start.
KINDS = {
    "assign": (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
               rf"({VALUE}+)", 1, 6),
    "access": ("AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
    "bare": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}", 0, 16),
}
NAMES = list(KINDS)
BARE = NAMES.index("bare")


def pattern_matches(text: Column, kind: int) -> Column:
    """Every match of a kind's pattern in order: its place among them, the
    characters between it and the match before, its length and value."""
    pattern, group, _ = KINDS[NAMES[kind]]
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                         F.split(text, pattern, -1).alias("before"))
    rows = F.transform(found, lambda m, at: F.struct(
        F.lit(kind).alias("kind"), at.alias("at"), F.char_length(m["before"]).alias("before"),
        F.char_length(m["match"]).alias("length"), F.char_length(m["value"]).alias("value_length"),
        F.sha2(m["value"], 256).alias("value")))
    # Most texts hold none: they are searched once and never taken apart.
    return F.when(text.rlike(pattern), F.filter(rows, lambda r: r["length"].isNotNull()))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source",
                 repository: str = "source", max_owners: int = 2,
                 max_repositories: int = 5) -> DataFrame:
    """(key, spans) for every row: its secrets as array<struct<kind, start, end,
    copied>> by start, ``copied`` marking examples that more than ``max_owners``
    owners or ``max_repositories`` repositories hold."""
    ensure_checkpoint_dir(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    # Stored without the texts, which are searched once; the row number then stays.
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"),
        F.col(owner).alias("owner"), F.col(repository).alias("repository"),
        F.flatten(F.filter(F.array(*[pattern_matches(whole, k) for k in range(len(KINDS))]),
                           F.isnotnull)).alias("matches")).checkpoint()
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    shortest = F.element_at(F.array(*[F.lit(least) for _, _, least in KINDS.values()]), F.col("kind") + 1)
    spans = (scanned.select("row", "owner", "repository", F.inline("matches"))
             .withColumn("end", F.sum(F.col("before") + F.col("length")).over(so_far))
             .where(F.col("value_length") >= shortest)
             .select("row", "owner", "repository", "kind", (F.col("end") - F.col("length")).alias("start"),
                     "end", "value"))
    holders = spans.groupBy("value").agg(
        F.min("kind").alias("written_as"),
        ((F.count_distinct("owner") > max_owners)
         | (F.count_distinct("repository") > max_repositories)).alias("copied"))
    judged = spans.join(holders, "value")
    written = judged.where(F.col("kind") != BARE)
    # The value of an assignment also looks like a bare one that ends there.
    bare = (judged.where((F.col("kind") == BARE) & (F.col("written_as") != BARE) & ~F.col("copied"))
            .join(written.select("row", "end"), ["row", "end"], "left_anti"))
    by_row = written.unionByName(bare).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end", "copied"))).alias("spans"))
    named = F.transform("spans", lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, NAMES)), s["kind"] + 1).alias("kind"),
        s["start"].alias("start"), s["end"].alias("end"), s["copied"].alias("copied")))
    return (scanned.select("row", "id").join(by_row, "row", "left")
            .select(F.col("id").alias(key), F.coalesce(named, F.array()).alias("spans")))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
