"""Finding benchmark passages in training documents by winnowing.

Texts become word sequences.  Of every run of neighbouring word k-grams that a
shared window would hold, the one with the smallest hash is kept as a
fingerprint, so two texts that share a whole window always share a
fingerprint.  Fingerprints of documents and items are joined, each hit is
extended to the windows around it, and windows count only if their words are
equal.  All steps are Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import cut_lineage

SEPARATORS = "".join(map(chr, [*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Benchmark tables of at most so many rows of 16 to 100 bytes are broadcast; larger ones are joined by shuffling.
MAX_BROADCAST_ROWS = 200_000


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters a to z in either case and all signs beyond ASCII."""
    plain = F.translate(text, UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def _starts(words: str, size: int) -> Column:
    """1-based starts of all runs of ``size`` words."""
    count = F.size(words) - size + 1
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcasting if it is small enough, whatever Spark estimates."""
    return F.broadcast(df) if df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS else df


def _fingerprints(texts: DataFrame, keys: list[str], window: int, gram: int) -> DataFrame:
    """Winnowed fingerprints of ``words`` with the start ``at`` of each."""
    run = window - gram + 1
    hashes = F.transform(_starts("words", gram), lambda i: F.xxhash64(F.slice("words", i, gram)))
    hashed = texts.select(*keys, hashes.alias("hashes"))
    near = lambda i: F.slice("hashes", i, run)
    places = F.transform(_starts("hashes", run), lambda i: F.array_position(near(i), F.array_min(near(i))).cast("int") + i - 1)
    # the outer form keeps Spark from computing the places once more to drop empty ones
    placed = hashed.select(*keys, "hashes", F.explode_outer(F.array_distinct(places)).alias("at"))
    return placed.select(*keys, "at", F.get("hashes", F.col("at") - 1).alias("print")).where("print is not null")


def contaminated_words(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    gram: int = 5,
) -> DataFrame:
    """Add to every document what it shares with benchmark items.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window, and one without words has none.  New columns:
    ``n_words``; ``hit_words``, the ascending 1-based positions of words inside
    any occurrence of a window; ``hit_items``, the ids of the items with
    occurring windows, as strings in ascending order.  Every input row and
    column is kept; a column with one of these names is replaced.  Null texts
    have no words, items with a null id count but aren't listed.  Results depend
    on the text alone, so repeated rows and ids do no harm.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("words"))
    items = cut_lineage(items.where("size(words) > 0"))
    content = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    length = F.least(F.size("words"), F.lit(window))
    passages = items.select("item", "words", length.alias("length"))
    passages = passages.withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
    passages = passages.select("item", "length", content(F.col("start"), F.col("length")).alias("passage"))
    passages = cut_lineage(passages.groupBy("length", "passage").agg(F.sort_array(F.collect_set("item")).alias("items")))

    keys = ["text_hash", "text_check"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select("*", F.xxhash64(text).alias(keys[0]), F.hash(text).alias(keys[1]))
    texts = keyed.select(*keys, text.alias("text"))
    worded = texts.select(*keys, words_of(F.col("text")).alias("words"))

    prints = _small(_fingerprints(items, [], window, gram).select("print").distinct())
    hits = _fingerprints(worded, keys, window, gram).join(prints, "print", "left_semi")
    around = F.sequence(F.greatest(F.col("at") - (window - gram), F.lit(1)), F.col("at"))
    spots = hits.select(*keys, F.explode(around).alias("start"), F.lit(window).alias("length"))
    for (size,) in passages.where(F.col("length") < window).select("length").distinct().collect():
        short = _small(passages.where(F.col("length") == size).select(F.xxhash64("passage").alias("print")))
        runs = worded.select(*keys, "words", F.explode_outer(_starts("words", size)).alias("start"))
        runs = runs.select(*keys, "start", F.xxhash64(content(F.col("start"), F.lit(size))).alias("print"))
        found = runs.where("start is not null").join(short, "print", "left_semi")
        spots = spots.union(found.select(*keys, "start", F.lit(size).alias("length")))

    spots = spots.groupBy(*keys).agg(F.collect_set(F.struct("start", "length")).alias("spots"))
    # spots and shared passages grow with the documents; the hints keep them from being broadcast through the driver
    held = texts.join(spots.hint("merge"), keys).dropDuplicates(keys).select(*keys, words_of(F.col("text")).alias("words"), "spots")
    tried = held.select(*keys, "words", F.explode("spots").alias("spot"))
    tried = tried.select(*keys, "spot.*", content(F.col("spot.start"), F.col("spot.length")).alias("passage"))
    found = tried.join(_small(passages), ["length", "passage"])
    covered = F.flatten(F.collect_set(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
    shared = found.groupBy(*keys).agg(
        F.sort_array(F.array_distinct(covered)).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("hit_items"),
    )
    kept = [c for c in docs.columns if c not in ("n_words", "hit_words", "hit_items")]
    counted = keyed.select(*kept, *keys, F.size(words_of(F.col(text_col))).alias("n_words"))
    return counted.join(shared.hint("merge"), keys, "left").select(
        *kept,
        "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("hit_items", F.array().cast("array<string>")).alias("hit_items"),
    )
