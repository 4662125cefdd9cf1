"""Documents that contain passages of benchmark items, found by a prefix-filtered set join.

A window is a run of consecutive words of an item.  Every word of a window must
occur in a document that contains it, so joining on the single rarest one finds
all candidates (the prefix filter at full containment).  Its place in the window
fixes where the window would begin and end in the document, which bounds the
candidates by position and length, and the words there are then compared exactly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

from lendlake.llm.staging import staged

WINDOW_WORDS = 10
#: Files of a table made from the items.  With many near-empty files Spark takes it for larger than it is.
ITEM_FILES = 4
#: A word is a run of digits, ASCII letters and non-ASCII characters; these stand between words.
BETWEEN = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
#: Closes the words of a text; no word can be like it.
CLOSING = " "


def words_of(text: Column) -> Column:
    """The words of a text in order, with A-Z in lower case; a null text has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + BETWEEN,
                        string.ascii_lowercase + " " * len(BETWEEN))
    return F.array_remove(F.split(plain, " "), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(item_id, window, length) for each run of ``size`` words; a shorter item that has words is one window."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return (items.select("item_id", words_of(F.col("text")).alias("words")).filter("size(words) > 0")
            .select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start") + 1, F.lit(size)).alias("run"))
            .select("item_id", F.array_join("run", " ").alias("window"), F.size("run").alias("length")).distinct())


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of ``docs`` (doc_id, text) that lie in a window of ``items`` (item_id, text).

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside any
    occurrence of a window), item_ids (as strings, sorted; items with an occurring
    window) and text_hash (with doc_id it names a text, also where ids repeat).

    Null texts and texts without words have no windows and no hits.  An item
    without an id marks words but is not listed.  Overlapping occurrences count
    each word once, and repeated items or rows change nothing.
    """
    windows = staged(item_windows(items, size), "windows")
    in_windows = windows.select("window", "length").distinct().select(
        "window", "length", F.posexplode(F.split("window", " ")).alias("place", "word"))
    # Rare among the windows first, and of these the longest word, which is rarer in texts.
    rarity = in_windows.groupBy("word").count()
    anchors = (in_windows.join(rarity, "word").groupBy("window", "length")
               .agg(F.min(F.struct("count", -F.length("word"), "word", "place")).alias("rarest"))
               .select("rarest.word", "rarest.place", "length").distinct())
    # The closing mark is an anchor too: it brings each text's number of words through the same join.
    closing = docs.sparkSession.range(1).select(F.lit(CLOSING).alias("word"), F.lit(0).alias("place"), F.lit(0).alias("length"))
    # A table read back from files has a known size, so Spark broadcasts it only below its threshold.
    anchors = staged(anchors.unionByName(closing).coalesce(ITEM_FILES), "anchors")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.array_append(words_of(F.col("text")), CLOSING).alias("words"))
    # Only the words around a position travel with it, never the whole text.
    around = texts.select("doc_id", "text_hash", "words", F.posexplode("words").alias("at", "word")).select(
        "doc_id", "text_hash", "at", "word",
        F.slice("words", F.greatest(F.col("at") - size + 2, F.lit(1)), F.least("at", F.lit(size - 1)) + size).alias("near"))
    begin = F.least("at", F.lit(size - 1)) - F.col("place")
    candidates = (
        around.join(anchors, "word").filter((begin >= 0) & (begin + F.col("length") <= F.size("near")))
        .select("doc_id", "text_hash", (F.col("at") - F.col("place")).alias("start"), "length",
                F.array_join(F.slice("near", F.greatest(begin, F.lit(0)) + 1, F.col("length")), " ").alias("window")))
    # Checksums of the windows keep all but true occurrences from being written; the words decide below.
    checksums = staged(windows.select(F.xxhash64("window").alias("checksum")).distinct()
                       .unionByName(closing.select(F.xxhash64(F.lit("")).alias("checksum"))).coalesce(ITEM_FILES), "checksums")
    candidates = staged(candidates.withColumn("checksum", F.xxhash64("window")).join(checksums, "checksum", "left_semi")
                        .drop("checksum"), "occurrences")
    found = candidates.filter("length > 0").join(windows.select("window").distinct(), "window", "left_semi")

    key = ["doc_id", "text_hash"]
    end = F.col("start") + F.col("length")
    before = Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    hits = (found.select(*key, "start", "length").distinct()
            .withColumn("covered", F.coalesce(F.max(end).over(before), F.lit(0)))
            .groupBy(*key).agg(F.sum(F.greatest(end - F.greatest("start", "covered"), F.lit(0))).alias("n_hit")))
    matched = (found.select(*key, "window").distinct().join(windows.select("window", "item_id"), "window")
               .select(*key, F.col("item_id").cast("string").alias("item_id")).distinct()
               .groupBy(*key).agg(F.sort_array(F.collect_list("item_id")).alias("item_ids")))
    hits = hits.join(matched, hits["doc_id"].eqNullSafe(matched["doc_id"]) & (hits["text_hash"] == matched["text_hash"])
                     ).select(hits["doc_id"], hits["text_hash"], "n_hit", "item_ids")
    sized = candidates.filter("length = 0").select("doc_id", "text_hash", F.col("start").cast("long").alias("n_words"))
    same = sized["doc_id"].eqNullSafe(hits["doc_id"]) & (sized["text_hash"] == hits["text_hash"])
    return sized.join(hits, same, "left").select(
        sized["doc_id"], "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), sized["text_hash"])
