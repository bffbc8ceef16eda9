"""Finds passages of benchmark items in documents, with DataFrame functions only.

A document's windows as long as an item are compared with it by their weighted shingles. A
similar window shares most of its shingles with the item. So the places of shared shingles are
joined first, and a window is laid wherever enough of them lie close together; this loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5  # words
SIMILARITY = 0.75
BLANKS = " \t\n\r\x0b\f"


def words(text: Column) -> Column:
    """Lower-cased words between white space; a null or blank text is one empty word."""
    return F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(BLANKS)), f"[{BLANKS}]+")


def shingle_at(w: Column, at: Column, width: Column) -> Column:
    """The hash of the ``width`` words from a place on."""
    return F.xxhash64(*(F.when(width > i, F.get(w, at + i)) for i in range(SHINGLE)))


def in_common(a: Column, b: Column) -> Column:
    """How many shingles two lists share; one counts as often as both have it."""
    times = lambda hashes, x: F.size(F.filter(hashes, lambda h: h == x))
    both = F.array_intersect(a, b)
    return F.when(F.size(F.array_distinct(b)) == F.size(b), F.size(both)) \
        .otherwise(F.aggregate(both, F.lit(0), lambda total, x: total + F.least(times(a, x), times(b, x))))


def best_window(least: float) -> Column:
    """The most similar window of a document, as (similarity, -start), from the sorted places
    ``hits`` of the shingles that it shares with an item; null if too few lie in any window."""
    none = F.array().cast("array<struct<similarity:double,back:int>>")
    last = F.greatest(F.col("n") - F.col("item_size"), F.lit(0))
    held = F.least(F.col("n"), F.col("item_size")) - F.col("width") + 1  # shingles in a window
    total = held + F.size("item_hashes")
    need = F.greatest(F.ceil(total * (least / (1 + least)) - 1e-6).cast("int"), F.lit(1))

    def from_hit(hit: Column, i: Column) -> Column:
        """All windows whose first shared shingle is the i-th and that hold enough of them."""
        first = F.greatest(F.lit(0), F.get("hits", i + need - 1)["at"] - held + 1,
                           F.when(i > 0, F.get("hits", i - 1)["at"] + 1).otherwise(0))
        final = F.least(hit["at"], last)

        def compare(start: Column) -> Column:
            inside = F.filter(F.slice("hits", i + 1, held), lambda x: x["at"] < start + held)
            common = in_common(F.transform(inside, lambda x: x["h"]), F.col("item_hashes"))
            return F.struct((common / (total - common)).alias("similarity"), (-start).alias("back"))

        return F.when(first <= final, F.transform(F.sequence(first, final), compare)).otherwise(none)

    return F.array_max(F.flatten(F.transform("hits", from_hit)))


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item that it holds: doc_id, item_id, similarity, and
    first_word, where the most similar passage begins (from 0; the first of equal ones).

    Every window of an item's length with a similarity of at least ``least`` is found, in whole
    texts. Items of fewer words than a shingle are found where their words occur in a row. Null
    and empty texts and items match nothing; repeated rows count once; extra columns are ignored.
    """
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item_id"), words(F.col(item_text)).alias("iw")) \
        .filter(F.get("iw", F.lit(0)) != "").distinct() \
        .select("item_id", F.xxhash64("item_id", "iw").alias("item"), F.size("iw").alias("item_size"),
                F.least(F.size("iw"), F.lit(SHINGLE)).alias("width"), "iw") \
        .withColumn("item_hashes", F.transform(F.sequence(F.lit(0), F.col("item_size") - F.col("width")),
                                               lambda i: shingle_at(F.col("iw"), i, F.col("width")))).drop("iw")
    anchors = items.select("item", "width", F.explode(F.array_distinct("item_hashes")).alias("h"))

    places = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), words(F.col(text_col)).alias("w")) \
        .join(F.broadcast(items.select("width").distinct())) \
        .select("doc_id", "w", "width", F.size("w").alias("n"), F.xxhash64("w").alias("copy"), F.posexplode("w").alias("at", "word")) \
        .filter(F.col("at") + F.col("width") <= F.col("n")) \
        .select("doc_id", "copy", "n", "width", "at", shingle_at(F.col("w"), F.col("at"), F.col("width")).alias("h"))
    shared = places.join(anchors, ["width", "h"]).groupBy("doc_id", "copy", "n", "item") \
        .agg(F.sort_array(F.collect_set(F.struct("at", "h"))).alias("hits"))
    return shared.join(items, "item").withColumn("best", best_window(least)).filter(F.col("best.similarity") >= least) \
        .groupBy("doc_id", "item_id").agg(F.max("best").alias("best")) \
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"))
