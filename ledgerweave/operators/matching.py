"""Fuzzy matching of provider fund names to the asset master.

Scores are Jaro-Winkler over UTF-8 bytes (``functions.similarity``). The exact join scores
every (distinct name, distinct asset name) pair in bounded blocks: both sides are hashed into
blocks of at most ``BLOCK`` values, each name block meets each asset block in one grouped-map
task, and only pairs above the threshold leave a task. No row per pair is ever materialised or
shuffled, and block sizes bound the memory of every task whatever the input size.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.similarity import SCORE_DIGITS, closest, jaro_winkler_cross, linked
from .graph import connected_components
from .ledger import NAME_COLUMNS
from ..session import checkpointed

THRESHOLD = 0.7
# Values per block on each side: a task scores at most BLOCK * BLOCK pairs.
BLOCK = 512
# The same where few pairs leave a task.
SEARCH_BLOCK = 2048
MAP_COLUMNS = (*NAME_COLUMNS, "asset_id", "asset_name_txt", "match_score")

_SCORE_SCHEMA = T.StructType([
    T.StructField("left_text", T.StringType()),
    T.StructField("right_text", T.StringType()),
    T.StructField("match_score", T.DoubleType()),
])


def _empty_scores() -> pd.DataFrame:
    return pd.DataFrame({"left_text": pd.Series([], dtype=object), "right_text": pd.Series([], dtype=object),
                         "match_score": pd.Series([], dtype="float64")})


def _parallelism(spark) -> int:
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return 8


def score_text_pairs(left: DataFrame, right: DataFrame, threshold: float = THRESHOLD,
                     block: int = BLOCK, inclusive: bool = False,
                     best_only: bool = False) -> DataFrame:
    """All (left_text, right_text, match_score) with a rounded score above ``threshold``
    (at least ``threshold`` when ``inclusive``).

    ``left`` and ``right`` are one-column DataFrames of texts. With ``best_only`` each task keeps
    only its best pair per left text, and the result is the best score per left text (ties keep
    every tied right text).
    """
    spark = left.sparkSession
    # The distinct text lists are small next to the feeds they come from; checkpointing them
    # to the shared folder computes their lineage once for both the block sizing and the join.
    lt = left.toDF("text").where(F.col("text").isNotNull()).distinct().transform(checkpointed)
    rt = right.toDF("text").where(F.col("text").isNotNull()).distinct().transform(checkpointed)
    n_left = lt.count()
    n_right = rt.count()
    if n_left == 0 or n_right == 0:
        return spark.createDataFrame([], _SCORE_SCHEMA)
    par = _parallelism(spark)
    right_blocks = max(1, math.ceil(n_right / block))
    left_blocks = max(math.ceil(n_left / block), min(n_left, math.ceil(2 * par / right_blocks)))
    groups = left_blocks * right_blocks
    parts = max(1, min(groups, 4 * par))
    # Block ids are ints on both sides: the two sides of a cogroup must hash identical types.
    lrep = lt.select(F.pmod(F.xxhash64("text"), F.lit(left_blocks)).cast("int").alias("lb"),
                     F.explode(F.sequence(F.lit(0), F.lit(right_blocks - 1))).alias("rb"), "text")
    rrep = rt.select(F.explode(F.sequence(F.lit(0), F.lit(left_blocks - 1))).alias("lb"),
                     F.pmod(F.xxhash64("text"), F.lit(right_blocks)).cast("int").alias("rb"), "text")
    # Explicit partition counts keep every block pair its own task even on small inputs.
    lrep = lrep.repartition(parts, "lb", "rb")
    rrep = rrep.repartition(parts, "lb", "rb")

    def score(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return _empty_scores()
        a = lpdf["text"].tolist()
        b = rpdf["text"].tolist()
        floor = threshold - 1e-9 if inclusive else threshold
        i, j, s = jaro_winkler_cross(a, b, floor)
        if len(i) == 0:
            return _empty_scores()
        out = pd.DataFrame({"left_text": pd.Series([a[k] for k in i], dtype=object),
                            "right_text": pd.Series([b[k] for k in j], dtype=object),
                            "match_score": pd.Series(s, dtype="float64")})
        if best_only and len(out):
            out = out[out["match_score"] == out.groupby("left_text")["match_score"].transform("max")]
        return out

    pairs = lrep.groupBy("lb", "rb").cogroup(rrep.groupBy("lb", "rb")).applyInPandas(score, _SCORE_SCHEMA)
    rounded = pairs.withColumn("match_score", F.round("match_score", SCORE_DIGITS))
    kept = rounded.where(F.col("match_score") >= threshold) if inclusive \
        else rounded.where(F.col("match_score") > threshold)
    if best_only:
        top = kept.groupBy("left_text").agg(F.max("match_score").alias("match_score"))
        kept = kept.join(top, ["left_text", "match_score"])
    return kept


def similarity_join(names: DataFrame, assets: DataFrame, threshold: float = THRESHOLD,
                    block: int = BLOCK) -> DataFrame:
    """Every (local name, company, asset) with a score strictly above the threshold.

    ``names`` is the local-name list, ``assets`` the keyed staged assets. The company does not
    affect the score, so each distinct name text is scored once against each distinct asset
    name and the pairs are joined back to companies and asset ids.
    """
    named = names.where(F.col("asset_local_name_txt").isNotNull())
    asset_names = assets.select("asset_id", "asset_name_txt").where(F.col("asset_name_txt").isNotNull())
    scores = score_text_pairs(named.select("asset_local_name_txt"), asset_names.select("asset_name_txt"),
                              threshold, block)
    scores = scores.withColumnRenamed("left_text", "asset_local_name_txt") \
        .withColumnRenamed("right_text", "asset_name_txt")
    return named.join(scores, "asset_local_name_txt").join(asset_names, "asset_name_txt") \
        .select(*MAP_COLUMNS)


def best_per_name(pairs: DataFrame) -> DataFrame:
    """Highest score per (name, company); ties go to the smaller asset_id.

    An aggregate over a (-score, asset_id, ...) struct: partial aggregation, no sort.
    """
    keys = ["asset_local_name_txt", "company_number_key", "company_number_system_cd"]
    best = pairs.groupBy(*keys).agg(F.min(F.struct(
        (-F.col("match_score")).alias("neg"), F.col("asset_id"), F.col("asset_name_txt"),
        F.col("match_score"), F.col("asset_local_name_id"))).alias("b"))
    return best.select("b.asset_local_name_id", *keys, "b.asset_id", "b.asset_name_txt", "b.match_score")


def resolve_assets(trades: DataFrame, name_map: DataFrame) -> DataFrame:
    """Every ledger trade with its matched asset_id (null when unmapped); row count unchanged.

    The map has one row per asset_local_name_id, so the left join cannot duplicate trades.
    The map is broadcast when its row count is under the broadcast limit, so a hot fund name
    costs nothing extra; above it the shuffle join relies on adaptive skew-join splitting.
    """
    from .ledger import local_name_id
    from .sizing import broadcast_if_small
    keyed = trades.withColumn("asset_local_name_id", local_name_id())
    m = broadcast_if_small(name_map.select("asset_local_name_id", "asset_id"))
    return keyed.join(m, "asset_local_name_id", "left")


# -- best matches ------------------------------------------------------------------------
def closest_texts(names: DataFrame, others: DataFrame, threshold: float, block: int = SEARCH_BLOCK) -> DataFrame:
    """(left_text, right_text, match_score) of every pair that has the best score of its left text
    within a block of ``others``. Both are DataFrames of distinct texts, or of texts with the
    span (since, until) in which they are there; then the best of the first that a text meets."""
    columns = ["text", "since", "until"][:len(names.columns)]
    left, right = checkpointed(names.toDF(*columns)), checkpointed(others.toDF(*columns))
    left_blocks, right_blocks = (max(1, math.ceil(t.count() / block)) for t in (left, right))
    par = _parallelism(names.sparkSession)
    left_blocks = max(left_blocks, math.ceil(2 * par / right_blocks))
    parts = min(left_blocks * right_blocks, 32 * par)
    own = lambda blocks: F.pmod(F.xxhash64("text"), F.lit(blocks)).cast("int")
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    lrep = left.select(own(left_blocks).alias("lb"), each(right_blocks).alias("rb"), *columns).repartition(parts, "lb", "rb")
    rrep = right.select(each(left_blocks).alias("lb"), own(right_blocks).alias("rb"), *columns).repartition(parts, "lb", "rb")

    def search(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if lpdf.empty or rpdf.empty:
            return _empty_scores()
        a, b = lpdf["text"].tolist(), rpdf["text"].tolist()
        spans = [t[columns[1:]].to_numpy() for t in (lpdf, rpdf)] if columns[1:] else []
        i, j, score = closest(a, b, threshold, *spans)
        return pd.DataFrame({"left_text": pd.Series([a[k] for k in i], dtype=object),
                             "right_text": pd.Series([b[k] for k in j], dtype=object), "match_score": score})

    return lrep.groupBy("lb", "rb").cogroup(rrep.groupBy("lb", "rb")).applyInPandas(search, _SCORE_SCHEMA) \
        .withColumn("match_score", F.round("match_score", SCORE_DIGITS))


def best_match(names: DataFrame, assets: DataFrame, threshold: float = THRESHOLD, block: int = SEARCH_BLOCK) -> DataFrame:
    """The best asset per local name, or nothing when no score exceeds the threshold, without
    scoring every pair.

    Exact names settle by equi-join. The others meet the assets in bounded blocks, where every
    pair gets a cheap upper bound (byte-multiset overlap and common prefix), and just the pairs
    whose bound reaches a score already found for the name are scored. A skipped pair provably
    scores lower, so the result equals the exhaustive best match.
    """
    named = names.where(F.col("asset_local_name_txt") != "")  # two empty names are not alike
    asset_names = assets.select("asset_id", "asset_name_txt").where(F.col("asset_name_txt").isNotNull())
    exact = named.join(asset_names, named["asset_local_name_txt"] == asset_names["asset_name_txt"]) \
        .select(*NAME_COLUMNS, "asset_id", "asset_name_txt", F.lit(1.0).alias("match_score"))
    rest = named.join(asset_names.select(F.col("asset_name_txt").alias("asset_local_name_txt")), "asset_local_name_txt", "left_anti")
    found = closest_texts(rest.select("asset_local_name_txt").distinct(), asset_names.select("asset_name_txt").distinct(), threshold, block) \
        .toDF("asset_local_name_txt", "asset_name_txt", "match_score")
    fuzzy = rest.join(found, "asset_local_name_txt").join(asset_names, "asset_name_txt").select(*MAP_COLUMNS)
    return best_per_name(exact.unionByName(fuzzy)).select(*MAP_COLUMNS)


# -- name clusters ----------------------------------------------------------------------------------
CLUSTER_THRESHOLD = 0.92


def _links(texts: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links (src, dst) that join the same distinct texts as all pairs with a score of at least
    ``threshold`` do. Each pair of blocks gives at most one link per text."""
    texts = texts.toDF("text")
    par = _parallelism(texts.sparkSession)
    count = texts.count()
    blocks = max(1, math.ceil(count / block), min(math.ceil(math.sqrt(4 * par)), count // 64))
    parts = min(blocks * (blocks + 1) // 2, 32 * par)
    own = texts.select("text", F.pmod(F.xxhash64("text"), F.lit(blocks)).cast("int").alias("own"))
    left = own.select(F.col("own").alias("lb"), F.explode(F.sequence("own", F.lit(blocks - 1))).alias("rb"), "text")
    right = own.select(F.explode(F.sequence(F.lit(0), F.col("own"))).alias("lb"), F.col("own").alias("rb"), "text")

    def search(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        found = [] if lpdf.empty or rpdf.empty else linked(lpdf["text"].tolist(), rpdf["text"].tolist(), threshold)
        return pd.DataFrame(found, columns=["src", "dst"], dtype=object)

    return left.repartition(parts, "lb", "rb").groupBy("lb", "rb") \
        .cogroup(right.repartition(parts, "lb", "rb").groupBy("lb", "rb")).applyInPandas(search, "src string, dst string")


def fund_name_clusters(names: DataFrame, threshold: float = CLUSTER_THRESHOLD, block: int = SEARCH_BLOCK) -> DataFrame:
    """Groups of local-name spellings linked (transitively) by a score of at least ``threshold``."""
    nodes = names.where(F.col("asset_local_name_txt").isNotNull()).select(
        F.col("asset_local_name_txt").alias("node")).distinct().transform(checkpointed)
    edges = _links(nodes, threshold, block)
    found = connected_components(edges, "src", "dst")
    labels = nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("asset_local_name_txt"),
                                              F.col("label").alias("cluster_name"), "cluster_size")


def unmatched_names(fct_transactions_names: DataFrame, assets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Local names with trades that no asset matched: trades, their amount and the best score of
    any asset name. ``fct_transactions_names`` has the resolved trades with their local names.

    Trades without a name form one row per company, with no score.
    """
    keys = ["asset_local_name_txt", "company_number_key", "company_number_system_cd"]
    volume = fct_transactions_names.where(F.col("asset_id").isNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("extended_transaction_amount_gbp_num").cast("decimal(28,8)")).cast("decimal(38,8)").alias("amount_gbp"))
    missing = volume.select("asset_local_name_txt").where(F.col("asset_local_name_txt").isNotNull()).distinct()
    asset_names = assets.select("asset_name_txt").where(F.col("asset_name_txt").isNotNull())
    closest = score_text_pairs(missing, asset_names, -1.0, block, inclusive=True, best_only=True) \
        .groupBy(F.col("left_text").alias("asset_local_name_txt")).agg(F.max("match_score").alias("best_score"))
    return volume.join(closest, "asset_local_name_txt", "left").select(*keys, "trades", "amount_gbp", "best_score")
