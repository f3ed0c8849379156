"""Facilities that were closed under one key and opened again under another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwell import schema as S
from staffwell.functions.parsing import padded_key
from staffwell.operators.silver import scrub_strings
from staffwell.plans.storage import checkpointed

# Three-character sequences are counted in this many classes, which bounds the table sent to all tasks.
CLASSES = 1 << 16


def provider_listings(raw: DataFrame) -> DataFrame:
    """Every listed facility with its name and place: CCN, State, Provider_Name, Provider_Address, City_Town."""
    rows = scrub_strings(raw).select(padded_key(S.PROVIDER_KEY).alias("CCN"), "State", "Provider_Name", "Provider_Address", "City_Town")
    return rows.where("CCN is not null")


def _sequences(text: str) -> Column:
    """The distinct three-character sequences of a text of three characters or more."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.col(text).substr(i, F.lit(3))))


def _rarest_first(texts: DataFrame) -> DataFrame:
    """Add `grams`, the sequences of each text, those of the least common classes first."""
    single = texts.where(F.length("text") >= 3).withColumn("gram", F.explode(_sequences("text")))
    single = single.withColumn("class", F.pmod(F.xxhash64("gram"), F.lit(CLASSES)))
    common = single.groupBy("class").agg(F.count(F.lit(1)).alias("times"))
    ordered = F.sort_array(F.collect_list(F.struct("times", "gram")))
    return single.join(F.broadcast(common), "class").groupBy(*texts.columns).agg(ordered["gram"].alias("grams"))


def facility_successors(old: DataFrame, new: DataFrame, least: float = 0.6) -> DataFrame:
    """Pairs of a CCN that only the `old` listings have and one that only the `new` ones have, if their listings look alike.

    Listings are those of `provider_listings`. Two of them are compared when they
    have the same State; their similarity is the share of three-character sequences
    of name, address and city that both have, ignoring case. The pair keeps the
    highest. Listings without a State or with fewer than three characters match none.

    Two texts as similar as `least` must share one of their rarest sequences, so only
    texts that do are joined. Texts are compared once, however many listings have them.
    """
    text = F.lower(F.concat_ws(" ", "Provider_Name", "Provider_Address", "City_Town")).alias("text")
    only = lambda rows, others: rows.select("CCN", "State", text).join(others.select("CCN"), "CCN", "left_anti").where("State is not null").distinct()
    listed = checkpointed(only(old, new).withColumn("closed", F.lit(True)).union(only(new, old).withColumn("closed", F.lit(False))))
    texts = checkpointed(_rarest_first(listed.select("State", "text", "closed").distinct()))

    size = F.size("grams")
    # A shared sequence lies among the first of both texts, as too few are left behind them.
    first = F.slice("grams", 1, size - F.ceil(size * least - 1e-9).cast("int") + 1)
    side = lambda closed, name: texts.where(F.col("closed") == closed).select(
        "State", F.col("text").alias(f"{name}_text"), F.col("grams").alias(f"{name}_grams"), first.alias(f"{name}_first")
    ).withColumn("gram", F.explode(f"{name}_first"))
    both = side(True, "old").join(side(False, "new"), ["State", "gram"])
    once = both.where(F.array_intersect("old_first", "new_first")[0] == F.col("gram"))
    shared = F.size(F.array_intersect("old_grams", "new_grams"))
    similarity = shared / (F.size("old_grams") + F.size("new_grams") - shared)
    alike = once.select("State", "old_text", "new_text", similarity.alias("similarity")).where(F.col("similarity") >= least)

    keys = lambda closed, name: listed.where(F.col("closed") == closed).select("State", F.col("text").alias(f"{name}_text"), F.col("CCN").alias(f"{name}_CCN"))
    pairs = alike.join(keys(True, "old"), ["State", "old_text"]).join(keys(False, "new"), ["State", "new_text"])
    return pairs.groupBy("old_CCN", "new_CCN").agg(F.max("similarity").alias("similarity"))
