"""The operators applied to the tables of a folder, each function taking the session and the folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwell.llm import main_text as page_model
from staffwell.llm import quality as quality_model
from staffwell.llm import toxicity as toxicity_model
from staffwell.llm.alignment import aligned, with_link_counts
from staffwell.llm.decontamination import leaks
from staffwell.llm.language_model import language_scores
from staffwell.llm.mixing import mixture
from staffwell.llm.near_duplicates import near_duplicates
from staffwell.llm.nearest import nearest
from staffwell.llm.personal_data import KINDS, personal_data
from staffwell.llm.repeats import without_repeats
from staffwell.llm.sharding import sharded
from staffwell.llm.storage import stored


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(parts: int, part: int) -> Column:
    """Whether a document is in one of ``parts`` equal parts of the corpus, by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one, and the digest of what is left."""
    found = without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, x: total + x["stop"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic; a third of the labels is held out."""
    docs, held_out = _table(spark, folder, "documents"), _in_fold(3, 1)
    scorer = toxicity_model.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_model.toxicity(F.col("text"), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality; a fifth of the labels is held out."""
    docs, held_out = _table(spark, folder, "documents"), _in_fold(5, 0)
    scorer = quality_model.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.quality(F.col("text"), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by a model of the words of six sevenths of them."""
    return language_scores(_table(spark, folder, "documents").withColumn("held_out", _in_fold(7, 2)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of neighbouring words."""
    return near_duplicates(_table(spark, folder, "documents"), size=2)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and how much of each common kind."""
    always = [k.name for k in KINDS if k.always]
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["stop"].cast("string"))))
    common = F.filter("findings", lambda x: x["kind"].isin(always))
    count = lambda name: F.size(F.filter("findings", lambda x: x["kind"] == name)).cast("bigint").alias(f"n_{name}")
    found = personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *map(count, always), F.sha2(listed(common), 256).alias("base_sha256"), listed("findings").alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    return mixture(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The one of 16 shards of nearly equal bytes that each document goes to, and its place there."""
    found = sharded(_table(spark, folder, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a text of the benchmark, with the text's id and how much of it they hold."""
    return leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector the five others with the largest inner product, components as whole 256ths."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    found = nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)
    return found.withColumn("score", F.col("score").cast("bigint"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers, in the folder that TOKENIZER_DIR names, meet in each document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = aligned(_table(spark, folder, "documents"), *files)
    counted = with_link_counts(stored(found.select("doc_id", "block", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "links")))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article on each web page."""
    pages = _table(spark, folder, "pages")
    texts = pages.select("page_id", "url", page_model.main_text(F.col("html"), page_model.fit(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
