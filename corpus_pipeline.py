"""From raw documents to shards of training data.

``STAGES`` names the steps in order. Each takes the session, the documents that the step before kept and the folder with
the other tables, and returns a DataFrame. All but the last return documents with their columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwell.llm import quality
from staffwell.llm.decontamination import decontaminated
from staffwell.llm.mixing import mixed
from staffwell.llm.near_duplicates import without_near_duplicates
from staffwell.llm.sharding import with_shards
from staffwell.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are good with a probability under 0.3, by a classifier fitted on the labelled ones."""
    scorer = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality.quality(F.col("text"), scorer) >= 0.3)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its runs of five words."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a text of the benchmark."""
    return decontaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources have the weights 5, 2 and 1 in turn."""
    return mixed(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard``: 16 shards of nearly equal size."""
    return with_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark", drop_benchmark),
    ("mixture", mix_sources),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
