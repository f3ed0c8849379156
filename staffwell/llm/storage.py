"""Intermediate tables in the folder that all machines of a cluster share, and texts dealt into even blocks."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a new temporary one if it is unset and Spark runs on one machine."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return tempfile.mkdtemp(prefix="staffwell-")


def stored(frame: DataFrame) -> DataFrame:
    """Write ``frame`` once and read it from there, so that a lost executor costs no earlier work.

    The files stay, since the result may be read at any later time; clear the shared folder between jobs.
    """
    path = f"{shared_folder(frame.sparkSession)}/{uuid.uuid4().hex}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(docs: DataFrame, total: int, block_bytes: int) -> DataFrame:
    """Add ``block``: documents dealt at random into blocks of about ``block_bytes``, and Spark's partitions by block.

    Steps that group by ``block`` share this one shuffle of the texts.
    """
    blocks = max(1, -(-total // block_bytes))
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks // 8)
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")).repartition(partitions, "block")
