"""Both layers as one stream of log texts, and the union of the stored views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions import payload_text, split_fields
from loglake.operators.parse import TEXT, TOKENS

FILES = "files"
TOPIC = "topic"


def layer_texts(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Every landed line and every topic record as (layer, text, tokens), each occurrence kept.

    Payloads are decoded as UTF-8 with U+FFFD for invalid bytes. A plain union: no shuffle.
    """
    from_files = lines.select(F.lit(FILES).alias("layer"), F.col("value").alias(TEXT))
    from_topic = messages.select(F.lit(TOPIC).alias("layer"), payload_text("value").alias(TEXT))
    return from_files.unionByName(from_topic).withColumn(TOKENS, split_fields(TEXT))


def merge_views(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """UNION ALL of the batch and speed views by column position; duplicates and overlap kept."""
    return batch.union(speed)
