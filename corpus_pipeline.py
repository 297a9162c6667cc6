"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Its result is checkpointed as Parquet in
the shared directory and read back, so losing an executor only reruns its in-flight tasks.
"""

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm import queries
from meterflow.llm.frames import stored
from meterflow.llm.mixing import SourceMixer
from meterflow.llm.near_duplicates import drop_near_duplicates
from meterflow.llm.packing import pack_pieces
from meterflow.llm.quality import drop_low_quality
from meterflow.llm.secrets import redact_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or noisy."""
    return drop_low_quality(docs, queries.QUALITY_RULES)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    mixer = SourceMixer(docs)
    return mixer.draw(queries.compute_default_targets(mixer.sizes))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed corpus and pack each piece, with its token IDs, into a sequence."""
    return pack_pieces(queries.build_default_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed pieces."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
