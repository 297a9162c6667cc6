"""Queries that run each corpus operator on a directory of `documents` and `embeddings` tables."""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import languages, licenses, mixing, neighbours, packing, secrets
from meterflow.llm.near_duplicates import find_near_duplicate_groups
from meterflow.llm.quality import QualityRules, evaluate_quality
from meterflow.llm.sharding import assign_hilbert_shards
from meterflow.llm.substrings import remove_repeated_passages
from meterflow.llm.words import normalize_whitespace

SHARDS = 24
SHARD_DIMENSIONS = ("source", "lang", "n_chars")
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 4096
# Output of `quality.fit_bands` on the sf0.1 documents labelled clean. Refit the bands for a corpus
# with different prose.
CORPUS_BANDS = (
    (64, 0.350, 1.200),
    (256, 0.300, 0.880),
    (330, 0.569, 0.744),
    (447, 0.540, 0.743),
    (625, 0.534, 0.680),
    (869, 0.499, 0.625),
    (1_222, 0.485, 0.575),
    (1_718, 0.473, 0.553),
    (2_432, 0.463, 0.534),
    (3_429, 0.454, 0.518),
    (4_825, 0.441, 0.503),
    (6_856, 0.427, 0.492),
    (9_558, 0.423, 0.485),
    (13_463, 0.410, 0.474),
    (19_798, 0.399, 0.460),
    (65_536, 0.150, 0.460),
)
QUALITY_RULES = QualityRules(bands=CORPUS_BANDS)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def compute_default_targets(
    sizes: dict[mixing.Source, int],
) -> dict[mixing.Source, float]:
    """Allocate the total word count to sorted sources (null last) with weights 1, 2, 3, 1, ..."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(SOURCE_WEIGHTS)))
    return mixing.allocate_targets(sum(sizes.values()), sizes, weights, MAX_EPOCHS)


def build_default_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add a checksum of each piece's token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and `kept` flag, using four-word shingles."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4, min_percent=80
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license, confirmed license families and notice count."""
    model = licenses.train_license_model(licenses.build_default_examples(spark))
    return licenses.scan_licenses(read_documents(spark, data_dir), model).select(
        "doc_id",
        "license",
        F.array_join("families", ",").alias("families"),
        F.size("notices").cast("long").alias("n_notices"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 balanced shards, clustered by source, language and length."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return assign_hilbert_shards(
        read_documents(spark, data_dir), SHARD_DIMENSIONS, SHARDS
    ).select(
        "doc_id",
        (F.length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and the cleaned text's hash."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window=13)
    digest = F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word allocations for a reweighted mix the same size as the corpus."""
    mixer = mixing.SourceMixer(read_documents(spark, data_dir))
    return mixer.plan(compute_default_targets(mixer.sizes))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked held_out from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = languages.train_language_model(docs.filter(~held_out))
    return languages.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        _format_spans(F.col("spans"), "lang").alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result."""
    return evaluate_quality(read_documents(spark, data_dir), QUALITY_RULES)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a hash of the known-pattern spans."""
    known_spans = F.filter("spans", lambda span: span["kind"] != secrets.RANDOM)

    def count_spans(secret_type: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == secret_type)).cast(
            "long"
        )

    return secrets.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(secret_type).alias(f"n_{secret_type}")
            for secret_type in secrets.KNOWN_PATTERNS
        ),
        F.sha2(_format_spans(known_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return each piece's placement."""
    pieces = build_default_pieces(read_documents(spark, data_dir))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vec_id divisible by 100."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.filter("vec_id % 100 = 0"), k=10)


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated label:start:end entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.array_join(parts, ",")
