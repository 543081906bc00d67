"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the `documents` schema. Null
or empty texts pass every filter and are packed as a single end-of-sequence token. Near-deduplication also drops rows
with a null ID and keeps only one row per ID. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm import pii
from tickwarden.llm.decontamination import drop_contaminated
from tickwarden.llm.near_dedup import drop_near_duplicates
from tickwarden.llm.packing import chunk_documents, pack_chunks
from tickwarden.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    load,
    train_toxicity_tagger,
)
from tickwarden.llm.tables import materialize
from tickwarden.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity tagger on the dataset's labels and drop documents that score 0.5 or higher."""
    return drop_toxic(docs, train_toxicity_tagger(docs, load(spark, sf_dir, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which passages from the dataset's benchmark cover at least 5% of the words."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return pii.redact(docs, pii.train_classifier(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs and position in a sequence; `packing.assemble_sequences` concatenates them."""
    return pack_chunks(
        materialize(chunk_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID)),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("pii", redacted),
    ("packing", packed),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each result in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
