"""Read and write a corpus as bit-packed token files on the executors.

    <folder>/shards/*.tokens   token shards; see `bit_packing` for the format
    <folder>/manifest/         a Parquet table with one row per file

Each task attempt writes to unique file names, and Spark commits the manifest rows of only one attempt. The manifest
is therefore the source of truth: orphaned files from a lost executor are never read.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwarden.llm import ragged
from tickwarden.llm.bit_packing import TokenReader, TokenWriter, bits_for
from tickwarden.llm.encoding import ID_TYPE, encoder_for, broadcast_tokenizer
from tickwarden.llm.tables import prepare_corpus
from tickwarden.llm.tasks import (
    BATCH_BYTES,
    Columns,
    split_by_weight,
    map_partitions,
    iter_text_batches,
)
from tickwarden.operators.joins import get_bucket_count
from tickwarden.operators.ordering import before
from tickwarden.sources import files

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    tokens_per_file: int = 2**28,
) -> None:
    """Tokenize each text without truncation, append `end_id`, and write the token ids in ascending `doc_id` order.

    Ids are packed at the minimum bit width for the vocabulary. A file is closed after the batch that brings it to
    `tokens_per_file`, and no document spans two files. `folder` must be accessible to both Spark and pyarrow from
    every executor. The write fails if it already contains a manifest.

    Null or empty text is encoded as just `end_id`. Rows with a null id are dropped, and duplicate ids keep the
    greatest text. Other columns are ignored. Empty input produces an empty manifest and no shards.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    bit_width = bits_for(max(encoder_for(tokenizer.value).largest_id, end_id))
    shards_uri = files.qualify_path(docs.sparkSession, f"{folder}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        text_batches = iter_text_batches(batches)
        for first_batch in text_batches:
            filesystem, shards_dir = _resolve_filesystem(shards_uri)
            filesystem.create_dir(shards_dir)
            filename = (
                f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex}.tokens"
            )
            with filesystem.open_output_stream(f"{shards_dir}/{filename}") as file:
                writer = TokenWriter(file, bit_width)
                for batch in chain([first_batch], text_batches):
                    writer.add(
                        batch["doc_id"].to_numpy(),
                        *encoder_for(tokenizer.value).encode(batch["text"], end_id),
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                doc_ids = writer.finish()
            yield [filename], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [
                writer.n_tokens
            ]

    sorted_docs = (
        prepare_corpus(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    map_partitions(sorted_docs, write_shards, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add `start`, each file's global token offset.

    The unpartitioned window processes only one row per file, not one per document.
    """
    offset = F.sum("n_tokens").over(before(Window.orderBy("first_doc_id")))
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumn("start", F.zeroifnull(offset))
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    shards_uri = files.qualify_path(spark, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, path = _resolve_filesystem(f"{shards_uri}/{shard['file']}")
            with filesystem.open_input_file(path) as file:
                reader = TokenReader(file)
                for chunk in split_by_weight(
                    np.diff(reader.bounds), BATCH_BYTES // ID_TYPE.itemsize
                ):
                    bounds = reader.bounds[chunk.start : chunk.stop + 1]
                    ids = ragged.to_binary(
                        reader.tokens(bounds[0], bounds[-1]), bounds - bounds[0]
                    )
                    yield reader.doc_ids[chunk], shard["start"] + bounds[:-1], np.diff(
                        bounds
                    ), ids

    manifest = read_manifest(spark, folder).select("file", "start")
    n_partitions = min(max(manifest.count(), 1), get_bucket_count(spark))
    return map_partitions(
        manifest.repartition(n_partitions),
        read_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow filesystem and path. Hadoop URIs are unescaped and use `s3a:` for S3."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
