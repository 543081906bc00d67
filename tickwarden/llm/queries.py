"""Queries that run each corpus operator on the full tables of a dataset, with equivalent DuckDB SQL where possible."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.llm import pii, pii_labelers, url_filter
from tickwarden.llm.crf import Tagger
from tickwarden.llm.decontamination import find_contamination
from tickwarden.llm.minhash import MinHash
from tickwarden.llm.near_dedup import find_near_duplicate_groups
from tickwarden.llm.packing import chunk_documents, pack_chunks
from tickwarden.llm.spans import build_placeholder_edits
from tickwarden.llm.substring_dedup import remove_duplicate_substrings
from tickwarden.llm.tables import materialize, materialize_compressed
from tickwarden.llm.token_counts import apply_edits, index_tokens
from tickwarden.llm.token_files import read_token_files, write_token_files
from tickwarden.llm.top_k import quantize, top_inner_products
from tickwarden.llm.toxicity import score_toxicity, train_toxicity
from tickwarden.session import new_temp_path
from tickwarden.sources.dataset import get_table_path

SEQUENCE_TOKENS, SEQUENCE_END_ID = 1024, 2
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 20-word passages and return each document's word counts and a digest of the remaining words."""
    deduplicated = remove_duplicate_substrings(load(spark, data_dir, "documents"), k=20)
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word, len(words) AS n FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        AS phrase
    FROM words
), repeats AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
), judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    write_token_files(load(spark, data_dir, "documents"), output_dir, end_id=0)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, and whether its label was held out of training."""
    docs = load(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_tagger(docs, load(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def train_toxicity_tagger(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Train a toxicity tagger, holding out 20% of the labels for evaluation."""
    return train_toxicity(docs, labels.filter(~_is_holdout()))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 13-gram overlap with the benchmark in words, plus a count and digest of the matched items."""
    contamination = find_contamination(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE side = 'item' AND len(words) > 0
), windows AS (
    SELECT side, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN widths ON side = 'document' OR width = least(len(words), 13)
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.side = 'document' AND i.side = 'item'
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE side = 'document'
GROUP BY id, n_words
"""


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using three-word shingles and a Jaccard threshold of 0.85."""
    scheme = MinHash(shingle_words=3, threshold=Fraction(85, 100))
    return find_near_duplicate_groups(load(spark, data_dir, "documents"), scheme)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page. Pages that match no rule are allowed by default."""
    return url_filter.apply_url_rules(
        load(spark, data_dir, "pages"),
        spark.createDataFrame(URL_RULES, url_filter.RULES_SCHEMA),
    )


URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}), urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def top_k_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, quantized to 8 fractional bits."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, CAST(list_inner_product(q.vector, v.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def redaction_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after redacting emails, IP addresses, and card and phone numbers."""
    token_index = materialize_compressed(
        index_tokens(load(spark, data_dir, "documents"))
    )
    redacted = apply_edits(
        token_index, build_placeholder_edits(pii.find_trusted_spans(F.col("text")))
    )
    return redacted.select(
        "doc_id", "n_tokens_before", "n_edits", "n_reencoded", "n_tokens"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each chunk's position and token id checksum."""
    chunks = chunk_documents(
        load(spark, data_dir, "documents"), SEQUENCE_TOKENS, SEQUENCE_END_ID
    )
    return pack_chunks(
        materialize(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")),
        SEQUENCE_TOKENS,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of those matched by the trusted patterns."""
    docs = load(spark, data_dir, "documents")
    trusted_spans = F.filter("spans", lambda span: ~span.learned)

    def count_trusted_spans(kind: str) -> Column:
        return (
            F.size(F.filter(trusted_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return pii.find_pii(docs, pii.train_classifier(docs)).select(
        "doc_id",
        *map(count_trusted_spans, pii_labelers.TRUSTED_PATTERNS),
        F.sha2(_format_spans(trusted_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
