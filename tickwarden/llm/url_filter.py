"""URL allow and block rules, applied with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, e.g. `org.example.` of `org.example.www.`.
Strings sharing a prefix form an interval in sort order, and any two such intervals are either nested or disjoint.
Rules and URLs are therefore sorted together and swept with a stack of active rules. The first pass matches hosts,
and the second matches paths within each matched host. Rules are never broadcast, so the rule set can be any size.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwarden.llm.tables import materialize_with_metrics, text_or_empty
from tickwarden.llm.tasks import Columns, map_partitions
from tickwarden.operators.joins import get_bucket_count

RULES_SCHEMA = "verdict string, host string, path string"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 20
# Greater than any valid UTF-8 byte, so appending it to a prefix gives the upper bound of the prefix's interval.
_MAX_KEY_SENTINEL = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` or null, and `verdict` per page (`page_id`, `url`).

    The host extends from the first `://` to `/`, `?`, `#` or the end, and is ASCII-lowercased. The path follows, up to
    `?` or `#`. A rule (`verdict`, `host`, `path`) matches its host and all subdomains by path prefix. The longest rule
    takes precedence, then the longest host, then block over allow. Unmatched pages get the `default` verdict.

    Null URLs and URLs without `://` have an empty host and path. URLs are never truncated. Every input row produces an
    output row, including duplicates and null ids. Rules without a host or verdict are ignored, and rules without a
    path match all paths. Other columns are ignored. Empty input gives an empty result.
    """
    url = text_or_empty("url")
    url_parts = [
        _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    ]
    urls = pages.groupBy("page_id", *url_parts).agg(F.count("*").alias("copies"))
    rules = (
        rules.filter("verdict IS NOT NULL AND host != ''")
        .groupBy(
            _ascii_lower(text_or_empty("host")).alias("host"),
            text_or_empty("path").alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )

    host_key = _reverse_host(F.col("host"))
    host_matches = prefix_join(
        urls.select(host_key.alias("key"), F.struct("*").alias("point")),
        rules.select(host_key.alias("key"), host_key.alias("prefix")).distinct(),
    )
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("depth"),
        "verdict",
        rule.alias("rule"),
    )
    path_matches = prefix_join(
        host_matches.select(
            F.concat_ws("/", "prefix", "point.path").alias("key"), "point"
        ),
        rules.select(
            F.concat_ws("/", host_key, "path").alias("key"), priority.alias("prefix")
        ),
    )
    best_matches = (
        path_matches.select("point.*", "prefix")
        .groupBy(*urls.columns)
        .agg(F.max("prefix").alias("best"))
    )
    return best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Left join each `point` to every `prefix` whose `key` is a prefix of the point's `key`.

    Keys are range-partitioned using boundaries from a bounded sample. Equal keys are salted with a hash to spread hot
    keys across ranges. Each prefix is replicated to every range that its interval overlaps.
    """
    combined = points.withColumn("tie", F.xxhash64("point")).unionByName(
        prefixes, allowMissingColumns=True
    )
    events, metrics = materialize_with_metrics(
        combined.withColumn("key", F.col("key").cast("binary")), count=F.count("*")
    )
    fraction = min(
        1.0,
        _SAMPLES_PER_RANGE
        * get_bucket_count(points.sparkSession)
        / max(metrics["count"], 1),
    )
    sample = (
        events.sample(fraction, seed=0).select("key", F.zeroifnull("tie")).collect()
    )
    boundaries = sorted((bytes(key), salt) for key, salt in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_indices, range_ids = [], []
            for row_index, (key, salt) in enumerate(
                zip(batch["key"].to_pylist(), batch["tie"].to_pylist())
            ):
                if salt is None:
                    target_ranges = range(
                        bisect_left(boundaries, (key,)),
                        bisect_left(boundaries, (key + _MAX_KEY_SENTINEL,)) + 1,
                    )
                else:
                    target_ranges = [bisect_right(boundaries, (key, salt))]
                row_indices += [row_index] * len(target_ranges)
                range_ids += target_ranges
            yield *batch.take(row_indices).columns, range_ids

    with_ranges = map_partitions(
        events, assign_ranges, f"{_schema_ddl(events)}, range int"
    )
    sorted_events = with_ranges.repartition("range").sortWithinPartitions(
        "range", "key", F.asc_nulls_first("tie")
    )
    return map_partitions(
        sorted_events, _sweep_prefixes, _schema_ddl(events.select("point", "prefix"))
    )


def _sweep_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    stack: list[tuple[int, bytes, object]] = []
    for batch in batches:
        row_indices, matches = [], []
        events = zip(*(batch[name].to_pylist() for name in ("range", "key", "prefix")))
        for row_index, (range_id, key, prefix) in enumerate(events):
            while stack and not (
                range_id == stack[-1][0] and key.startswith(stack[-1][1])
            ):
                stack.pop()
            if prefix is not None:
                stack.append((range_id, key, prefix))
                continue
            active_prefixes = [active_prefix for _, _, active_prefix in stack] or [None]
            row_indices += [row_index] * len(active_prefixes)
            matches += active_prefixes
        yield batch["point"].take(pa.array(row_indices, pa.int64())), matches


def _reverse_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
