"""Cluster anomalous ticks into incidents so that a single fault raises a single alert."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwarden.functions.clock import period_index, seconds_between
from tickwarden.functions.numeric import is_true
from tickwarden.operators.joins import SizedTable, lookup_join, materialize_with_size
from tickwarden.session import checkpoint, checkpoint_as_table

_CELL_KEY = ("lane", "shared", "period")


def cluster_incidents(
    anomalies: DataFrame, symbol_gap_seconds: int = 300, source_gap_seconds: int = 5
) -> DataFrame:
    """Return one row per maximal set of anomalies transitively linked by a shared symbol or source within the time gap.

    To avoid pairwise comparisons, ticks are sessionized by symbol and by source. Each tick forms an edge
    between its two sessions, and the incidents are the connected components of that graph.
    """
    ticks = checkpoint(
        anomalies.select("tick_id", "symbol", "source_system", "event_time")
    )
    session_specs = {
        "node": ("symbol", symbol_gap_seconds),
        "neighbour": ("source_system", source_gap_seconds),
    }
    sessions = materialize_with_size(
        reduce(
            DataFrame.union,
            (_sessionize_cells(ticks, *spec) for spec in session_specs.values()),
        )
    )
    for endpoint, spec in session_specs.items():
        sessionized_df = lookup_join(
            ticks.withColumns(_cell_columns(*spec)), sessions, _CELL_KEY
        )
        ticks = sessionized_df.drop(*_CELL_KEY).withColumnRenamed("burst", endpoint)
    return (
        label_components(ticks, ticks.select("node", "neighbour"))
        .groupBy("node")
        .agg(
            F.min("tick_id").alias("incident_id"),
            F.count("*").alias("tick_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.count_distinct("source_system").alias("source_count"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
        )
        .drop("node")
    )


def label_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace `node` in `df` with the label of its connected component in `edges` (`node`, `neighbour`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the member of its
    neighbourhood with the lowest hash. The graph shrinks by a constant factor per iteration, so even long
    chains converge quickly, and no component has to be collected into a single task.
    """
    mappings = []
    while True:
        remaining_edges = checkpoint_as_table(
            edges.filter(F.col("node") != F.col("neighbour")).distinct()
        )
        mapping = materialize_with_size(
            _choose_representatives(remaining_edges, seed=len(mappings))
        )
        if not mapping.row_count:
            break
        mappings.append(mapping)
        edges = _relabel(
            _relabel(remaining_edges, "node", mapping), "neighbour", mapping
        )
    # Later mappings are smaller, so compose them in reverse order and join to `df` only once.
    while len(mappings) > 1:
        later, earlier = mappings.pop(), mappings.pop()
        mappings.append(
            materialize_with_size(_relabel(earlier.table, "representative", later))
        )
    return _relabel(df, "node", mappings[0]) if mappings else df


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        F.struct(F.xxhash64(c, F.lit(str(seed))).alias("lot"), F.col(c).alias("id"))
        for c in edges.columns
    ]
    return (
        edges.select(
            F.explode(F.array(*edges.columns)).alias("member"),
            F.least(*hashed_nodes).alias("choice"),
        )
        .groupBy("member")
        .agg(F.min_by("choice.id", "choice.lot").alias("representative"))
    )


def _relabel(df: DataFrame, column: str, mapping: SizedTable) -> DataFrame:
    lookup = mapping._replace(table=mapping.table.toDF(column, "_label"))
    return (
        lookup_join(df, lookup, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _cell_columns(column: str, gap_seconds: int) -> dict[str, Column]:
    """Build the cell key: column name, value and time bucket. Ticks in the same cell are always linked."""
    return dict(
        zip(
            _CELL_KEY,
            (F.lit(column), F.col(column), period_index("event_time", gap_seconds)),
            strict=True,
        )
    )


def _sessionize_cells(ticks: DataFrame, column: str, gap_seconds: int) -> DataFrame:
    """Assign each non-empty cell a session ID (`burst`), which is the ID of one of the session's ticks.

    The window runs over cells rather than ticks, so its size is bounded by the time range even for hot keys.
    """
    window = Window.partitionBy("lane", "shared").orderBy("period")
    is_same_session = is_true(
        seconds_between(F.lag("latest").over(window), "earliest") <= gap_seconds
    )
    return (
        ticks.filter(F.isnotnull(column))
        .withColumns(_cell_columns(column, gap_seconds))
        .groupBy(*_CELL_KEY)
        .agg(
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
            F.min("tick_id").alias("tick"),
        )
        .withColumn("burst", F.when(~is_same_session, F.col("tick")))
        .select(
            *_CELL_KEY, F.last("burst", ignorenulls=True).over(window).alias("burst")
        )
    )
