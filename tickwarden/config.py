"""Default thresholds and configuration for a full bronze-to-gold run."""

import os
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from string import Template
from typing import Any, Self

Z_THRESHOLD = 3.0
IQR_MULTIPLIER = 1.5
SLA_MINUTES = 5
LATE_AFTER_SECONDS = 300
TRIGGER_INTERVAL = "30 seconds"
ROWS_PER_TRIGGER = 10_000
ROWS_PER_FILE = 1_000

SOURCE_MODES = ("csv", "csv_lines", "bars", "messages")


@dataclass(frozen=True)
class AlertLimits:
    """Data quality thresholds, in percent, that trigger an alert when breached."""

    min_dq_score: float = 85.0
    max_anomaly_rate_pct: float = 5.0
    max_quarantine_rate_pct: float = 10.0


@dataclass(frozen=True)
class ScoreWeights:
    """Relative weights of the four components of the overall data quality score."""

    completeness: float = 1.0
    validity: float = 1.0
    anomalies: float = 1.0
    duplicates: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.completeness, self.validity, self.anomalies, self.duplicates) < 0
            or self.total <= 0
        ):
            raise ValueError(
                "weights must not be negative, and at least one must be positive"
            )

    @property
    def total(self) -> float:
        return self.completeness + self.validity + self.anomalies + self.duplicates


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay between attempts for a failed stage."""

    times: int
    wait_seconds: float


STAGE_RETRIES = {
    "bronze": RetryPolicy(2, 30),
    "silver": RetryPolicy(1, 60),
    "gold": RetryPolicy(1, 60),
}


@dataclass(frozen=True)
class TableLocations:
    """Storage paths for a pipeline run's tables."""

    bronze: str
    silver: str
    quarantine: str
    metrics: str
    anomalies: str
    scorecard: str
    dashboard: str
    run_alerts: str
    notices: str
    progress: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> Self:
        """Build locations with one subdirectory of `root` per table, unless its path is in `overrides`."""
        return cls(
            **{name: f"{root}/{name}" for name in cls.__dataclass_fields__} | overrides
        )


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a full pipeline run.

    `source_mode` specifies the type of `source`: "csv" for a directory of CSV files, "csv_lines" for a table
    of raw CSV lines, "bars" for a table of ingested bars used directly as bronze, or "messages" for a message
    directory or a kafka:// address. Pending messages are ingested in one batch unless `rows_per_trigger` or
    `bytes_per_trigger` limits the batch size. `tickers` is either the path to a table with a `ticker` column or a list
    of valid tickers. `rules` maps names to SQL conditions that each row must satisfy in addition to the business
    rules. If `iqr_multiplier` is None, bar anomalies are detected by z-score only.
    """

    source_mode: str
    source: str
    tickers: str | Sequence[str]
    locations: TableLocations
    z_threshold: float = Z_THRESHOLD
    iqr_multiplier: float | None = IQR_MULTIPLIER
    limits: AlertLimits = AlertLimits()
    rules: Mapping[str, str] = field(default_factory=dict)
    dashboard: bool = True
    rows_per_trigger: int | None = None
    rows_per_file: int = ROWS_PER_FILE
    bytes_per_trigger: int | None = None
    retries: Mapping[str, RetryPolicy] = field(default_factory=STAGE_RETRIES.copy)

    def __post_init__(self) -> None:
        if self.source_mode not in SOURCE_MODES:
            raise ValueError(
                f"source_mode must be one of {SOURCE_MODES}, not {self.source_mode!r}"
            )
        if not self.source:
            raise ValueError("a source is required")
        if self.retries.keys() != STAGE_RETRIES.keys():
            raise ValueError(
                f"retries must name exactly the stages {tuple(STAGE_RETRIES)}"
            )


def load_config(path: str) -> RunConfig:
    """Load a run configuration from a TOML file, expanding `${NAME}` environment variables in string values."""
    settings = _expand_env_vars(_read_toml(path)["run"])
    retries = {
        stage: RetryPolicy(**policy)
        for stage, policy in settings.pop("retries", {}).items()
    }
    locations = TableLocations.under(**settings.pop("locations"))
    return RunConfig(
        locations=locations,
        limits=load_limits(path),
        retries=STAGE_RETRIES | retries,
        **settings,
    )


def load_limits(path: str) -> AlertLimits:
    """Load alert thresholds from the `[limits]` section of a TOML config file."""
    return AlertLimits(**_read_toml(path).get("limits", {}))


def _read_toml(path: str) -> dict[str, Any]:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if not isinstance(value, str):
        return value
    try:
        return Template(value).substitute(os.environ)
    except KeyError as exc:
        raise ValueError(
            f"the configuration needs the environment variable {exc}"
        ) from None
