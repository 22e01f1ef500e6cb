"""Job configuration: table locations, sampling, model hyperparameters and report options."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field
from pathlib import Path

from kinwatch.functions.features import PROFILE_WIDTH

CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for stratified sampling during import."""

    enabled: bool = True
    fraction: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the random forest fraud classifier.

    ``balanced`` gives both classes equal weight to compensate for class imbalance.
    """

    num_trees: int = 50
    max_depth: int = 10
    max_bins: int = 32
    min_leaf_size: int = 1
    balanced: bool = False
    test_share: float = 0.3
    seed: int = 42
    profile_width: int = PROFILE_WIDTH


@dataclass(frozen=True)
class ReportSettings:
    """Settings for the level of detail in the report's figures."""

    top_components: int = 20
    bins: int = 50
    density_points: int = 200


@dataclass(frozen=True)
class TableNames:
    """Catalog names of the warehouse tables. ``rejected_*`` tables hold quarantined records."""

    raw_archives: str = "raw_archives"
    nodes: str = "nodes"
    edges: str = "edges"
    node_origins: str = "node_origins"
    graph_features: str = "graph_features"
    earlier_components: str = "earlier_components"
    merged: str = "merged_features"
    results: str = "results"
    explanations: str = "explanations"
    backtest: str = "backtest"
    backtest_metrics: str = "backtest_metrics"
    rejected_archives: str = "rejected_archives"
    rejected_backtest: str = "rejected_backtest"
    rejected_edges: str = "rejected_edges"
    rejected_examples: str = "rejected_examples"
    rejected_nodes: str = "rejected_nodes"
    rejected_updates: str = "rejected_updates"


@dataclass(frozen=True)
class Settings:
    """Top-level job configuration.

    ``root`` is a shared directory for the tables and for outputs with no explicit path.
    Iterative graph operators checkpoint their state every ``checkpoint_interval`` iterations.
    """

    root: str
    database: str = "kinwatch"
    model_dir: str = ""
    metrics_file: str = ""
    report_dir: str = ""
    checkpoint_interval: int = CHECKPOINT_INTERVAL
    tables: TableNames = field(default_factory=TableNames)
    sampling: SamplingSettings = field(default_factory=SamplingSettings)
    model: ModelSettings = field(default_factory=ModelSettings)
    report: ReportSettings = field(default_factory=ReportSettings)

    @property
    def model_path(self) -> str:
        return self.model_dir or f"{self.root}/model"

    @property
    def metrics_path(self) -> str:
        return self.metrics_file or f"{self.root}/metrics.txt"

    @property
    def report_path(self) -> str:
        return self.report_dir or f"{self.root}/report"

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load a TOML file with one section per settings group. Unknown keys raise an error."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        section_classes = {
            "tables": TableNames,
            "sampling": SamplingSettings,
            "model": ModelSettings,
            "report": ReportSettings,
        }
        sections = {
            name: section_cls(**config.pop(name, {}))
            for name, section_cls in section_classes.items()
        }
        return cls(**config, **sections)
