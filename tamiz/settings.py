"""Job configuration, with defaults that a TOML file can override."""

import tomllib
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from pathlib import Path

DATASETS = ("diabetes", "cardio", "cardiabetes")

# Hyperparameter grids by model family, in tie-breaking order. A depth of None is unlimited.
CLASSIFIER_GRIDS = {
    "logreg": {"C": [0.1, 1.0, 10.0]},
    "rf": {"depth": [None, 8, 16], "trees": [200, 400]},
    "gb": {"depth": [2, 3], "rate": [0.05, 0.1], "trees": [200, 400]},
    "svc": {"C": [0.5, 1.0, 5.0], "kernel": ["rbf", "linear"]},
    "knn": {"k": [3, 5, 11]},
}
REGRESSOR_GRIDS = {
    "linreg": {},
    "rf": {"depth": [None, 8, 16], "trees": [200, 400]},
    "gb": {"depth": [2, 3], "rate": [0.05, 0.1], "trees": [200, 400]},
    "knn": {"k": [3, 5, 11], "weights": ["uniform", "distance"]},
    "svr": {"C": [0.5, 1.0, 5.0], "epsilon": [0.1, 0.2], "kernel": ["rbf", "linear"]},
}
TUNING_GRIDS = {
    "linreg": {},
    "ridge": {"alpha": [0.1, 1.0, 10.0]},
    "lasso": {"alpha": [0.001, 0.01, 0.1, 1.0]},
    "rf": {"trees": [200, 400], "depth": [None, 5, 10], "min_rows": [2, 5]},
    "gbr": {"trees": [200, 400], "rate": [0.05, 0.1], "depth": [2, 3, 4]},
    "svr": {"kernel": ["rbf"], "C": [0.1, 1.0, 10.0], "epsilon": [0.01, 0.1]},
    "knn": {"k": [3, 5, 7], "weights": ["uniform", "distance"]},
}


@dataclass(frozen=True)
class ScreeningSettings:
    """Misclassification costs and performance goals for risk models."""

    missed_case_cost: int = 10
    needless_referral_cost: int = 2
    required_recall: float = 0.85
    required_precision: float = 0.5
    desired_auc: float = 0.8
    desired_f1: float = 0.6
    required_datasets: int = 2


@dataclass(frozen=True)
class SearchSettings:
    """Settings for a cross-validated grid search. Candidates are numbered in alphabetical or listed parameter order."""

    target: str
    grids: dict[str, dict[str, list]]
    folds: int = 5
    ignored_columns: tuple[str, ...] = ("record_id", "clinic_id", "visit_date", "notas")
    as_listed: bool = False


@dataclass(frozen=True)
class TuningSettings(SearchSettings):
    """Settings for tuning regressors on any table. A row's fold is its integer `key` column modulo `folds`."""

    table: str = "cardiabetes_raw"
    key: str = "record_id"


@dataclass(frozen=True)
class ClusteringSettings:
    """Settings for the four clustering algorithms, cluster count selection and embeddings."""

    kmeans_clusters: int = 2
    mixture_components: int = 2
    hierarchical_clusters: int = 2
    linkage: str = "ward"
    dbscan_radius: float = 0.8
    dbscan_min_points: int = 10
    elbow_counts: tuple[int, ...] = tuple(range(2, 11))
    candidate_counts: tuple[int, ...] = (3, 4, 5)
    components: int = 2
    dendrogram_sample: int = 500
    layout_sample: int = 2000
    perplexity: float = 30.0


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for nearest-neighbour search and anomaly detection."""

    similar_patients: int = 11
    density_neighbours: int = 20
    outside_share: float = 0.05


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a run.

    Encodings, bounds and models applied to incoming records are fitted on records before `history_end`.
    Dates are in UTC. With `clip_integers`, integer measurements are cast to double and clipped too.
    """

    data_dir: str | None = None
    out_dir: str | None = None
    seed: int = 42
    test_share: float = 0.2
    iqr_factor: float = 3.0
    clip_integers: bool = False
    files_per_batch: int = 1000
    history_end: date = date(2025, 1, 1)
    second_load_from: date = date(2025, 7, 1)
    version_cutoffs: tuple[date, ...] = (
        date(2024, 7, 1),
        date(2025, 1, 1),
        date(2025, 7, 1),
    )
    report_targets: dict[str, str] = field(
        default_factory=lambda: {name: name for name in DATASETS}
    )
    split_targets: dict[str, str] = field(
        default_factory=lambda: {
            "diabetes": "tipo_diabetes",
            "cardio": "cardio",
            "cardiabetes": "diabetes",
        }
    )
    screening: ScreeningSettings = ScreeningSettings()
    classification: SearchSettings = SearchSettings("tipo_diabetes", CLASSIFIER_GRIDS)
    regression: SearchSettings = SearchSettings("imc", REGRESSOR_GRIDS)
    tuning: TuningSettings = TuningSettings("imc", TUNING_GRIDS, as_listed=True)
    clustering: ClusteringSettings = ClusteringSettings()
    similarity: SimilaritySettings = SimilaritySettings()


DEFAULTS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Override the defaults from a TOML file whose keys mirror `Settings`. Unknown keys raise `ValueError`."""
    return _apply_overrides(
        DEFAULTS, tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def _apply_overrides(section, overrides: dict):
    unknown_keys = sorted(
        overrides.keys() - {section_field.name for section_field in fields(section)}
    )
    if unknown_keys:
        raise ValueError(
            f"Unknown settings in {type(section).__name__}: {', '.join(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        changes[name] = (
            _apply_overrides(current, value) if is_dataclass(current) else value
        )
    return replace(section, **changes)
