"""Check versioned feature tables against a pandas reference implementation."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tamiz.plans.versions import FEATURES, FeatureVersion, versioned_features_job
from tamiz.settings import DEFAULTS
from tamiz.sources.workspace import Workspace
from tests.support import assert_close, to_indexed_pandas, load


def test_versions_are_diffed_against_previous_and_immutable(spark, data_dir, tmp_path):
    cutoffs = (date(2000, 1, 1), date(2025, 1, 1))
    actual = to_indexed_pandas(
        versioned_features_job(
            spark, data_dir, tmp_path, replace(DEFAULTS, version_cutoffs=cutoffs)
        )
    )
    assert actual.loc[1].dropna().tolist() == [0, 0, 0, 0] and np.isnan(
        actual.previous_model_error[2]
    )

    rows = load(data_dir, "cardio_raw").sort_values(
        ["received_at", *FEATURES], na_position="first"
    )
    snapshots = (
        rows[rows.received_at < pd.Timestamp(cutoffs[1], tz=rows.received_at.dt.tz)],
        rows,
    )
    old, new = (
        snapshot.groupby(level=0).tail(1)[list(FEATURES)].dropna()
        for snapshot in snapshots
    )
    common_ids = old.index.intersection(new.index)
    eigenvectors = np.linalg.eigh(old.cov())[1]
    counts = [
        len(new),
        len(new) - len(common_ids),
        len(old) - len(common_ids),
        (old.loc[common_ids] != new.loc[common_ids]).any(axis=1).sum(),
    ]
    variances = np.linalg.eigvalsh(new.cov())
    reconstruction_error = (
        (((new - old.mean()) @ eigenvectors[:, :3]) ** 2).sum(axis=1).mean()
    )
    assert actual.loc[3].tolist() == approx(
        [*counts, variances[3:].sum() / variances.sum(), reconstruction_error]
    )

    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*") if path.is_file()
    }
    rerun = to_indexed_pandas(
        versioned_features_job(
            spark, data_dir, tmp_path, replace(DEFAULTS, version_cutoffs=())
        )
    )
    assert rerun.loc[4].tolist()[:4] == [len(new), 0, 0, 0]
    assert mtimes == {path: path.stat().st_mtime_ns for path in mtimes}

    workspace = Workspace(spark, tmp_path)
    assert_close(to_indexed_pandas(FeatureVersion.load(workspace, 2).features), old)
    latest = FeatureVersion.load(workspace)
    assert to_indexed_pandas(latest.model.project(latest.features)).pc1.var() == approx(
        variances[-1]
    )
    assert latest.metrics.keys() == {
        "inertia",
        "silhouette",
        "davies_bouldin",
        "calinski_harabasz",
    }
    assert all(value > 0 for value in latest.metrics.values())
    with pytest.raises(FileNotFoundError, match="no version 9"):
        FeatureVersion.load(workspace, 9)
