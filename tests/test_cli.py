"""Tests for the CLI and its configuration."""

import json

import pandas as pd
import pytest
from tamiz.settings import load_settings


def test_rejects_unknown_settings(tmp_path):
    (tmp_path / "run.toml").write_text("[clustering]\nradius = 1")
    with pytest.raises(ValueError, match="radius"):
        load_settings(tmp_path / "run.toml")
