"""Rules that can be configured without code changes. The TOML files in this package are the defaults."""

from __future__ import annotations

import tomllib
from importlib.resources import files
from typing import Any

from pyspark.sql import SparkSession

from riskweave.sources.storage import read_text


def load_config(
    spark: SparkSession, name: str, path: str | None = None
) -> dict[str, Any]:
    """Load the TOML config at ``path``, or the packaged default for ``name`` if no path is given."""
    return tomllib.loads(
        read_text(spark, path)
        if path
        else (files(__name__) / f"{name}.toml").read_text("utf-8")
    )
