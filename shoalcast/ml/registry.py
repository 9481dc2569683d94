"""Registry of published models and their training runs."""

from __future__ import annotations

import json
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from shoalcast.ml.boosting import Model
from shoalcast.operators.dedup import keep_first
from shoalcast.operators.filling import Scope
from shoalcast.schemas import (
    SCORES_TABLE,
    STORED_STATISTICS,
    TABLE_SCHEMAS,
    TRIALS_TABLE,
    VERSION_STATS_TABLE,
    VERSIONS_TABLE,
    typed_schema,
)
from shoalcast.session import run_concurrently, step
from shoalcast.sources.tables import (
    Tables,
    append_table,
    read_table,
    create_small_dataframe,
    table_exists,
)

STATS_TABLE = "feature_stats"
STATS_SCHEMA = typed_schema(["feature", *STORED_STATISTICS])


class UnknownModelError(LookupError):
    """Raised when a model name has no published version."""


def generate_id() -> int:
    """Generate a random ID without coordination, using 53 bits so JSON parsers keep it exact."""
    return secrets.randbits(53)


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each model, breaking ties by highest version ID."""
    return keep_first(versions_df, ["name"], [desc("create_time"), desc("version_id")])


def get_latest_version(versions_df: DataFrame, model_name: str) -> Row:
    """Return the registry row of the latest version whose name matches `model_name` exactly."""
    matching_df = versions_df.filter(col("name") == model_name)
    latest = matching_df.orderBy(desc("create_time"), desc("version_id")).first()
    if latest is None:
        raise UnknownModelError(f"no version of model {model_name!r} is published")
    return latest


def get_latest_statistics(tables: Tables, model_name: str) -> tuple[int, DataFrame]:
    """Return the latest version's ID and feature statistics without loading its model bundle."""
    version_id = get_latest_version(tables.read(VERSIONS_TABLE), model_name).version_id
    return version_id, tables.read(VERSION_STATS_TABLE).filter(
        col("version_id") == version_id
    )


@dataclass(frozen=True)
class ModelBundle:
    """A published version, as it is read back."""

    version_id: int
    model: Model
    stats: DataFrame
    metadata: Mapping[str, Any]

    @property
    def fill_scope(self) -> Scope:
        """The scope used to impute missing values in the training data."""
        return self.metadata.get("fill_scope", "global")
