"""Names and declared schemas of the ocean tables.

Column names are in Spanish to match the source feeds: fecha is the date, anio the year, mes the
month, semana_anio the ISO week, zona_pesca the fishing zone and densidad the fish density.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CELL = "cell_id"
DATE = "fecha"
KEY = [CELL, DATE]
YEAR = "anio"
MONTH = "mes"
WEEK = "semana_anio"
ZONE = "zona_pesca"
SST = "sst_c"
CHLOROPHYLL = "clorofila_mg_m3"
OXYGEN = "oxigeno_ml_l"
ENSO = "enso_index"
DENSITY = "densidad_ton_km2"
LABEL = "log_densidad"
PREDICTION = "predicted_log_densidad"
INGESTED_AT = "_ingested_at"
INFERENCE_TIME = "inference_time"
TO_SCORE = "to_score"
DELIVERY = "delivery"
N_READINGS = "n_readings"

MODEL_NAME = "densidad_model"

# Columns not listed here default to double.
_COLUMN_TYPES = {
    CELL: StringType(),
    DATE: DateType(),
    YEAR: LongType(),
    MONTH: LongType(),
    WEEK: LongType(),
    ZONE: LongType(),
    INGESTED_AT: TimestampType(),
    INFERENCE_TIME: TimestampType(),
    TO_SCORE: BooleanType(),
    DELIVERY: StringType(),
    N_READINGS: LongType(),
    "n_celdas": LongType(),
    "trial_id": LongType(),
    "run_id": LongType(),
    "family": StringType(),
    "trial": LongType(),
    "params_json": StringType(),
    "loss_curve": ArrayType(DoubleType()),
    "version_id": LongType(),
    "name": StringType(),
    "create_time": TimestampType(),
    "uri": StringType(),
    "metadata_json": StringType(),
    "feature": StringType(),
}


def column_type(name: str) -> DataType:
    """Return a column's data type after parsing."""
    return _COLUMN_TYPES.get(name, DoubleType())


def typed_schema(columns: Iterable[str]) -> StructType:
    """Build a schema for the given columns using their parsed data types."""
    return StructType([StructField(name, column_type(name)) for name in columns])


@dataclass(frozen=True)
class Feed:
    """Definition of a raw feed, whose dates and measurements arrive as strings.

    A per-cell feed also has a cell ID and an ingestion timestamp on each row, because providers
    send corrections as additional rows for the same cell and date.
    """

    name: str
    raw_table: str
    silver_table: str
    measurements: tuple[str, ...]
    per_cell: bool = True

    @property
    def columns(self) -> list[str]:
        """The columns of the cleaned table."""
        return [*(KEY if self.per_cell else [DATE]), *self.measurements]

    @property
    def raw_schema(self) -> StructType:
        schema = StructType([StructField(name, StringType()) for name in self.columns])
        return schema.add(INGESTED_AT, TimestampType()) if self.per_cell else schema


LOCATION = Feed(
    "location",
    "raw_ubicacion",
    "s_ubicacion",
    ("latitud", "longitud", ZONE, "dist_costa_deg", "profundidad_m"),
)
OCEAN = Feed(
    "ocean",
    "raw_oceanograficas",
    "s_oceanografia",
    (SST, CHLOROPHYLL, "salinidad_psu", OXYGEN),
)
CURRENTS = Feed(
    "currents",
    "raw_corrientes",
    "s_corrientes",
    ("corriente_vel_ms", "corriente_u_ms", "corriente_v_ms"),
)
CLIMATE = Feed("climate", "raw_enso", "s_enso", (ENSO,), per_cell=False)
BIOMASS = Feed("biomass", "raw_biomasa", "s_biomasa", (LABEL, DENSITY))

FEEDS = [LOCATION, OCEAN, CURRENTS, CLIMATE, BIOMASS]
CELL_FEEDS = [feed for feed in FEEDS if feed.per_cell]

# These feeds are deduplicated on the raw date string, before parsing.
DATE_TEXT_KEYED_FEEDS = [LOCATION, CURRENTS, BIOMASS]

READINGS = [*OCEAN.measurements, *CURRENTS.measurements, ENSO]
PANEL_COLUMNS = [
    *KEY,
    YEAR,
    MONTH,
    WEEK,
    *(name for feed in FEEDS for name in feed.measurements),
]
GOLD_FEATURES = ["sst_roll4", "chl_lag1"]
GOLD_COLUMNS = [*PANEL_COLUMNS, *GOLD_FEATURES]
BATCH_COLUMNS = [name for name in GOLD_COLUMNS if name not in (YEAR, LABEL, DENSITY)]
PREDICTION_COLUMNS = [*KEY, PREDICTION, INFERENCE_TIME]

# The monthly summary's grouping key, and its mean columns mapped to their source panel columns.
SUMMARY_KEY = [YEAR, MONTH, ZONE]
SUMMARY_MEANS = {"sst_prom": SST, "chl_prom": CHLOROPHYLL, "densidad_prom": DENSITY}

# Model inputs, in feature vector order.
FEATURES = [
    "latitud",
    "longitud",
    "zona_pesca",
    "dist_costa_deg",
    "sst_c",
    "clorofila_mg_m3",
    "profundidad_m",
    "salinidad_psu",
    "oxigeno_ml_l",
    "enso_index",
    "corriente_vel_ms",
    "corriente_u_ms",
    "corriente_v_ms",
    "semana_anio",
    "mes_sin",
    "mes_cos",
    "sst_roll4",
    "chl_lag1",
    "sst_anom",
    "chl_roll4",
    "ox_lag1",
]

# Per-feature quantiles stored with a model, keyed by column name.
STORED_QUANTILES = {
    "median": 0.5,
    "q01": 0.01,
    "q05": 0.05,
    "q25": 0.25,
    "q75": 0.75,
    "q95": 0.95,
    "q99": 0.99,
}
STORED_STATISTICS = ["mean", "std", "min", "max", *STORED_QUANTILES, "missing_rate"]

# Job output tables.
PANEL_TABLE = "silver_panel"
FEATURES_TABLE = "gold_features"
SUMMARY_TABLE = "gold_agg_zona_mes"
BATCH_TABLE = "scoring_batch"
TO_SCORE_TABLE = "gold_features_infer"
SCORED_FEATURES_TABLE = "scored_features"
PREDICTIONS_TABLE = "predictions"
DRIFT_TABLE = "drift_metrics"
VERSIONS_TABLE = "model_versions"

# Historical tables from earlier years and runs, used by the reports.
ARCHIVE_TABLE = "panel_archive"
HISTORY_TABLE = "prediction_history"
TRIALS_TABLE = "tuning_trials"
SCORES_TABLE = "holdout_scores"
VERSION_STATS_TABLE = "model_feature_stats"

TABLE_SCHEMAS = {
    **{feed.raw_table: feed.raw_schema for feed in FEEDS},
    **{feed.silver_table: typed_schema(feed.columns) for feed in FEEDS},
    PANEL_TABLE: typed_schema(PANEL_COLUMNS),
    FEATURES_TABLE: typed_schema(GOLD_COLUMNS),
    SUMMARY_TABLE: typed_schema([*SUMMARY_KEY, *SUMMARY_MEANS, "n_celdas"]),
    BATCH_TABLE: typed_schema(BATCH_COLUMNS),
    TO_SCORE_TABLE: typed_schema([*BATCH_COLUMNS, TO_SCORE]),
    VERSIONS_TABLE: typed_schema(
        ["version_id", "name", "create_time", "uri", "metadata_json"]
    ),
    ARCHIVE_TABLE: typed_schema(PANEL_COLUMNS),
    HISTORY_TABLE: typed_schema(PREDICTION_COLUMNS),
    TRIALS_TABLE: typed_schema(
        ["trial_id", "run_id", "family", "trial", "params_json", "loss_curve"]
    ),
    SCORES_TABLE: typed_schema(["run_id", "family", *KEY, LABEL, PREDICTION]),
    VERSION_STATS_TABLE: typed_schema(["version_id", "feature", *STORED_STATISTICS]),
}
