"""Hyperparameter search spaces and tree parameters for the three boosted tree families."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

type Settings = Mapping[str, float]


@dataclass(frozen=True)
class ParamRange:
    """A hyperparameter range, mapped onto the unit interval for searching.

    Integer bounds define an integer hyperparameter.
    """

    low: float
    high: float
    log: bool = False

    @property
    def is_whole(self) -> bool:
        return isinstance(self.low, int)

    def at(self, position: float) -> float:
        """Map a position in [0, 1] to a hyperparameter value."""
        start, end = self._span()
        point = start + position * (end - start)
        value = math.exp(point) if self.log else point
        return min(max(round(value) if self.is_whole else value, self.low), self.high)

    def position_of(self, value: float) -> float:
        start, end = self._span()
        return ((math.log(value) if self.log else value) - start) / (end - start)

    def _span(self) -> tuple[float, float]:
        margin = 0.5 if self.is_whole else 0.0
        start, end = self.low - margin, self.high + margin
        return (math.log(start), math.log(end)) if self.log else (start, end)


@dataclass(frozen=True)
class ModelFamily:
    """A search space, its default hyperparameters and their mapping to `TreeParams`.

    `untuned` holds hyperparameters that can be overridden but keep their defaults during a search.
    """

    name: str
    space: Mapping[str, ParamRange]
    defaults: Settings
    tree_parameters: Callable[[Settings], dict]
    untuned: Mapping[str, ParamRange] = field(default_factory=dict)

    def settings(self, **overrides: float) -> Settings:
        """Validate the overrides against their ranges and merge them into the defaults.

        The result holds the effective depth, which a leaf limit may reduce below the requested one.
        """
        ranges = {**self.space, **self.untuned}
        for name, value in overrides.items():
            if name not in ranges:
                raise ValueError(f"family {self.name} has no setting {name}")
            bounds = ranges[name]
            if not bounds.low <= value <= bounds.high:
                raise ValueError(
                    f"{name} must lie in {bounds.low}..{bounds.high}, got {value}"
                )
        settings = {**self.defaults, **overrides}
        if "num_leaves" in settings:
            settings["max_depth"] = _depth_within_leaf_limit(settings)
        return settings


def _depth_within_leaf_limit(settings: Settings) -> int:
    """Cap the depth at the last full level within `num_leaves`, since trees grow level-wise."""
    return min(settings["max_depth"], int(math.log2(settings["num_leaves"])))


def _sampled_tree_params(
    settings: Settings, depth: int, min_leaf_rows: int, min_gain: float
) -> dict:
    return {
        "depth": depth,
        "bins": settings["max_bins"],
        "leaf_rows": min_leaf_rows,
        "min_gain": min_gain,
        "row_share": settings["subsample"],
        "feature_share": settings["colsample_bytree"],
    }


def _binned_params(settings: Settings) -> dict:
    return {"depth": settings["depth"], "bins": settings["border_count"] + 1}


def _leaf_limited_params(settings: Settings) -> dict:
    depth = _depth_within_leaf_limit(settings)
    min_leaf_rows = settings["min_child_samples"]
    return _sampled_tree_params(
        settings, depth, min_leaf_rows, settings["min_split_gain"]
    )


def _gain_pruned_params(settings: Settings) -> dict:
    # Under squared loss every row has weight 1, so a child's weight equals its row count.
    min_leaf_rows = math.ceil(settings["min_child_weight"])
    return _sampled_tree_params(
        settings, settings["max_depth"], min_leaf_rows, settings["gamma"]
    )


# Number of bins per feature. Each level of each tree aggregates a histogram over these bins.
MAX_BINS_SPACE = {"max_bins": ParamRange(2, 1024)}

# Search spaces for the three families, listed in tie-breaking order.
LEARNING_RATE_RANGE = ParamRange(0.01, 0.2, log=True)
SAMPLE_FRACTION_RANGE = ParamRange(0.6, 1.0)
BINNED = ModelFamily(
    "binned",
    {
        "depth": ParamRange(4, 10),
        "learning_rate": LEARNING_RATE_RANGE,
        "border_count": ParamRange(32, 255),
    },
    {"depth": 5, "learning_rate": 0.2, "border_count": 63},
    _binned_params,
)
LEAF_LIMITED = ModelFamily(
    "leaf_limited",
    {
        "max_depth": ParamRange(4, 12),
        "learning_rate": LEARNING_RATE_RANGE,
        "num_leaves": ParamRange(16, 256),
        "min_child_samples": ParamRange(5, 100),
        "subsample": SAMPLE_FRACTION_RANGE,
        "colsample_bytree": SAMPLE_FRACTION_RANGE,
        "min_split_gain": ParamRange(0.0, 1.0),
    },
    {
        "max_depth": 6,
        "learning_rate": 0.2,
        "num_leaves": 32,
        "min_child_samples": 20,
        "subsample": 0.9,
        "colsample_bytree": 0.8,
        "min_split_gain": 0.0,
        "max_bins": 64,
    },
    _leaf_limited_params,
    MAX_BINS_SPACE,
)
GAIN_PRUNED = ModelFamily(
    "gain_pruned",
    {
        "max_depth": ParamRange(3, 10),
        "learning_rate": LEARNING_RATE_RANGE,
        "min_child_weight": ParamRange(0.01, 30.0, log=True),
        "subsample": SAMPLE_FRACTION_RANGE,
        "colsample_bytree": SAMPLE_FRACTION_RANGE,
        "gamma": ParamRange(1e-8, 5.0, log=True),
    },
    {
        "max_depth": 5,
        "learning_rate": 0.2,
        "min_child_weight": 5.0,
        "subsample": 0.9,
        "colsample_bytree": 0.8,
        "gamma": 0.1,
        "max_bins": 64,
    },
    _gain_pruned_params,
    MAX_BINS_SPACE,
)
FAMILIES = {family.name: family for family in (BINNED, LEAF_LIMITED, GAIN_PRUNED)}
