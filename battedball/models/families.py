"""Default hyperparameters and search spaces for the four model families."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from battedball.models.search import Choice, SearchSpace, FloatRange, IntRange

MAX_TREE_DEPTH = 30
# Aliases that stored settings may use for the tree count and depth.
_PARAM_ALIASES = {"iterations": "n_estimators", "depth": "max_depth"}


def _is_positive_int(value: object) -> bool:
    return type(value) is int and 1 <= value < 2**31


def _is_non_negative_number(value: object) -> bool:
    return type(value) in (int, float) and 0 <= value < 2**20


def _is_fraction(value: object) -> bool:
    return _is_non_negative_number(value) and 0 < value <= 1


_PARAM_VALIDATORS = {
    "n_estimators": _is_positive_int,
    "max_depth": lambda value: _is_positive_int(value) and value <= MAX_TREE_DEPTH,
    "learning_rate": _is_fraction,
    "min_samples_split": _is_positive_int,
    "min_samples_leaf": _is_positive_int,
    "min_child_weight": _is_non_negative_number,
    "num_leaves": lambda value: _is_positive_int(value) and value > 1,
    "max_features": lambda value: value in ("sqrt", "log2", None),
    "class_weight": lambda value: value in ("balanced", None),
    "subsample": _is_fraction,
    "colsample_bytree": _is_fraction,
    "validation_fraction": lambda value: _is_fraction(value) and value <= 0.5,
}


@dataclass(frozen=True)
class Settings:
    """A family's resolved ``params``, with ``notes`` on values that were rejected or capped."""

    model_name: str
    params: Mapping[str, object]
    notes: Mapping[str, str] = field(default_factory=dict)

    @property
    def trees(self) -> int:
        return self.params["n_estimators"]

    @property
    def max_depth(self) -> int:
        return self.params["max_depth"]

    @property
    def learning_rate(self) -> float | None:
        return self.params["learning_rate"] if self.is_boosted else None

    @property
    def is_boosted(self) -> bool:
        return self.model_name != RANDOM_FOREST.name

    def at_most(self, name: str, limit: int, reason: str) -> "Settings":
        """Return settings with ``name`` capped at ``limit``, recording any change in ``notes``."""
        if self.params[name] <= limit:
            return self
        note = f"lowered from {self.params[name]} to {limit} {reason}"
        notes = {
            **self.notes,
            name: "; ".join(filter(None, [self.notes.get(name), note])),
        }
        return replace(self, params={**self.params, name: limit}, notes=notes)


@dataclass(frozen=True)
class ModelFamily:
    """A model type with its default hyperparameters and search ``space``."""

    name: str
    defaults: Mapping[str, object]
    space: SearchSpace

    def settings(self, params: Mapping[str, object] | None = None) -> Settings:
        """Merge ``params`` over the defaults, skipping invalid values and noting them."""
        resolved, notes = dict(self.defaults), {}
        aliases_first = sorted(
            (params or {}).items(), key=lambda item: item[0] not in _PARAM_ALIASES
        )
        for raw_name, value in aliases_first:
            name = _PARAM_ALIASES.get(raw_name, raw_name)
            if name in _PARAM_VALIDATORS and not _PARAM_VALIDATORS[name](value):
                notes[raw_name] = f"{value!r} is not a usable value"
            else:
                resolved[name] = value
        settings = Settings(self.name, resolved, notes)
        if "num_leaves" in resolved:
            depth_limit = int(math.log2(resolved["num_leaves"]))
            return settings.at_most(
                "max_depth", depth_limit, "to stay within num_leaves"
            )
        return settings


# Defaults for each family. Search spaces cover only hyperparameters that affect the MLlib fit.
_N_ESTIMATORS_RANGE = IntRange(50, 500)
_LEARNING_RATE_RANGE = FloatRange(0.01, 0.3, log=True)
_FRACTION_RANGE = FloatRange(0.5, 1.0)

RANDOM_FOREST = ModelFamily(
    "random_forest",
    defaults={
        "n_estimators": 200,
        "max_depth": 30,
        "min_samples_split": 5,
        "min_samples_leaf": 2,
        "max_features": "sqrt",
        "class_weight": "balanced",
    },
    space={
        "n_estimators": _N_ESTIMATORS_RANGE,
        "max_depth": IntRange(5, 30),
        "min_samples_leaf": IntRange(1, 10),
        "max_features": Choice(("sqrt", "log2", None)),
        "class_weight": Choice((None,)),
    },
)
BOOSTED_DEPTHWISE = ModelFamily(
    "boosted_depthwise",
    defaults={
        "n_estimators": 200,
        "learning_rate": 0.1,
        "max_depth": 10,
        "min_child_weight": 3,
        "gamma": 0.2,
        "subsample": 0.8,
        "colsample_bytree": 0.8,
        "reg_alpha": 0.1,
        "reg_lambda": 1.0,
    },
    space={
        "n_estimators": _N_ESTIMATORS_RANGE,
        "learning_rate": _LEARNING_RATE_RANGE,
        "max_depth": IntRange(3, 15),
        "min_child_weight": IntRange(1, 10),
        "subsample": _FRACTION_RANGE,
        "colsample_bytree": _FRACTION_RANGE,
    },
)
BOOSTED_LEAF_LIMITED = ModelFamily(
    "boosted_leaf_limited",
    defaults={
        "n_estimators": 200,
        "learning_rate": 0.1,
        "max_depth": 10,
        "num_leaves": 50,
        "subsample": 0.8,
        "colsample_bytree": 0.8,
        "reg_alpha": 0.1,
        "reg_lambda": 1.0,
    },
    space={
        "n_estimators": _N_ESTIMATORS_RANGE,
        "learning_rate": _LEARNING_RATE_RANGE,
        "max_depth": IntRange(3, 15),
        "num_leaves": IntRange(20, 150),
        "subsample": _FRACTION_RANGE,
        "colsample_bytree": _FRACTION_RANGE,
    },
)
BOOSTED_BOOTSTRAP = ModelFamily(
    "boosted_bootstrap",
    defaults={
        "n_estimators": 200,
        "learning_rate": 0.1,
        "max_depth": 8,
        "l2_leaf_reg": 3,
        "bootstrap_type": "Bayesian",
        "grow_policy": "SymmetricTree",
    },
    space={
        "n_estimators": _N_ESTIMATORS_RANGE,
        "learning_rate": _LEARNING_RATE_RANGE,
        "max_depth": IntRange(3, 10),
        "bootstrap_type": Choice(("Bayesian", "Bernoulli")),
    },
)

FAMILIES = {
    family.name: family
    for family in (
        RANDOM_FOREST,
        BOOSTED_DEPTHWISE,
        BOOSTED_LEAF_LIMITED,
        BOOSTED_BOOTSTRAP,
    )
}
DEFAULT_FAMILY = BOOSTED_DEPTHWISE


@dataclass(frozen=True)
class Budget:
    """Upper limits on model size. Each level of each boosted tree costs a pass over the data."""

    forest_trees: int
    forest_depth: int
    boosted_trees: int
    boosted_depth: int

    def limit(self, settings: Settings) -> Settings:
        """Return the settings with tree count and depth capped at this budget."""
        for name, max_value in self._limits(settings.is_boosted).items():
            settings = settings.at_most(name, max_value, "by the size budget")
        return settings

    def spaces(self) -> dict[str, SearchSpace]:
        """Return each family's search space, narrowed so sizes still vary within the budget."""
        return {name: self._narrowed(family) for name, family in FAMILIES.items()}

    def _narrowed(self, family: ModelFamily) -> SearchSpace:
        space = dict(family.space)
        for name, max_value in self._limits(family.settings().is_boosted).items():
            low, high = space[name].low, space[name].high
            space[name] = IntRange(
                low if low < max_value else math.ceil(max_value / 2),
                min(high, max_value),
            )
        return space

    def _limits(self, is_boosted: bool) -> dict[str, int]:
        if is_boosted:
            return {"n_estimators": self.boosted_trees, "max_depth": self.boosted_depth}
        return {"n_estimators": self.forest_trees, "max_depth": self.forest_depth}


UNLIMITED = Budget(2**31, MAX_TREE_DEPTH, 2**31, MAX_TREE_DEPTH)
