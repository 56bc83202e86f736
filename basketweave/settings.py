"""Recommender configuration and default values."""

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Thresholds:
    """Minimum support and confidence for an association rule. Both thresholds are inclusive.

    `support` is the fraction of all baskets that must contain both items; `confidence` is the
    fraction of baskets with the antecedent that must also contain the consequent.
    """

    support: float = 0.01
    confidence: float = 0.4

    def __post_init__(self) -> None:
        if not (0 < self.support <= 1 and 0 <= self.confidence <= 1):
            raise ValueError(
                f"Support must lie in (0, 1] and confidence in [0, 1]: {self}"
            )


@dataclass(frozen=True)
class AffinityWeights:
    """Affinity weights between a purchased subclass and a product, by link type.

    If several link types apply, the first one listed takes precedence.
    """

    same_subclass: float = 1.0
    same_class: float = 0.5
    subclass_rule: float = 1.0
    class_rule: float = 0.25

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 0:
            raise ValueError(f"Affinity weights cannot be negative: {self}")


AFFINITY_LINK_TYPES = tuple(field.name for field in fields(AffinityWeights))


@dataclass(frozen=True)
class ListLimits:
    """Length and diversity limits for recommendations. Each subclass appears at most once."""

    length: int = 10
    per_class: int = 2

    def __post_init__(self) -> None:
        if min(self.length, self.per_class) < 1:
            raise ValueError(f"List limits must be at least 1: {self}")


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for fitting a model."""

    class_rules: Thresholds = Thresholds()
    subclass_rules: Thresholds = Thresholds()
    weights: AffinityWeights = AffinityWeights()
