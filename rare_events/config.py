"""Run parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class RunConfig:
    """Parameters of a training run.

    ``drop_columns`` are removed from the features (unknown names are ignored);
    the target always is.  ``contamination`` is ``"auto"`` (flag scores above
    0.5) or a share in (0, 0.5] (flag scores above the train ``1 - q`` quantile).
    """

    target: str = "Class"
    id_column: str = "txn_id"
    drop_columns: tuple[str, ...] = ("card_id", "merchant_id", "descriptor")
    test_size: float = 0.2
    seed: int = 42
    contamination: float | str = "auto"
    forest_trees: int = 300
    forest_max_samples: int = 256
    pca_sample_size: int | None = None
    shap_sample_size: int | None = None
    amount_column: str = "Amount"
    time_column: str = "Time"
    extra: dict = field(default_factory=dict)

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    @property
    def feature_drop(self) -> tuple[str, ...]:
        """Columns never used as features: the target, the row id and the drop list."""
        out = [self.target, self.id_column, *self.drop_columns]
        return tuple(dict.fromkeys(out))
