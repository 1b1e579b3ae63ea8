"""Parameters of the preparation pipeline, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ForecastConfig:
    """Everything the pipeline would otherwise hard-code.

    The defaults describe the monthly sales history this library was built for:
    34 months starting January 2013, units kept in [0, 20], summed monthly price
    kept below 40,000, three-row rolling frames, lags of one to three rows,
    training months 3-27, validation months 28-32 and the holdout month 33.
    """

    n_blocks: int = 34
    base_year: int = 2013
    min_units: int = 0
    max_units: int = 20
    price_below: float = 40000.0
    window_rows: int = 3
    lags: tuple[int, ...] = (1, 2, 3)
    train_blocks: tuple[int, int] = (3, 27)
    validation_blocks: tuple[int, int] = (28, 32)
    holdout_block: int = 33
    # Shuffle partitions of the item-keyed panel; None uses the session's
    # spark.sql.shuffle.partitions, or more for a large panel.  Size it so one partition of the dense
    # panel (34 x shops rows per item) fits an executor task comfortably.
    panel_partitions: int | None = None

    @property
    def last_block(self) -> int:
        return self.n_blocks - 1

    @property
    def forecast_year(self) -> int:
        """Calendar year stamped on scoring rows (that of the last history month)."""
        return self.base_year + self.last_block // 12

    @property
    def forecast_month(self) -> int:
        """Zero-based month stamped on scoring rows (that of the last history month)."""
        return self.last_block % 12

    @property
    def first_forecast_block(self) -> int:
        """The earliest month to forecast that leaves a month to train on."""
        return self.train_blocks[0] + self.n_blocks - self.train_blocks[1]

    def before(self, block: int) -> ForecastConfig:
        """These parameters for a history that ends just before ``block``, the month to forecast."""
        moved = block - self.n_blocks
        (t0, t1), (v0, v1) = self.train_blocks, self.validation_blocks
        return replace(self, n_blocks=block, train_blocks=(t0, t1 + moved),
                       validation_blocks=(v0 + moved, v1 + moved), holdout_block=self.holdout_block + moved)


DEFAULT = ForecastConfig()
