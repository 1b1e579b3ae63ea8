"""Requests of several months know only what sold before their month."""

import os
from shelfcast.config import DEFAULT
from shelfcast.plans import panel


def rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_limits_move_with_the_month():
    moved = DEFAULT.before(10)
    assert (moved.n_blocks, moved.train_blocks, moved.validation_blocks) == (10, (3, 3), (4, 8))
    assert (moved.forecast_year, moved.forecast_month, moved.holdout_block) == (2013, 9, 9)
    assert DEFAULT.before(34) == DEFAULT and DEFAULT.first_forecast_block == 10
