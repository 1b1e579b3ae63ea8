"""Spark-native preparation of retail sales for next-month demand forecasting.

The library turns daily shop/item sales into a gap-free monthly panel, profiles
that panel, derives next-month labels, price features, rolling statistics, lags
and target encodings, and ends in chronologically split, imputed training,
validation and scoring matrices.  Every step is a DataFrame-to-DataFrame
transformation built from native Spark expressions, so Catalyst plans it and
whole-stage code generation runs it.
"""

from shelfcast.config import ForecastConfig

__all__ = ["ForecastConfig"]
