"""The whole preparation as stored stages, the matrix files and run monitoring.

Each stage that later stages read more than once is written under the session's
checkpoint folder and read back: the sparse monthly aggregate, the dense panel,
the feature table and the labelled history with encodings.  A retried task
then restarts from the last stored stage rather than from the raw sales.
Stages are stored as tables bucketed by item, so reading one back keeps the
partitioning by item and the next item-keyed stage needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT, ForecastConfig
from shelfcast.plans import features as feat
from shelfcast.plans import matrices as mx
from shelfcast.plans import panel as pn
from shelfcast.session import fresh_path, shuffle_partitions, write_bucketed, write_table
from shelfcast.sources.tables import SalesTables
from shelfcast.sources.text import read_typed_csv, write_csv

MATRIX_TYPES = {c: ("int" if c in ("date_block_num", "year", "month") else
                    "bigint" if c in ("shop_id", "item_id", "item_cnt_month") else "double")
                for c in mx.MATRIX_COLUMNS}
SCORING_TYPES = {"id": "bigint", **{c: MATRIX_TYPES[c] for c in mx.PREDICTORS}}


def store_by_item(df: DataFrame, name: str, config: ForecastConfig) -> DataFrame:
    """Store ``df`` bucketed by item; reads of it keep the partitioning by item."""
    return write_bucketed(df, name, "item_id",
                          shuffle_partitions(df.sparkSession, config.panel_partitions))


@dataclass(frozen=True)
class StoredStages:
    """Stages of one preparation run, each read back from storage."""

    monthly: DataFrame
    panel: DataFrame
    features: DataFrame
    history: DataFrame

    def labelled(self, config: ForecastConfig = DEFAULT) -> DataFrame:
        return feat.label_next_month(feat.filter_outliers(self.panel, config))

    def latest(self) -> DataFrame:
        return mx.latest_history(self.history)


def store_stages(t: SalesTables, config: ForecastConfig = DEFAULT) -> StoredStages:
    """Build and store the monthly aggregate, panel, feature table and labelled history.

    All four are bucketed by item, so each stage reads the previous one without
    a shuffle: the grid, the item price range, every series window and the
    item and pair encodings are partition-local.
    """
    config = pn.sized_for(t.requests, config)
    monthly = store_by_item(pn.monthly_sales(t.sales, t.items, t.requests), "monthly_sales",
                            config)
    panel = store_by_item(pn.build_panel(monthly, config), "monthly_panel", config)
    features = store_by_item(feat.build_features(panel, config), "feature_table", config)
    history = store_by_item(mx.labelled_history(features, config), "labelled_history", config)
    return StoredStages(monthly, panel, features, history)


def with_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select([F.col(c).cast(t).alias(c) for c, t in types.items()])


def store_matrix(df: DataFrame, name: str, types: dict[str, str]) -> DataFrame:
    """Compute a matrix once into a stored table with ``types``."""
    return write_table(with_types(df, types), name)


def write_matrix(df: DataFrame, name: str, types: dict[str, str]) -> DataFrame:
    """Write a matrix as a header-row file; return the matrix with ``types``.

    The text file is written from the stored table, which is returned, so neither the plan nor
    the text is evaluated twice.
    """
    stored = store_matrix(df, name, types)
    write_csv(stored, fresh_path(df.sparkSession, f"{name}_csv"))
    return stored


def read_matrix(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Read a matrix file back with its column types, by the names in its header."""
    return read_typed_csv(spark, path, types)


def _matrices(t: SalesTables, config: ForecastConfig) -> dict[str, DataFrame]:
    """The three matrices, each to be computed from stored stages."""
    stages = store_stages(t, config)
    frame = write_table(mx.scoring_frame(t.requests, stages.latest(), config), "scoring_frame")
    return {
        "train": with_types(mx.training_matrix(stages.history), MATRIX_TYPES),
        "validation": with_types(mx.validation_matrix(stages.history), MATRIX_TYPES),
        "scoring": with_types(mx.scoring_matrix(frame), SCORING_TYPES),
    }


def build_matrices(t: SalesTables, config: ForecastConfig = DEFAULT) -> dict[str, DataFrame]:
    """The ``train``, ``validation`` and ``scoring`` matrices as stored tables."""
    return {name: write_table(matrix, f"{name}_matrix") for name, matrix in _matrices(t, config).items()}


def export_matrices(t: SalesTables, config: ForecastConfig = DEFAULT) -> dict[str, str]:
    """Write the three matrices as header-row files; return the path of each.

    The scoring file holds one row per request id; training and validation
    files keep the month and the label beside the 27 predictors.  The files are
    written straight from the stored stages, without a copy in between.
    """
    paths = {}
    for name, matrix in _matrices(t, config).items():
        paths[name] = fresh_path(matrix.sparkSession, f"{name}_matrix_csv")
        write_csv(matrix, paths[name])
    return paths


def reload_matrices(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All rows of exported matrix files with their declared types; ``matrix`` names the file of each.

    Columns that a matrix doesn't have are null.
    """
    types = {"id": "bigint", **MATRIX_TYPES}
    out = None
    for name, path in paths.items():
        rows = read_matrix(spark, path, SCORING_TYPES if name == "scoring" else MATRIX_TYPES)
        rows = rows.select(F.lit(name).alias("matrix"), *[
            F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c) for c, t in types.items()])
        out = rows if out is None else out.unionByName(rows)
    return out


def stage_counts(t: SalesTables, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Row count of every preparation stage, from requested sales to the cold-start requests."""
    s = store_stages(t, config)
    latest = s.latest()
    scoring = mx.scoring_frame(t.requests, latest, config)
    stages = {
        "requested_sales": pn.requested_sales(t.sales, t.items, t.requests),
        "monthly_sales": s.monthly,
        "monthly_panel": s.panel,
        "outlier_filtered_panel": s.labelled(config),
        "infinite_unit_price_rows": feat.infinite_price_rows(s.labelled(config)),
        "feature_table": s.features,
        "training_matrix": s.history.where(F.col("split") == "train"),
        "validation_matrix": s.history.where(F.col("split") == "validation"),
        "holdout_features": mx.holdout_features(s.features, config),
        "scoring_matrix": scoring,
        "cold_start_requests": mx.cold_start_requests(t.requests, latest, s.panel),
    }
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("stage"), "row_count")
              for name, df in stages.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
