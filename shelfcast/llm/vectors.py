"""Vectors as whole numbers, so that distances and sums of many vectors are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1 << 26


def whole_vectors(table: DataFrame, dimensions: int, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """The columns ``keep`` and ``vector array<int>``: each component x as floor(256 * x).

    Rows are left out whose ``embedding`` is null, has another number of components or holds one that
    is null, NaN or infinite.  Components beyond 262,144 either way count as that number.
    """

    def convert(batches):
        for batch in batches:
            lists = batch.column(len(keep))
            right = pc.fill_null(pc.equal(pc.list_value_length(lists), dimensions), False)
            batch = batch.filter(right)
            numbers = batch.column(len(keep)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            finite = np.isfinite(numbers).all(axis=1)
            whole = np.clip(np.floor(numbers[finite] * SCALE), -LARGEST, LARGEST).astype("i4")
            offsets = np.arange(len(whole) + 1, dtype="i4") * dimensions
            kept = [c.filter(pa.array(finite)) for c in batch.columns[:len(keep)]]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.ListArray.from_arrays(pa.array(offsets), pa.array(whole.ravel()))], [*keep, "vector"])

    chosen = table.select(*keep, F.col("embedding").cast("array<double>").alias("embedding"))
    types = {field.name: field.dataType.simpleString() for field in chosen.schema.fields}
    return chosen.mapInArrow(convert, ", ".join(f"`{c}` {types[c]}" for c in keep) + ", vector array<int>")


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """One row of 64-bit integers per vector."""
    return vectors.flatten().to_numpy().astype("i8").reshape(-1, dimensions)


def squared(differences: np.ndarray) -> np.ndarray:
    """The squared length of each row."""
    return np.einsum("...i,...i->...", differences, differences)
