"""Persist a fitted model's arrays as one Parquet row on any file system the cluster can access.

Array sizes are bounded by the model's parameters. Data that grows with the corpus stays in tables.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def save_arrays(model_dir: str, **arrays: pa.Array | np.ndarray | list) -> None:
    """Write named one-dimensional arrays. Fails if ``model_dir`` already contains saved arrays."""
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    SparkSession.active().createDataFrame(pa.table(columns)).write.parquet(
        f"{model_dir}/arrays"
    )


def load_arrays(spark: SparkSession, model_dir: str) -> dict[str, pa.Array]:
    """Load the arrays written by :func:`save_arrays`."""
    table = spark.read.parquet(f"{model_dir}/arrays").toArrow()
    return {name: table[name][0].values for name in table.column_names}
