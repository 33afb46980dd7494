"""Save and load model parameters as Parquet tables of numeric arrays."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_SCHEMA = "name string, dtype string, shape array<bigint>, values array<double>"


def save_arrays(
    spark: SparkSession, arrays: Mapping[str, np.ndarray], path: str
) -> None:
    """Write named arrays to a new Parquet directory, one row per array."""
    table = pa.table(
        {
            "name": list(arrays),
            "dtype": [array.dtype.name for array in arrays.values()],
            "shape": pa.array(
                [array.shape for array in arrays.values()], pa.list_(pa.int64())
            ),
            "values": [array.astype(float).ravel() for array in arrays.values()],
        }
    )
    spark.createDataFrame(table, _SCHEMA).coalesce(1).write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load arrays written by ``save_arrays``, restoring their dtypes and shapes."""
    rows = spark.read.schema(_SCHEMA).parquet(path).collect()
    return {
        name: np.array(values, dtype).reshape(shape)
        for name, dtype, shape, values in rows
    }


def save_records(
    spark: SparkSession, arrays: Sequence[np.ndarray], path: str, start_index: int = 0
) -> None:
    """Write structured arrays to a new directory, with one row per array and a list per field.

    Rows are numbered from ``start_index``.
    """
    list_columns = {
        name: [array[name] for array in arrays] for name in arrays[0].dtype.names
    }
    table = pa.table(
        {"number": range(start_index, start_index + len(arrays))} | list_columns
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def load_records(
    spark: SparkSession, paths: Sequence[str], dtype: np.dtype
) -> list[np.ndarray]:
    """Load the structured arrays written to ``paths`` by ``save_records``, sorted by row number."""
    table = spark.read.parquet(*paths).toArrow().sort_by("number")
    list_columns = [table[name].combine_chunks() for name in dtype.names]
    records = np.rec.fromarrays(
        [column.flatten().to_numpy() for column in list_columns], dtype
    )
    return np.split(
        records.view(np.ndarray),
        list_columns[0].value_lengths().to_numpy().cumsum()[:-1],
    )
