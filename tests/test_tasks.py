"""Check that tasks process series segments in bounded batches, regardless of partition size."""

import numpy as np
from pyspark.sql import functions as F

from stationcast.models.tasks import add_up, per_strip
from stationcast.operators.samples import SampleSpan
from tests.support import collect_sorted_tuples


def test_sum_processes_partitions_in_bounded_batches(spark):
    def sum_and_flag_oversized(batch):
        return np.array([batch["id"].to_numpy().sum(), len(batch) > 50])

    assert list(
        add_up(spark.range(1000, numPartitions=2), 2, sum_and_flag_oversized)
    ) == [499_500, 0]


def test_forecasts_are_batched_and_aligned_with_input_rows(spark):
    def get_first_value_and_flag_oversized(rows, starts):
        return np.column_stack(
            [rows[starts, 0], np.full(len(starts), len(starts) > 50)]
        )

    index_columns = dict.fromkeys(
        ["first_idx", "first_origin", "last_origin"], F.lit(0)
    )
    x = F.array_repeat(F.col("id").cast("double"), 2)
    segments_df = spark.range(200, numPartitions=1).withColumns(
        index_columns | {"x": x}
    )
    outputs = per_strip(get_first_value_and_flag_oversized, SampleSpan(1, 1), 1)
    actual_df = segments_df.select(
        "id", outputs[0].alias("value"), outputs[1].alias("oversized")
    )
    assert collect_sorted_tuples(actual_df) == [(i, i, 0) for i in range(200)]
