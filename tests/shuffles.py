"""Helpers for inspecting shuffles and their partition counts in a physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle, last shuffle first."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)
        )
    ]
