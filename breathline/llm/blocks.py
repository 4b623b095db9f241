"""Meeting of two tables block by block: a set of queries against all rows of another table.

Each table is cut into blocks of bounded size by a hash of its rows, and every block of
one meets every block of the other in a group of its own. No task holds more than two
blocks, whatever the sizes of the tables and however often a value repeats.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_count(table: DataFrame, rows: int) -> int:
    """Blocks of about `rows` rows that the table fills, at least one."""
    return max(1, -(-table.count() // rows))


def meet(left: DataFrame, right: DataFrame, left_rows: int, right_rows: int,
         compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply compare(left block, right block) to every two blocks. Either block may be empty."""
    n_left, n_right = block_count(left, left_rows), block_count(right, right_rows)

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        home = F.pmod(F.xxhash64(*table.columns), F.lit(n_own)).cast("int")
        return table.select("*", home.alias(own), F.explode(
            F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    keys = ["left_block", "right_block"]
    return (dealt(left, *["left_block", n_left, "right_block", n_right]).groupBy(*keys)
            .cogroup(dealt(right, *["right_block", n_right, "left_block", n_left]).groupBy(*keys))
            .applyInPandas(compare, schema))
