"""Small plan helpers shared by the operators.

Joins carry no broadcast hints: a side is broadcast only when its size is known
to be small.  For most dimensions adaptive execution measures it after their
shuffle.  By then the other side has been shuffled too, so dimensions that meet
the measurements are written first (``with_known_size``), and the planner can
leave the measurements where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breathline.session import fresh_dir


def arrival_order() -> F.Column:
    """Arrival order of landed measurements: landing time, then response, then position."""
    return F.struct(F.col("landed_at"), F.col("fetch_id"), F.col("pos"))


def with_known_size(dimension: DataFrame) -> DataFrame:
    """The same rows read back from a written table, whose size the planner knows.

    A small one is broadcast at once; a large one is joined with a shuffle.
    """
    folder = fresh_dir(dimension.sparkSession, "dimension")
    dimension.write.parquet(folder)
    return dimension.sparkSession.read.schema(dimension.schema).parquet(folder)
