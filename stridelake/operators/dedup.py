"""First record wins.

An activity is listed again at later syncs, sometimes with an edited title
or more kudos, and some page files land twice. The stored row of an id is
its first record in arrival order (``fetched_at``, ``landed_file``,
``position``); later listings never replace it.

The first record is picked with a ``min_by`` aggregate keyed on the arrival
order rather than a ``row_number`` window: the aggregate is combined on the
map side, so an id listed many times costs one row per map partition in the
shuffle, and no task ever holds all copies of a hot id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ARRIVAL_COLUMNS


def first_by_arrival(records: DataFrame, key: str = "id", order: list[str] | None = None) -> DataFrame:
    """One row per non-null ``key``: the record that comes first in ``order``.

    ``order`` defaults to the arrival columns. Rows tied on the whole order
    are copies of one landed record, so either may be returned.
    """
    order = order or ARRIVAL_COLUMNS
    rest = [c for c in records.columns if c != key]
    picked = (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(F.struct(*rest), F.struct(*order)).alias("_first"))
    )
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in rest])
