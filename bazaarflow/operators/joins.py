"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task. Beyond it the join falls
# back to a shuffle join (with adaptive skew splitting) instead.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a dimension for broadcast only after checking its row count against ``max_rows``.

    The count is a cheap scan of the dimension alone. A dimension that grows with the data set
    past the limit is joined by shuffle instead, so executor memory never has to hold it. Use it
    for stored dimensions only: tables derived from the facts are joined plainly and left to
    adaptive execution, which measures them at run time without an extra pass.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
