"""What the operators on embeddings share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """True where a vector is not null, not zero, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors) -> np.ndarray:
    """Vectors of one length as double-precision rows of norm 1."""
    x = np.stack(list(vectors)).astype(np.float64)
    return x / np.sqrt((x * x).sum(1, keepdims=True))
