"""Stable pseudo-random draw per id.

The draw must not depend on row order or on which project lists an id, so it is a hash of the id text:
the 64-bit xxh3 hash with seed 42 as an unsigned integer, divided by 2^64-1 and stored as a 32-bit float.
Spark's built-in ``xxhash64`` is a different function, so the hash runs in an Arrow-batched pandas UDF; callers
apply it to distinct ids only and join the result back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import FloatType

try:
    import xxhash
except ImportError:
    xxhash = None

# Seed of the id hash.
HASH_SEED = 42
# Largest unsigned 64-bit value, the divisor that maps the hash into [0, 1].
U64_MAX = 2**64 - 1


def draw(text: str) -> float:
    """The draw of one id text, as a float32 value widened to float."""
    if xxhash is None:
        raise ImportError("the xxhash package is required for the id draw")
    h = xxhash.xxh3_64_intdigest(str(text).encode("utf-8"), seed=HASH_SEED)
    return float(np.float32(h / U64_MAX))


@pandas_udf(FloatType())
def _draw_udf(ids: pd.Series) -> pd.Series:
    return ids.map(lambda s: None if s is None else draw(s)).astype("float32")


def hash_draw(id_col: str | Column) -> Column:
    """Column expression: the id's draw as a double (float32 precision)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return _draw_udf(c).cast("double")
