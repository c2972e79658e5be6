"""Row hashes for deterministic sampling and row fingerprinting."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from revisit.functions import sql

_FLAGS_PER_WORD = 62


def row_hash(fields: Sequence[StructField], *seeds: int) -> Column:
    """Return a 64-bit hash of the given columns.

    ``xxhash64`` skips nulls, so (1, null) and (null, 1) would collide. Including a bitmap of the
    null positions in the hash prevents this.
    """
    nullable_columns = [sql.name(field.name) for field in fields if field.nullable]
    null_bitmaps = [
        " | ".join(
            f"if({column} IS NULL, {1 << bit}L, 0L)" for bit, column in enumerate(chunk)
        )
        for chunk in batched(nullable_columns, _FLAGS_PER_WORD)
    ]
    columns = [sql.name(field.name) for field in fields]
    hash_args = [*(f"{seed}L" for seed in seeds), *null_bitmaps, *columns]
    return F.expr(f"xxhash64({', '.join(hash_args)})")


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash uniformly to [0, 1)."""
    return F.shiftrightunsigned(hash_value, 11) * 2.0**-53
