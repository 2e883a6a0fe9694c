"""Keeping an expensive projection from being re-evaluated by later filters.

The optimizer pushes a filter below the projection that defines its columns and
substitutes the column definitions into the predicate. When those definitions
parse a JSON or CSV body, every column the filter mentions would parse the body
again (filters do not share common subexpressions). Passing the parsed row
through a one-element generator keeps the filter above it, so each body is
parsed exactly once; the generator itself is a cheap per-row step inside the
same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame) -> DataFrame:
    """``df`` with its columns evaluated once per row before any later filter."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))
