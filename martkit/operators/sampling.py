"""Reproducible row sampling.

Each row gets a uniform number from a hash of the seed and the row's position
in its source file (file name and row index), so the choice is independent of
the row's values, identical copies of a row are drawn independently, and the
same files and seed select the same rows wherever the files lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def position_uniform(seed: int) -> Column:
    """Uniform [0, 1) number per row of a file-backed DataFrame, from the
    hidden file metadata (``_metadata.file_name`` and ``row_index``)."""
    h = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Every stratum (any grouping of the rows) then receives about ``fraction``
    of its rows, within a few standard deviations of sqrt(fraction * n).
    ``df`` must be read straight from files, so the row positions are known.
    """
    return df.where(position_uniform(seed) < F.lit(fraction))
