"""Row-preserving transforms: renames, fills, projections, stacking and previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not present are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column by its default.

    Unlike ``DataFrame.na.fill`` with a dict, a default is cast to the column's
    own type, so a numeric default never turns a text column into numbers, and
    blanks or NaN are left as they are.
    """
    types = dict(df.dtypes)
    missing = [c for c in defaults if c not in types]
    if missing:
        raise ValueError(f"cannot fill missing columns: {missing}")
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in defaults.items()})


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order."""
    return df.select(*columns)


def stack(frames: Sequence[DataFrame], allow_missing: bool = True) -> DataFrame:
    """Stack tables by column name, keeping duplicates (UNION ALL by name)."""
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=allow_missing)
    return out


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows under a total order (all columns by default),
    ascending with NULLs first. Spark keeps only ``n`` rows per task before the
    final merge, so the cost does not grow with a full sort."""
    keys = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)
