"""Declared table schemas: names, types, lengths, nullability and keys.

A :class:`TableSpec` describes a table as a database would declare it. It
expands into constraint checks (run on the landed text before typing, because
typing turns unreadable values into NULL) and into the typed projection that
loads landed text under the declared names and types.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType

from martkit.functions.text import is_plain_decimal, parse_decimal_text, parse_integer_text
from martkit.operators import quality as q


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    data_type: DataType = StringType()
    max_length: int | None = None
    nullable: bool = True


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.data_type, True) for c in self.columns])


def _decimal_out_of_range(c, data_type: DecimalType):
    """A plain decimal whose integer part has more digits than the type allows."""
    integer_digits = data_type.precision - data_type.scale
    value = F.trim(c).try_cast("decimal(38,18)")
    return value.isNull() | (F.abs(value) >= F.lit(10 ** integer_digits))


def constraint_checks(spec: TableSpec, names: Mapping[str, str] | None = None) -> list[tuple[str, q.Check]]:
    """The checks a database would enforce for ``spec``, as (constraint, check).

    ``names`` maps each declared column to its name in the checked table (for
    landed text with upper-case headers). Constraints: not_null for
    non-nullable columns, primary_key for the key, max_length for bounded text
    and numeric for decimal columns (text that is not a plain decimal number or
    has too many integer digits).
    """
    names = dict(names or {})
    out: list[tuple[str, q.Check]] = []
    for col in spec.columns:
        src = names.get(col.name, col.name)
        if not col.nullable:
            out.append(("not_null", q.not_null(spec.name, src, "not_null")))
        if spec.key == col.name:
            out.append(("primary_key", q.unique(spec.name, src, "primary_key")))
        if col.max_length is not None:
            out.append(("max_length", q.max_length(spec.name, src, col.max_length)))
        if isinstance(col.data_type, DecimalType):
            dtype = col.data_type
            out.append(("numeric", q.violates(
                spec.name, src,
                lambda c, dtype=dtype: ~is_plain_decimal(c) | _decimal_out_of_range(c, dtype),
                "numeric")))
    return out


def check_constraints(df: DataFrame, spec: TableSpec, names: Mapping[str, str] | None = None) -> DataFrame:
    """Report one row per (column_name, constraint_name) for ``spec`` on ``df``.

    Columns: column_name, constraint_name, success, row_count, unexpected_count, sample.
    """
    pairs = constraint_checks(spec, names)
    report = q.run_checks({spec.name: df}, [c for _, c in pairs])
    return report.select(F.col("column_name"), F.col("check_name").alias("constraint_name"), "success",
                         "row_count", "unexpected_count", "sample")


def conform(df: DataFrame, spec: TableSpec, names: Mapping[str, str] | None = None) -> DataFrame:
    """Load text columns under the declared names and types.

    Text columns are copied exactly. Decimal columns read plain decimal text,
    rounded half up to the declared scale; integer columns read integer text.
    Unreadable text or a value that does not fit the type becomes NULL.
    """
    names = dict(names or {})
    cols = []
    for col in spec.columns:
        src = F.col(names.get(col.name, col.name))
        dtype = col.data_type
        if isinstance(dtype, StringType):
            cols.append(src.alias(col.name))
        elif isinstance(dtype, DecimalType):
            cols.append(parse_decimal_text(src, dtype.precision, dtype.scale).alias(col.name))
        else:
            cols.append(parse_integer_text(src, dtype.simpleString()).alias(col.name))
    return df.select(*cols)


def upper_case_names(columns: Sequence[str]) -> dict[str, str]:
    """Map declared lower-case names to upper-case landed headers."""
    return {c: c.upper() for c in columns}
