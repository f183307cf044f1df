"""Text extracts of road and registry tables, one table row per line.

Every line is checked field by field. A line loads only as a whole; the others
are kept with the first reason that applies:

- ``table``: the extract names a table that is not loaded this way
- ``fields``: the number of fields is not the table's number of columns
- ``value``: a field does not fit its column's type or length
- ``key``: a key column is null

``\\N`` is null and an empty field is empty text, which only text columns take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcam import schemas
from roadcam.sources.delimited import NULL_TEXT, typed_field

EXTRACT_TABLES = ["exits", "cameras", "owners"]

def _fields() -> Column:
    return F.split("line", r"\|", -1)


def _value(table: str, field: T.StructField, raw: Column) -> Column:
    """The typed value of a field that is not null; null where it does not fit."""
    if isinstance(field.dataType, T.StringType):
        limits = {column: limit for name, column, limit in schemas.LENGTH_LIMITS if name == table}
        text = F.rtrim(raw) if field.name in schemas.CODE_COLUMNS.get(table, []) else raw
        return F.when(F.length(F.rtrim(raw)) <= limits[field.name], text)
    return typed_field(raw, field.dataType)


def _columns(table: str) -> list[tuple[T.StructField, Column, Column]]:
    """Each column of a table with its raw text and its typed value."""
    out = []
    for i, field in enumerate(schemas.SCHEMAS[table].fields):
        raw = F.get(_fields(), F.lit(i))
        out.append((field, raw, F.when(raw != NULL_TEXT, _value(table, field, raw))))
    return out


def _reason(table: str) -> Column:
    columns = _columns(table)
    unfit = F.lit(False)
    keyless = F.lit(False)
    for field, raw, value in columns:
        unfit = unfit | ((raw != NULL_TEXT) & value.isNull())
        if field.name in schemas.PRIMARY_KEYS[table]:
            keyless = keyless | (raw == NULL_TEXT)
    return F.when(F.size(_fields()) != len(columns), "fields").when(unfit, "value").when(keyless, "key")


def with_reasons(lines: DataFrame) -> DataFrame:
    """Distinct lines with the reason why they do not load, null if they do."""
    reason = F.lit("table")
    for table in EXTRACT_TABLES:
        reason = F.when(F.col("table_name") == table, _reason(table)).otherwise(reason)
    return lines.select("table_name", "line_no", "line").distinct().withColumn("reason", reason)


def typed_rows(checked: DataFrame, table: str) -> DataFrame:
    """The loaded rows of one table with its declared types, and their ``line_no``."""
    loaded = checked.where((F.col("table_name") == table) & F.col("reason").isNull())
    return loaded.select("line_no", *[value.alias(field.name) for field, _, value in _columns(table)])


def as_lines(rows: DataFrame, table: str) -> DataFrame:
    """Typed rows written back as lines."""
    texts = []
    for field in schemas.SCHEMAS[table].fields:
        c = F.col(field.name)
        text = F.when(c, "t").when(~c, "f") if isinstance(field.dataType, T.BooleanType) else c.cast("string")
        texts.append(F.coalesce(text, F.lit(NULL_TEXT)))
    return rows.select(F.lit(table).alias("table_name"), "line_no", F.concat_ws("|", *texts).alias("line"))
