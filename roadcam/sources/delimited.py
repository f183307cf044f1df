"""Headerless delimited text: the bulk-load format of the road tables.

Each line is one row, fields in schema order separated by ``|``, no header,
no quoting, ``\\N`` for null, timestamps as ``YYYY-MM-DD HH:MM:SS[.ffffff]``, booleans as
``t``/``f`` or ``true``/``false`` in any case. An empty field is empty text. A line that does not fit the schema fails
the read instead of turning into nulls. Blanks around values are kept, since
trailing blanks on codes are data the loaders trim on purpose. As in the
bulk-load format itself, values cannot hold the separator or a line break.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcam import schemas

NULL_TEXT = "\\N"

_OPTIONS = {
    "header": "false",
    "quote": "",
    "escape": "",
    "nullValue": NULL_TEXT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def typed_field(raw: Column, kind: T.DataType) -> Column:
    """The value of a field that is not null; null where it does not fit the type."""
    if isinstance(kind, T.StringType):
        return raw
    if isinstance(kind, T.BooleanType):
        word = F.lower(raw)
        return F.when(word.isin("t", "true"), True).when(word.isin("f", "false"), False)
    forms = {T.DecimalType: DECIMAL, T.DateType: DATE, T.TimestampNTZType: TIMESTAMP}
    return F.when(raw.rlike(forms.get(type(kind), INTEGER)), raw.try_cast(kind))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Rows of ``schema`` from delimited text files at ``path``."""
    fields = F.split("value", re.escape(sep), -1)
    columns, fits = [], F.size(fields) == len(schema)
    for i, field in enumerate(schema):
        raw = F.get(fields, F.lit(i))
        value = F.when(raw != NULL_TEXT, typed_field(raw, field.dataType))
        columns.append(value.alias(field.name))
        fits = fits & ((raw == NULL_TEXT) | value.isNotNull())
    refused = F.raise_error(F.concat(F.lit("line does not fit the table: "), "value")).cast("boolean")
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.where(F.when(fits, True).otherwise(refused)).select(*columns)


def read_table_text(spark: SparkSession, path: str, name: str, sep: str = "|") -> DataFrame:
    """One of the road tables, by name, from delimited text."""
    return read_delimited(spark, path, schemas.SCHEMAS[name], sep)


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write ``df`` as delimited text, replacing what ``path`` held."""
    fmt = dict(_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    df.write.mode("overwrite").options(**fmt, sep=sep).csv(path)
