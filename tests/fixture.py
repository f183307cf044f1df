"""A small made-up road network that exercises the edge cases.

All rows below are invented for the tests: two highways with a speed limit
and one without, broken cameras, a camera without marker and one without
highway, owners with stale, null and repeated fines, a vehicle without
owner, tied photo times, unread plates and a pair exactly at the limit.
"""

from __future__ import annotations

import datetime as dt
import decimal

from roadcam import schemas

TEXT = r"""
# highways
10|100.0|60
20|50.0|\N
30|10.0|30
# exits
10|1|North gate|0.0|Alder|AA|TRUE
10|2|Mill road|20.0|Birch|AA|FALSE
10|3|Quarry|60.0|Cedar|AA|\N
20|1|Ferry|0.0|Birch|AA|FALSE
# interchanges
10|2|20|1
# cameras
1|10|0.0|TRUE
2|10|20.0|FALSE
3|10|60.0|TRUE
4|20|0.0|TRUE
5|20|40.0|TRUE
6|10|\N|TRUE
7|\N|5.0|TRUE
# owners
AA|L0000001|One|1 Elm|2020-01-01|2021-01-01|0|0
BB|L0000001|Two|2 Elm|2020-01-01|\N|0|0
AA|L0000002|\N|3 Elm|\N|\N|9|450
AA|L0000003|Four|4 Elm|2020-01-01|2030-01-01|3|170
AA|L0000004|Five|5 Elm|2020-01-01|2030-01-01|\N|\N
# vehicles
AA|P000001|AA|L0000001|2010|RE
BB|P000001|BB|L0000001|2011|GR
AA|P000002|BB|L0000001|2012|BL
AA|P000003|AA|L0000002|2013|BK
AA|P000004|AA|L0000003|2014|WH
AA|P000005|\N|\N|2015|RE
AA|P000006|AA|L0000004|2016|GR
# photos
1|AA|P000001|2024-03-01 08:00:00
2|AA|P000001|2024-03-01 08:10:00
3|AA|P000001|2024-03-01 08:30:00
3|BB|P000001|2024-03-01 09:00:00
1|BB|P000001|2024-03-01 09:30:00
1|AA|P000002|2024-03-01 10:00:00
2|AA|P000002|2024-03-01 10:19:59.999999
1|AA|P000003|2024-03-01 11:00:00
2|AA|P000003|2024-03-01 11:15:00
3|AA|P000003|2024-03-01 12:30:00
1|AA|P000004|2024-03-01 12:00:00
2|AA|P000004|2024-03-01 12:20:00
1|AA|P000005|2024-03-01 13:00:00
3|AA|P000005|2024-03-01 13:10:00
4|AA|P000006|2024-03-01 14:00:00
5|AA|P000006|2024-03-01 14:05:00
1|AA|P000006|2024-03-01 15:00:00
2|AA|P000006|2024-03-01 15:00:00
6|AA|P000006|2024-03-01 15:01:00
4|AA|P000006|2024-03-01 16:00:00
1|\N|\N|2024-03-01 17:00:00
3|\N|\N|2024-03-01 17:01:00
"""


def _value(text: str, dtype):
    from pyspark.sql import types as T

    if text == "\\N":
        return None
    if isinstance(dtype, T.LongType) or isinstance(dtype, T.IntegerType):
        return int(text)
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(text)
    if isinstance(dtype, T.BooleanType):
        return text == "TRUE"
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return dt.datetime.fromisoformat(text)
    return text


def parse(text: str = TEXT) -> dict[str, list[tuple]]:
    tables: dict[str, list[tuple]] = {}
    current = None
    for line in text.strip().splitlines():
        if line.startswith("# "):
            current = line[2:].strip()
            tables[current] = []
            continue
        fields = line.split("|")
        schema = schemas.SCHEMAS[current]
        tables[current].append(tuple(_value(f, fld.dataType) for f, fld in zip(fields, schema.fields)))
    return tables


def frames(spark, text: str = TEXT, **extra_rows):
    rows = parse(text)
    for name, more in extra_rows.items():
        rows[name] = rows.get(name, []) + list(more)
    out = {}
    for name, schema in schemas.SCHEMAS.items():
        out[name] = spark.createDataFrame(rows.get(name, []), schema)
    return out
