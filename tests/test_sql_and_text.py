"""SQL views and functions, and the delimited text format."""

import os

import pytest

from helpers import data_dir, diff, normalise

from roadcam import schemas
from roadcam.sources import delimited as D
from roadcam.sources.tables import read_table


@pytest.mark.parametrize("name", schemas.REGISTRY_TABLES)
def test_delimited_text_round_trip(spark, tmp_path, name):
    original = read_table(spark, data_dir("odd"), name)
    out = str(tmp_path / name)
    D.write_delimited(original, out)
    back = D.read_table_text(spark, out, name)
    assert back.schema == schemas.SCHEMAS[name]
    assert normalise(back.collect()) == normalise(original.collect())


def test_delimited_text_rejects_a_malformed_line(spark, tmp_path):
    # Made-up lines; the second has a non-numeric highway number.
    path = tmp_path / "highways.txt"
    path.write_text("1|12.5|65\nx|3.0|55\n")
    with pytest.raises(Exception):
        D.read_table_text(spark, str(path), "highways").collect()
