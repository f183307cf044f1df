"""Written table versions: found again, and one each for writers at the same time."""

from concurrent.futures import ThreadPoolExecutor

from helpers import data_dir

from roadcam import schemas
from roadcam.plans import enforcement, roads
from roadcam.sources import tables as T


def test_writers_at_the_same_time_get_a_version_each(spark, tmp_path):
    base = str(tmp_path / "numbers")
    schema = spark.range(1).schema
    with ThreadPoolExecutor(8) as pool:
        paths = list(pool.map(lambda i: T.write_version(spark.range(i, i + 1), base, note=str(i)), range(8)))
    log = T.version_log(spark, base).collect()
    assert sorted(r["version"] for r in log) == list(range(8)) and {r["path"] for r in log} == set(paths)
    for r in log:
        assert [x["id"] for x in T.read_version(spark, base, schema, r["version"]).collect()] == [int(r["note"])]


def test_a_writer_that_fails_leaves_a_gap_but_no_version(spark, tmp_path):
    base = str(tmp_path / "gap")
    T.write_version(spark.range(1), base)
    assert T._take_number(spark, base) == 1
    T.write_version(spark.range(3), base)
    assert sorted(r["version"] for r in T.version_log(spark, base).collect()) == [0, 2]
    assert T.latest_version(spark, base)["version"] == 2


def test_versions_of_a_table_stay_together(spark):
    folder = data_dir("sf0.001")
    home = T.table_home(spark, folder, "exits")
    before = T.latest_version(spark, home)
    opened = roads.exits_after_opening(spark, folder)
    roads.open_all_exits(spark, folder + "/")
    last = T.latest_version(spark, home)["version"]
    assert last == (-1 if before is None else before["version"]) + 2
    assert sorted(T.read_version(spark, home, schemas.EXITS, last - 1).collect()) == sorted(opened.collect())
    owners = enforcement.owners_after_fines(spark, folder)
    assert T.read_version(spark, T.table_home(spark, folder, "owners"), schemas.OWNERS).count() == owners.count()
