"""The demo report over a small road network with known results, loaded from text.

Names, addresses and exit descriptions do not matter here and are left out.
"""

from roadcam.plans import reports
from roadcam.schemas import SCHEMAS
from roadcam.sources.delimited import read_table_text

TABLES = {
    "highways": "17|102.6|55 1|150.3|40 280|200.9|70 55|150.0|45 13|45.5|35",
    "exits": (
        r"17|1|\N|0.0|\N|CA|TRUE 17|23|\N|98.6|\N|CA|FALSE 1|1|\N|0.0|\N|CA|TRUE 1|98|\N|150.3|\N|CA|FALSE 280|1|\N|0.0|\N|CA|TRUE"
        r" 280|25|\N|88.7|\N|CA|FALSE 280|34|\N|91.5|\N|OR|t 280|46|\N|123.0|\N|OR|f 280|95|\N|124.3|\N|TX|true 17|34|\N|4.5|\N|OR|T 1|95|\N|146.7|\N|OR|F"
    ),
    "cameras": (
        "901|1|0.0|TRUE 902|1|15.1|FALSE 903|1|150.3|TRUE 921|17|0.0|FALSE 927|17|98.6|FALSE 943|280|0.0|TRUE 945|280|88.7|TRUE"
        " 949|280|200.9|TRUE 951|55|50.5|FALSE 969|55|87.3|FALSE 856|13|10.0|FALSE 932|13|15.5|FALSE 960|13|25.0|FALSE 973|13|35.5|FALSE"
    ),
    "owners": " ".join(
        rf"{state}|{licence}||\N|\N|\N|0|0" for state, licence in [
            ("CA", "N179244"), ("OR", "N179244"), ("OR", "P622557"), ("CA", "T233186"), ("CA", "X482015"), ("OR", "B385229"),
            ("WA", "K569201"), ("WA", "B385226"), ("NJ", "N179244"), ("NC", "B385226"), ("NJ", "P423554"),
        ]
    ),
    "vehicles": (
        "CA|3XYZ123|CA|N179244|2020|RE CA|7UVW177|OR|N179244|2019|GR CA|3YHT835|OR|B385229|2014|BL OR|3YHT835|OR|B385229|2014|BL"
        " OR|3XYZ123|CA|T233186|2019|BK CA|RELATIO|CA|X482015|2001|WH CA|6KDD482|WA|B385226|2003|RE OR|5PQR564|CA|X482015|2012|BK"
        " OR|7UVW177|OR|B385229|2022|RE NJ|3XYZ123|NJ|P423554|2023|BK CA|1WES905|WA|B385226|2007|RE CA|5PQR564|NJ|N179244|2023|RE"
        " CA|5TMM623|WA|K569201|2006|RE"
    ),
    "photos": (
        "901|CA|7UVW177|2022-12-01_16:20:01 902|CA|3YHT835|2022-12-01_16:02:35 902|CA|7UVW177|2022-12-01_16:05:01"
        " 903|CA|7UVW177|2022-12-01_15:00:30 927|CA|1WES905|2022-12-01_11:24:11 949|OR|5PQR564|2022-12-01_09:35:45"
        " 945|OR|5PQR564|2022-12-01_08:00:30 949|CA|RELATIO|2022-12-02_05:23:23 973|OR|3XYZ123|2022-12-02_07:00:30"
        " 856|NJ|3XYZ123|2022-12-02_10:42:21 856|CA|5TMM623|2021-08-21_15:19:00 951|CA|5TMM623|2023-01-02_13:46:33"
        " 901|CA|3XYZ123|2022-12-04_09:20:01 903|CA|3XYZ123|2022-12-04_08:00:30 856|CA|5PQR564|2022-12-07_08:20:17"
        " 932|CA|5PQR564|2022-12-07_08:43:54 973|CA|5PQR564|2022-12-07_09:02:01 951|CA|RELATIO|2022-12-15_17:23:06"
        " 969|CA|RELATIO|2022-12-15_17:42:38"
    ),
}
LINES = [
    "Camera 951, on 55 at 50.5 has taken 2 photos.",
    "Camera 960, on 13 at 25.0 has taken 0 photos.",
    "Camera 856, on 13 at 10.0 has taken 3 photos.",
    "No camera exists whose id is 904",
    "There is no highway whose number is 101",
    "0 exits were opened by openAllExits",
    "2 exits were opened by openAllExits",
    "1 exits were opened by openAllExits",
    "Total fines for maxFineTotal 300 is 240",
    "Total fines for maxFineTotal 240 is 240",
    "Total fines for maxFineTotal 210 is 200",
    "Total fines for maxFineTotal 165 is 160",
]


def test_all_twelve_lines(spark, tmp_path):
    for name, rows in TABLES.items():
        (tmp_path / name).write_text("".join(r.replace("_", " ") + "\n" for r in rows.split(" ")))
        table = read_table_text(spark, str(tmp_path / name), name)
        assert table.schema.names == SCHEMAS[name].names and table.count() == len(rows.split(" "))
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert {r["name"] for r in read_table_text(spark, str(tmp_path / "owners"), "owners").collect()} == {""}
    found = reports.demo_report_lines(spark, str(tmp_path), str(tmp_path / "report")).orderBy("seq").collect()
    assert [(r["seq"], r["line"]) for r in found] == list(enumerate(LINES, 1))
    assert [r["value"] for r in spark.read.text(str(tmp_path / "report")).collect()] == LINES
