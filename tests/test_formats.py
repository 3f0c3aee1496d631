"""Landing formats and phone numbers against hand-written results."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from procurelake.functions.phones import dialling_rules, normalize_phone
from procurelake.plans import jobs
from procurelake.sources import files
from procurelake.sources.raw import INCIDENT_SCHEMA, read_input


def test_incidents_survive_csv(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = read_input(spark, folder, "incidents").select(*INCIDENT_SCHEMA.fieldNames())
    after = jobs.incidents_csv_roundtrip(spark, folder)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_a_large_json_feed_is_cut_into_whole_arrays(spark, tmp_path):
    rows = spark.range(0, 100, 1, 1).selectExpr("id", "if(id % 7 = 0, null, repeat('é', 20)) as text", "array() as none")
    rows = rows.withColumn("none", F.col("none").cast("array<int>"))
    files.write_json_array(rows, str(tmp_path / "feed"), size=1000)
    written = [json.loads(f.read_text()) for f in (tmp_path / "feed").glob("part-*")]
    assert max(map(len, written)) < 50 and sum(map(len, written)) == 100
    found = files.read_json_array(spark, str(tmp_path / "feed"), rows.schema)
    assert sorted(found.collect(), key=str) == sorted(rows.collect(), key=str)


def test_international_phone_prefixes(spark):
    rows = [("0081-44-8015033", "JP"), ("+44 (0)20 7946 0958", "GB"), ("0049-30-1234567", "DE")]
    found = spark.createDataFrame(rows, "phone string, region string").select(normalize_phone(F.col("phone"), F.col("region")))
    assert [r[0] for r in found.collect()] == ["+81448015033", "+442079460958", "+49301234567"]


def test_every_country_has_dialling_rules(spark):
    countries = {str(c) for c in spark.sparkContext._jvm.java.util.Locale.getISOCountries()}
    assert not countries - set(dialling_rules())


def test_numbers_of_many_countries(spark):
    expected = [
        ("(876) 922-1234", "JM", "+18769221234"),  # shares +1 with the United States
        ("8 (727) 258-12-34", "KZ", "+77272581234"),  # shares +7 with Russia
        ("8 10 44 20 7946 0958", "RU", "+442079460958"),
        ("011 353 1 679 1234", "CA", "+35316791234"),
        ("06 1 234 5678", "HU", "+3612345678"),
        ("0712 345678", "KE", "+254712345678"),
        ("21 23 45 67", "TN", "+21621234567"),
        ("06 6982 1234", "VA", "+390669821234"),
        ("+999 123 4567", "FR", None),  # no country's code
        ("+1 876 922 123", "US", None),  # a digit short
        ("+", "US", None),
        ("0712 345678", None, None),
    ]
    rows = spark.createDataFrame(expected, "phone string, region string, expected string")
    wrong = rows.withColumn("found", normalize_phone("phone", "region")).where("not found <=> expected")
    assert wrong.collect() == []
