"""Text exports with junk become typed tables (values made up for the test)."""

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructType

from shelfwise.plans import jobs
from shelfwise.plans.intake import typed_value
from shelfwise.sources.contracts import MissingColumnsError

TEXT = """\ufeffID;Day;Units;Amount;Note;Seen
1;2024-02-29;1.5;10.00;ok;2024-01-01 10:00:00
2;tbd;2 pcs;1,5;N/A;yesterday
x;2024-02-30;1e2;-3.20;"two
lines";2024-01-01 10:00:00.5
4;;NaN;;"";
"""
TYPES = {"stock": StructType().add("ID", "long").add("Day", "date").add("Units", "double").add("Amount", "decimal(18,2)")
         .add("Note", "string").add("Seen", "timestamp_ntz")}


def test_junk_becomes_null_and_is_counted(spark, tmp_path):
    (tmp_path / "stock").write_text(TEXT, encoding="utf-8")
    report = jobs.typed_exports_intake(spark, str(tmp_path), TYPES, f"{tmp_path}/typed")
    assert sorted(tuple(r) for r in report.collect()) == sorted([
        ("stock", "ID", 4, 3, 1, None), ("stock", "Day", 4, 1, 2, None), ("stock", "Units", 4, 2, 1, 101.5),
        ("stock", "Amount", 4, 2, 1, 6.8), ("stock", "Note", 4, 2, 0, None), ("stock", "Seen", 4, 2, 1, None)])
    rows = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/typed/stock").collect()), key=str)
    assert rows == sorted([
        (1, dt.date(2024, 2, 29), 1.5, Decimal("10.00"), "ok", dt.datetime(2024, 1, 1, 10), None),
        (2, None, None, None, None, None, ["Day", "Units", "Amount", "Seen"]),
        (None, None, 100.0, Decimal("-3.20"), "two\nlines", dt.datetime(2024, 1, 1, 10, 0, 0, 500000), ["ID", "Day"]),
        (4, None, None, None, None, None, None)], key=str)


def test_every_missing_file_and_column_is_named(spark, tmp_path):
    (tmp_path / "stock").write_text("ID;Day\n1;2024-01-01\n", encoding="utf-8")
    with pytest.raises(MissingColumnsError, match="stock: Amount, Note, Seen, Units; sales: no export"):
        jobs.typed_exports_intake(spark, str(tmp_path), TYPES | {"sales": TYPES["stock"]}, f"{tmp_path}/typed")


@pytest.mark.parametrize("kind", [LongType(), DecimalType(18, 2)])
def test_numbers_are_what_spark_can_cast(spark, kind):
    texts = ["7", " 7\t", "\x007", "7\x7f", "7\x85", "7\n", "+7", "-7", "007", "7.", ".5", "1.5", "1e2", "1.e2", "1e", ".", "+", "",
             "1_0", "0x1", "7L", "1 2", "7 pcs", "pcs 7", "1,5", "\u0663", "\u0663.\u0663", "9" * 19, "-9223372036854775808", None]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, got, cast in rows.select("text", typed_value(F.col("text"), kind), F.col("text").try_cast(kind)).collect():
        assert got == cast, ascii(text)


def test_junk_is_read_about_as_fast_as_numbers(spark):
    def seconds(unit: str) -> float:
        text = F.concat(F.col("id").cast("string"), F.lit(unit))
        rows = spark.range(1_000_000).select(typed_value(text, LongType()).alias("value"))
        taken = []
        for _ in range(2):
            start = time.perf_counter()
            rows.write.format("noop").mode("overwrite").save()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(" pcs") < 4 * seconds("") + 1


def test_exports_are_written_as_read_without_a_shuffle(spark, tmp_path):
    (tmp_path / "stock").write_text(TEXT, encoding="utf-8")
    context = spark.sparkContext
    context.setJobGroup("load", "load text exports")
    try:
        jobs.load_text_exports(spark, str(tmp_path), TYPES, f"{tmp_path}/typed", lambda name: TYPES[name].names)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("load")]
    assert stages and set(stages) == {1}
