"""Tables read by name hold what was stored; streams with their own checkpoints add up.  All values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from incident_lakehouse.functions.encoding import repair_text, repair_text_lossy
from incident_lakehouse.plans.publish import Warehouse
from incident_lakehouse.schemas import INCIDENT_COLUMNS, text_schema
from incident_lakehouse.sources.notices import decode_notices
from incident_lakehouse.streaming.silver_stream import read_silver, read_table_stream, start_silver_incidents


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_named_table_follows_each_publish_and_each_root(spark, tmp_path, partition_by):
    for root, rows in (("a", 3), ("a", 2), ("b", 5)):
        stored = Warehouse(spark, str(tmp_path / root)).publish(
            spark.range(rows).withColumn("part", F.lit("x")), "cyber_test", f"numbers_{bool(partition_by)}", partition_by)
        assert stored.count() == spark.table(f"cyber_test.numbers_{bool(partition_by)}").count() == rows


def incidents(spark, ids):
    rows = [tuple(i if c == "incident_id" else None for c in INCIDENT_COLUMNS) for i in ids]
    return spark.createDataFrame(rows, text_schema(INCIDENT_COLUMNS))


def test_silver_streams_resume_and_never_overwrite_each_other(spark, tmp_path):
    source, silver = str(tmp_path / "feed.parquet"), str(tmp_path / "silver")
    incidents(spark, [f"CYB-{i}" for i in range(9)]).repartition(3).write.parquet(source)

    def run(checkpoint, files=1):
        stream = read_table_stream(spark, source, text_schema(INCIDENT_COLUMNS), files)
        start_silver_incidents(stream, silver, str(tmp_path / checkpoint)).awaitTermination()
        return read_silver(spark, silver).count()

    assert run("one") == 9
    incidents(spark, ["CYB-10", "CYB-11"]).coalesce(1).write.mode("append").parquet(source)
    assert run("one") == 11
    assert run("two", None) == 22


@pytest.mark.parametrize("payload, name, error", [
    ('{"name":"a"} trailing', None, "invalid_json"), ('{"name":"a"},{"name":"b"}', None, "invalid_json"), ('{"name":"a","name":"b"}', "b", None),
    ('{"name":"in/x+y [1].csv"}', "in/x+y [1].csv", None), ('["name"]', None, "invalid_json"), ("", None, "invalid_json"), (None, None, "invalid_json"), ('{"name":""}', None, "missing_name")])
def test_a_notice_is_one_json_object(spark, payload, name, error):
    notices = spark.createDataFrame([(1, None, 1, payload)], "message_id long, publish_time timestamp, delivery_attempt int, payload string")
    assert tuple(decode_notices(notices).select("file_name", "error").first()) == (name, error)


def test_repair_keeps_line_ends_and_valid_replacement_characters(spark):
    texts = ["phish  ", "cafÃ©\n", "a ï¿½ b ÿ"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(repair_text(F.col("t")), repair_text_lossy(F.col("t"))).collect()
    assert [r[0] for r in got] == ["phish  ", "café\n", texts[2]]
    assert [r[1] for r in got] == ["phish ", "café\n", "a � b "]


def failing(df):
    """The same columns, with rows that can't be computed."""
    return df.withColumn(df.columns[0], F.raise_error(F.lit("made to fail")).cast(df.schema[0].dataType))


def test_a_failed_write_leaves_the_earlier_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    rows = spark.range(3)
    warehouse.publish(rows, "cyber_test", "kept")
    with pytest.raises(Exception, match="made to fail"):
        warehouse.publish(failing(rows), "cyber_test", "kept")
    assert spark.table("cyber_test.kept").count() == Warehouse(spark, str(tmp_path)).read("cyber_test", "kept").count() == 3
    for n in range(4, 8):
        warehouse.publish(spark.range(n), "cyber_test", "kept")
    assert spark.table("cyber_test.kept").count() == 7
    assert len(warehouse.versions("cyber_test", "kept")) == 2
    assert warehouse.read("cyber_test", "missing") is None


def test_additions_count_whole_or_not_at_all(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.additions("cyber_test", "added") is None
    warehouse.add(spark.range(2), "cyber_test", "added")
    with pytest.raises(Exception, match="made to fail"):
        warehouse.add(failing(spark.range(9)), "cyber_test", "added")
    warehouse.add(spark.range(3), "cyber_test", "added")
    for table in (spark.table("cyber_test.added"), warehouse.additions("cyber_test", "added")):
        assert sorted((r.version, r.id) for r in table.collect()) == [(1, 0), (1, 1), (3, 0), (3, 1), (3, 2)]


def test_a_retired_layer_takes_only_its_own_files_along(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    (tmp_path / "cyber_old" / "numbers").mkdir(parents=True)
    (tmp_path / "cyber_old" / "numbers" / "note.txt").write_text("not written by a warehouse")
    warehouse.publish(spark.range(2), "cyber_old", "numbers")
    warehouse.publish(spark.range(2), "cyber_test", "numbers_kept")
    warehouse.retire("cyber_old")
    assert [p.name for p in (tmp_path / "cyber_old" / "numbers").iterdir()] == ["note.txt"]
    assert not spark.catalog.tableExists("cyber_old.numbers") and spark.table("cyber_test.numbers_kept").count() == 2
