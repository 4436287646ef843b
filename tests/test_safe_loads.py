"""A load that fails its checks leaves the tables of the load before; estimates stay within their bound."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from playmart import schemas
from playmart.operators.approx import approx_distinct
from playmart.plans import relational, warehouse
from playmart.sources import tables


def counts(spark, db, names):
    return {n: spark.table(f"{db}.{n}").count() for n in names}


def test_failed_relational_load_keeps_the_tables(spark, sf_small):
    catalog, log = tables.song_catalog(spark, sf_small).limit(50), tables.play_log(spark, sf_small).limit(200)
    relational.load(spark, "safe_relational", catalog, log)
    before = counts(spark, "safe_relational", relational.TABLES)
    broken = catalog.withColumn("artist_id", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="relational star check failed"):
        relational.load(spark, "safe_relational", broken, log)
    assert counts(spark, "safe_relational", relational.TABLES) == before and before["users"] > 0


def test_catalog_files_are_opened_once(spark, tmp_path, monkeypatch):
    # One song and one event, made up for this test.
    song = {"num_songs": 1, "artist_id": "AR1", "artist_name": "A", "artist_location": "", "song_id": "SO1", "title": "T", "duration": 2.5, "year": 0}
    event = {"page": "NextSong", "ts": 1764631778123, "userId": "7", "sessionId": 1, "song": "T", "artist": "A", "length": 2.5, "level": "free"}
    for name, record in (("songs", song), ("log", event)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.json").write_text(json.dumps(record))
    load, plans = relational.load, []

    def noting(spark, db, catalog, log):
        plans.append(catalog._jdf.queryExecution().executedPlan().toString())
        return load(spark, db, catalog, log)

    monkeypatch.setattr(relational, "load", noting)
    facts = relational.load_from_files(spark, "opened_once", f"{tmp_path}/songs", f"{tmp_path}/log").collect()
    assert [(r.songplay_id, r.song_id) for r in facts] == [(1, "SO1")]
    assert "FileScan json" not in plans[0]


def test_failed_strict_warehouse_load_keeps_the_tables(spark, sf_small):
    catalog, lines = tables.song_catalog(spark, sf_small).limit(50), tables.raw_log_lines(spark, sf_small)
    warehouse.load(spark, "safe_warehouse", lines, catalog)
    before = counts(spark, "safe_warehouse", warehouse.TABLES)
    bad = spark.createDataFrame([("made-up.json", 1, "{cut off")], schemas.RAW_LINES)
    with pytest.raises(Exception, match="not a JSON object"):
        warehouse.load(spark, "safe_warehouse", lines.unionByName(bad), catalog, strict=True)
    assert counts(spark, "safe_warehouse", warehouse.TABLES) == before and before["staging_events"] > 0


def test_too_many_digits_stop_a_load(spark, sf_small):
    catalog, lines = tables.song_catalog(spark, sf_small).limit(50), tables.raw_log_lines(spark, sf_small)
    warehouse.load(spark, "digits", lines, catalog)
    before = counts(spark, "digits", warehouse.TABLES)
    with pytest.raises(Exception, match="'column_name': 'year', 'rule': 'digits'"):
        warehouse.load(spark, "digits", lines, catalog.withColumn("year", F.lit(10_000).cast("long")))
    assert counts(spark, "digits", warehouse.TABLES) == before
    report = {(r.table_name, r.column_name, r.rule): r.breaches for r in warehouse.constraint_report(spark, "digits", catalog.withColumn("year", F.lit(-12345))).collect()}
    assert report["staging_songs", "year", "digits"] == 50 and report["time", "hour", "digits"] == 0 and len(report) == 17


def test_small_groups_are_estimated_nearly_exactly(spark):
    rows = spark.range(5000).select((F.col("id")).alias("title"), F.explode(F.sequence(F.lit(1), 2 + F.col("id") % 9)).alias("n"))
    people = rows.select("title", F.concat_ws("-", "title", "n").alias("user")).union(spark.createDataFrame([(9999, None)], "title long, user string"))
    for r in approx_distinct(people, ["title"], "user", "n").collect():
        true = 0 if r.title == 9999 else 2 + r.title % 9
        assert abs(r.n - true) <= 0.15 * true
