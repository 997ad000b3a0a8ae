"""Round trips: flatten and nest, archive write and read, report CSV write and read."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from queuelens.operators import flatten as FL
from queuelens.plans import archive, report
from queuelens.schemas import SNAPSHOT

COLS = ["timestamp", "repository", "branch", "total_prs", "entries"]


def _multiset(df):
    return sorted(df.select(F.to_json(F.struct(*df.columns)).alias("j")).rdd.map(lambda r: r.j).collect())


def test_snapshot_roundtrip_is_identity(spark, odd):
    res = archive.snapshot_roundtrip(spark, odd)
    rows = res.collect()
    assert len(rows) == spark.read.parquet(f"{odd}/queue_snapshots.parquet").count()
    assert all(r.row_ok for r in rows)


def test_nest_tells_null_from_empty(spark):
    docs = spark.createDataFrame(
        [('{"timestamp":"t","repository":"r/x","branch":"b","entries":null}',),
         ('{"timestamp":"t","repository":"r/x","branch":"b","entries":[]}',),
         ('{"timestamp":"t","repository":"r/x","branch":"b","entries":[{"position":1,"ci_status":{"checks":null}},'
          '{"position":2,"ci_status":{"checks":[]}},{"position":3}]}',)], "j string")
    snaps = docs.select(F.from_json("j", SNAPSHOT).alias("s")).select("s.*").withColumn("row_id", F.monotonically_increasing_id())
    back = FL.nest_snapshots(*FL.split_snapshots(snaps))
    assert _multiset(back.select(*COLS)) == _multiset(snaps.select(*COLS))


def test_new_report_replaces_the_earlier_one(spark, odd, sf01):
    back = report.write_report_csv(spark, odd, "replaced_report")
    assert _multiset(spark.table("replaced_report")) == _multiset(back)
    back = report.write_report_csv(spark, sf01, "replaced_report")
    assert _multiset(spark.table("replaced_report")) == _multiset(back)


def test_landed_json_lines_read_back(spark, odd, tmp_out):
    from queuelens.operators import snapshots as S
    from queuelens.sources.responses import read_responses

    src = spark.read.parquet(f"{odd}/landed_responses.parquet")
    path = os.path.join(tmp_out, "landed")
    src.write.json(path)
    back = read_responses(spark, path, fmt="json")
    cols = ["response_id", "fetch_ok", "total_prs", "entries"]
    assert _multiset(S.build_snapshots(back).select(*cols)) == _multiset(S.build_snapshots(src).select(*cols))


def test_legacy_folder_on_disk(spark, sf01, tmp_out):
    from queuelens.plans.report import legacy_report
    from queuelens.sources.snapshot_files import read_snapshot_folder, validate_snapshots

    rows = spark.read.parquet(f"{sf01}/snapshot_files.parquet").collect()
    for r in rows:
        target = os.path.join(tmp_out, r.file_path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as f:
            f.write(r.content)
    files = read_snapshot_folder(spark, os.path.join(tmp_out, "stats"))
    on_disk = legacy_report(validate_snapshots(files)).withColumn(
        "source_file", F.regexp_extract("source_file", r"(stats/.*)$", 1))
    from_table = legacy_report(validate_snapshots(spark.read.parquet(f"{sf01}/snapshot_files.parquet")))
    assert _multiset(on_disk) == _multiset(from_table)


def test_migration_keeps_nested_entries(spark, sf01, tmp_out):
    from queuelens.sources.snapshot_files import valid_snapshots, validate_snapshots

    out = os.path.join(tmp_out, "migration")
    archive.snapshot_archive_migration(spark, sf01, out)
    migrated = archive.read_migrated(spark, out).select("source_file", *COLS)
    files = spark.read.parquet(f"{sf01}/snapshot_files.parquet")
    want = valid_snapshots(validate_snapshots(files)).select("source_file", *COLS)
    assert _multiset(migrated) == _multiset(want)
    rejects = archive.migration_rejects(spark, out).count()
    assert rejects == validate_snapshots(files).where("NOT valid").count()
