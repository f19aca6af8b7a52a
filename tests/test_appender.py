"""Exactly-once appends when a micro-batch is replayed after a failure."""
from roadflow.sources import fs
from roadflow.streaming.sinks import FolderAppender


def _rows(spark, path):
    return sorted(r.x for r in spark.read.parquet(path).collect()) if fs.list_files(spark, path) else []


def test_replayed_batch_is_written_once(spark, scratch):
    out, state = f"{scratch}/table", f"{scratch}/state"
    spark.range(3).selectExpr("id * 100 AS x").coalesce(1).write.parquet(out)
    append = FolderAppender(out, state)
    batch = spark.range(4).selectExpr("id AS x").repartition(2)
    append(batch, 0)
    append(batch, 0)
    assert _rows(spark, out) == [0, 0, 1, 2, 3, 100, 200]


def test_replay_after_crash_between_moves(spark, scratch):
    out, state = f"{scratch}/table", f"{scratch}/state"
    fs.mkdirs(spark, out)
    batch = spark.range(6).selectExpr("id AS x").repartition(3)
    # Crash after staging and moving one file: stage, move the first file only.
    attempt = f"{state}/staging/7/attempt-crashed"
    batch.write.parquet(attempt)
    first = fs.list_files(spark, attempt, ".parquet")[0]
    fs.move(spark, f"{attempt}/{first}", f"{out}/batch-{7:012d}-{first}")
    FolderAppender(out, state)(batch, 7)
    assert _rows(spark, out) == [0, 1, 2, 3, 4, 5]
    assert fs.list_dirs(spark, f"{state}/staging/7") == ["attempt-crashed"]


def test_replay_after_crash_while_staging(spark, scratch):
    out, state = f"{scratch}/table", f"{scratch}/state"
    fs.mkdirs(spark, out)
    # A staging folder without its success marker is left alone, never moved:
    # the replay stages the batch afresh beside it.
    spark.range(2).selectExpr("id + 50 AS x").write.parquet(f"{state}/staging/3/attempt-crashed")
    marker = f"{state}/staging/3/attempt-crashed/_SUCCESS"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(marker)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, False)
    FolderAppender(out, state)(spark.range(2).selectExpr("id AS x"), 3)
    assert _rows(spark, out) == [0, 1]
    assert fs.list_files(spark, f"{state}/staging/3/attempt-crashed", ".parquet")


def test_empty_batch_writes_nothing(spark, scratch):
    out, state = f"{scratch}/table", f"{scratch}/state"
    fs.mkdirs(spark, out)
    FolderAppender(out, state)(spark.range(0).selectExpr("id AS x"), 0)
    assert fs.list_files(spark, out) == []


def test_files_of_a_batch_follow_its_rows(spark, scratch):
    for rows_per_file, files in ((1000, 1), (30, 4)):
        out = f"{scratch}/table-{files}"
        fs.mkdirs(spark, out)
        FolderAppender(out, f"{scratch}/state-{files}", rows_per_file)(spark.range(100).selectExpr("id AS x").repartition(16), 0)
        assert _rows(spark, out) == list(range(100))
        assert len(fs.list_files(spark, out)) == files
