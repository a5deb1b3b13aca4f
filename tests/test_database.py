"""Tests for JDBC reads and writes, using a Derby database embedded in the Spark process.

All hosts, accounts and passwords are dummy test values.
"""

import uuid
from contextlib import closing
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id

from courtlens.cli import main
from courtlens.loads import Load
from courtlens.plans import dimensions
from courtlens.sinks import DatabaseTarget
from courtlens.sinks.database import RowCountMismatchError
from courtlens.sources import Database, Partitioning
from tests.support import to_multiset, make_df

NIGHT = date(2020, 3, 2)
NEXT_NIGHT = date(2020, 3, 3)
STALE_ROWS = [("stale", 0)]


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    database = Database(
        f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true",
        {"user": "app", "password": "made-up"},
    )
    database.execute(
        spark,
        "CREATE TABLE counts (label VARCHAR(20), countnum BIGINT CHECK (countnum >= 0))",
    )
    database.execute(spark, "INSERT INTO counts VALUES ('stale', 0)")
    return database


def results(spark, *rows, run_date=NIGHT):
    return make_df(spark, "label string, countnum long", rows).withColumn(
        "run_date", lit(run_date)
    )


def test_partitioned_query_matches_unpartitioned_query(spark, database):
    database.execute(
        spark,
        "INSERT INTO counts VALUES ('甲', 5), ('甲', 6), ('乙', 900), ('丙', NULL)",
    )
    query = (
        "SELECT label, SUM(countnum) AS total FROM counts GROUP BY label -- per label"
    )
    partitioned_df = database.read_query(
        spark, query, Partitioning("total", 1, 20, connections=3)
    )
    assert partitioned_df.rdd.getNumPartitions() == 3
    assert [dtype for _, dtype in partitioned_df.dtypes] == ["string", "bigint"]
    assert (
        to_multiset(partitioned_df)
        == to_multiset(database.read_query(spark, query))
        == to_multiset([*STALE_ROWS, ("甲", 11), ("乙", 900), ("丙", None)])
    )


@pytest.mark.parametrize(
    ("lower", "upper", "connections"), [(0, 9, 1), (3, 4, 8), (5, 5, 2), (9, -9, 4)]
)
def test_partition_bounds_do_not_drop_or_duplicate_rows(
    spark, database, lower, upper, connections
):
    database.execute(
        spark, "INSERT INTO counts VALUES ('', 1), ('abc', 1), ('abcd', 1), (NULL, 1)"
    )
    partitioned_df = database.read_table(
        spark, "counts", Partitioning("LENGTH(label)", lower, upper, connections)
    )
    assert to_multiset(partitioned_df) == to_multiset(
        database.read_table(spark, "counts")
    )


def test_read_partitions_by_timestamp(spark, database):
    timestamps = [
        datetime(2019, 1, 1),
        datetime(2020, 3, 1),
        datetime(2020, 3, 2),
        datetime(2020, 3, 8, 2, 30),
    ]
    database.execute(spark, "CREATE TABLE records (pay_time TIMESTAMP)")
    database.execute(
        spark,
        "INSERT INTO records VALUES (NULL), "
        + ", ".join(f"('{ts}')" for ts in timestamps),
    )
    partitioning = Partitioning(
        "pay_time", datetime(2020, 3, 1), datetime(2020, 3, 4), connections=3
    )
    records_df = database.read_table(spark, "records", partitioning)
    assert to_multiset(
        records_df.select("pay_time", spark_partition_id())
    ) == to_multiset(zip([None, *timestamps], [0, 0, 0, 1, 2]))


def test_job_reads_from_jdbc_source(spark, database):
    varchar_columns = ", ".join(
        f"{name} VARCHAR(20)"
        for name in ("uuid", "name", "province", "city", "district")
    )
    database.execute(
        spark, f"CREATE TABLE courts ({varchar_columns}, update_time TIMESTAMP)"
    )
    for update_time in (
        datetime(2020, 2, 29, 23, 59, 59),
        datetime(2020, 3, 1, 23, 59, 59),
        datetime(2020, 3, 2),
    ):
        database.execute(
            spark,
            f"INSERT INTO courts VALUES ('c', '甲苑', '深圳', NULL, '', '{update_time}')",
        )
    result_df = dimensions.base_court_job_daily(
        spark, {"base_court": database.read_table(spark, "courts")}, run_date=NIGHT
    )
    assert to_multiset(result_df) == to_multiset(
        [("c", "甲苑", "广东省", None, "", "2020-03-01")]
    )


def test_cli_supports_partitioned_jdbc_read(spark, database, tmp_path):
    varchar_columns = ", ".join(
        f"{name} VARCHAR(20)"
        for name in ("uuid", "name", "province", "city", "district")
    )
    database.execute(
        spark,
        f"CREATE TABLE courts ({varchar_columns}, update_time TIMESTAMP, serial INTEGER)",
    )
    database.execute(
        spark,
        "INSERT INTO courts (uuid, serial) VALUES ('a', -5), ('b', 4), ('c', 99), ('d', NULL)",
    )
    source_args = f"--database {database.url} --database-table base_court=courts --split base_court=serial,0,9,3"
    main(f"run base_court_job_full {source_args} --output {tmp_path}/out".split())
    assert sorted(
        row.uuid for row in spark.read.parquet(f"{tmp_path}/out").collect()
    ) == list("abcd")


def test_full_load_overwrites_and_daily_load_appends(spark, database):
    target = DatabaseTarget(database)
    target.write("counts", results(spark, ("正常 ", 1), ("", 2)), Load.full(NIGHT))
    target.write("counts", results(spark, ("正常 ", 1)), Load.daily(NIGHT))
    assert to_multiset(database.read_table(spark, "counts")) == to_multiset(
        [("正常 ", 1), ("", 2), ("正常 ", 1)]
    )
    with pytest.raises(Exception, match="check constraint"):
        database.execute(spark, "INSERT INTO counts VALUES ('still forbidden', -1)")


def test_daily_rerun_replaces_rows_with_same_run_date(spark, database):
    database.execute(spark, "ALTER TABLE counts ADD COLUMN run_date DATE")
    for run_date, count in ((NIGHT, 1), (NEXT_NIGHT, 2), (NEXT_NIGHT, 3)):
        DatabaseTarget(database).write(
            "counts",
            results(spark, ("a", count), run_date=run_date),
            Load.daily(run_date),
        )
    assert to_multiset(database.read_table(spark, "counts")) == to_multiset(
        [("stale", 0, None), ("a", 1, NIGHT), ("a", 3, NEXT_NIGHT)]
    )


def test_resuming_daily_load_requires_run_date_column(spark, database):
    target = DatabaseTarget(database)
    assert not target.holds(spark, "counts", Load.full(NIGHT))
    with pytest.raises(ValueError, match="no run_date column"):
        target.holds(spark, "counts", Load.daily(NIGHT))
    database.execute(spark, "ALTER TABLE counts ADD COLUMN run_date DATE")
    assert not target.holds(spark, "counts", Load.daily(NIGHT))


def test_failed_delete_aborts_load(spark, database):
    database.execute(spark, "ALTER TABLE counts ADD UNIQUE (label)")
    database.execute(
        spark, "CREATE TABLE pins (label VARCHAR(20) REFERENCES counts (label))"
    )
    database.execute(spark, "INSERT INTO pins VALUES ('stale')")
    with pytest.raises(Exception, match="foreign key"):
        DatabaseTarget(database).write(
            "counts", results(spark, ("new", 1)), Load.full(NIGHT)
        )
    assert to_multiset(database.read_table(spark, "counts")) == to_multiset(STALE_ROWS)


def test_invalid_input_preserves_existing_rows(spark, database):
    df = results(spark, ("new", 1))
    with pytest.raises(ValueError, match="lacks the columns: surplus"):
        DatabaseTarget(database).write(
            "counts", df.withColumn("surplus", lit(1)), Load.full(NIGHT)
        )
    failing_df = df.withColumn(
        "label", raise_error("cannot be computed").cast("string")
    )
    with pytest.raises(Exception, match="cannot be computed"):
        DatabaseTarget(database).write("counts", failing_df, Load.full(NIGHT))
    assert to_multiset(database.read_table(spark, "counts")) == to_multiset(STALE_ROWS)


def test_write_does_not_create_missing_table(spark, database):
    with pytest.raises(Exception, match="does not exist"):
        DatabaseTarget(database).write(
            "absent", results(spark, ("new", 1)), Load.daily(NIGHT)
        )


def make_duplicating_target(database, inserts: int) -> DatabaseTarget:
    """Return a target that duplicates its first `inserts` appends, simulating executor loss right after a commit."""
    failures = iter(range(inserts))

    class RetryingDatabase(Database):
        def append(self, df, table, connections):
            super().append(
                df if next(failures, None) is None else df.union(df), table, connections
            )

    return DatabaseTarget(RetryingDatabase(database.url, database.properties))


def test_duplicate_append_raises_row_count_mismatch(spark, database):
    with pytest.raises(RowCountMismatchError, match="grew by 2 rows, but 1"):
        make_duplicating_target(database, inserts=1).write(
            "counts", results(spark, ("new", 1)), Load.daily(NIGHT)
        )


def test_full_load_recovers_from_duplicates_within_retry_limit(spark, database):
    make_duplicating_target(database, inserts=2).write(
        "counts", results(spark, ("new", 1)), Load.full(NIGHT)
    )
    assert to_multiset(database.read_table(spark, "counts")) == to_multiset(
        [("new", 1)]
    )
    with pytest.raises(RowCountMismatchError):
        make_duplicating_target(database, inserts=3).write(
            "counts", results(spark, ("new", 1)), Load.full(NIGHT)
        )


def test_builds_jdbc_urls_and_omits_passwords_from_repr():
    postgresql = Database.postgresql("db.example", "billing", "reader", "made-up")
    mysql = Database.mysql("db.example", "dashboards", "writer", "made-up", port=3307)
    assert postgresql.url == "jdbc:postgresql://db.example:5432/billing"
    assert mysql.url == "jdbc:mysql://db.example:3307/dashboards"
    assert (
        Database(mysql.url).connection_properties["rewriteBatchedStatements"] == "true"
    )
    assert "made-up" not in repr(postgresql) + repr(DatabaseTarget(mysql))
