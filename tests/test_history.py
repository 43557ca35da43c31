import datetime as dt

import pytest
from pyspark.sql import functions as F

from edge_rows import sales_df
from tillroll.operators import history, staging

UTC = dt.timezone.utc


def _table(spark, root):
    tx = sales_df(spark)
    history.initial_load(staging.filter_month(tx, 2025, 1), root, dt.datetime(2025, 2, 1, tzinfo=UTC))
    history.append_load(staging.filter_month(tx, 2025, 2), root, dt.datetime(2025, 3, 1, tzinfo=UTC))
    return tx


def test_initial_load_fails_when_table_exists(spark, scratch):
    root = f"{scratch}/h"
    tx = _table(spark, root)
    with pytest.raises(history.TableExists):
        history.initial_load(tx, root, dt.datetime(2025, 6, 1, tzinfo=UTC))


def test_as_of_time_before_first_commit_is_error(spark, scratch):
    root = f"{scratch}/h"
    _table(spark, root)
    with pytest.raises(history.NoVersionAtTime):
        history.read_as_of_time(spark, root, dt.datetime(2025, 1, 1, tzinfo=UTC))
    assert history.read_as_of_time(spark, root, dt.datetime(2025, 2, 15, tzinfo=UTC)).count() == 4


def test_unlogged_partition_is_invisible_and_rerun_appends(spark, scratch):
    root = f"{scratch}/h"
    tx = _table(spark, root)
    # data written without its log row, as a crashed load would leave it
    staging.filter_month(tx, 2025, 3).write.parquet(f"{root}/data/load_id=3")
    assert history.read_current(spark, root).count() == 5
    history.append_load(staging.filter_month(tx, 2025, 2), root, dt.datetime(2025, 4, 1, tzinfo=UTC))
    assert history.read_current(spark, root).count() == 6
    log = history.load_history(spark, root).collect()
    assert [r["load_id"] for r in log] == [1, 2, 3] and [r["row_count"] for r in log] == [4, 1, 1]


def test_add_column_rewrites_no_file(spark, scratch):
    root = f"{scratch}/h"
    _table(spark, root)
    before = {(r["file_path"], r["file_size"]) for r in history.data_files(spark, root).collect()}
    history.add_column(spark, root, "discount_pct", "double")
    after = {(r["file_path"], r["file_size"]) for r in history.data_files(spark, root).collect()}
    assert before == after
    cur = history.read_current(spark, root)
    assert "discount_pct" in cur.columns and cur.where(F.col("discount_pct").isNotNull()).count() == 0
    assert len(history.load_history(spark, root).collect()) == 2
