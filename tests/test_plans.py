"""Physical plan properties: pushed filters, pruned scans, join strategies."""

from tillroll.operators import aggregates as agg
from tillroll.operators import joins, staging
from tillroll.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_is_pushed_to_the_scan(spark, sf001):
    p = plan(staging.filter_month(tables.transactions(spark, sf001), 2025, 4))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in p
    assert "LessThan(timestamp," in p


def test_flagship_reads_only_needed_columns_and_pushes_status(spark, sf001):
    tx = tables.transactions(spark, sf001)
    p = plan(agg.revenue_by_category_country(tx))
    assert "ReadSchema: struct<category:string,amount:double,status:string,country:string>" in p
    assert "EqualTo(status,completed)" in p
    assert "HashAggregate" in p and "partial_sum" in p


def test_small_catalogue_is_broadcast(spark, sf001):
    p = plan(agg.product_revenue(tables.transactions(spark, sf001), tables.products(spark, sf001)))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_catalogue_above_the_byte_threshold_is_shuffled(spark, sf001):
    tx = tables.transactions(spark, sf001)
    prods = tables.products(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        p = plan(joins.enrich_broadcast(tx, prods, ("product_name",)))
        assert "SortMergeJoin" in p or "ShuffledHashJoin" in p
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sort_merge_variant_uses_shuffle_join(spark, sf001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(joins.enrich_sort_merge(tables.transactions(spark, sf001), tables.products(spark, sf001)))
        assert "SortMergeJoin" in p
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_dimension_pre_aggregates_sales_before_join(spark, sf001):
    c = staging.stg_customers(tables.customers(spark, sf001))
    t = staging.stg_transactions(tables.transactions(spark, sf001))
    p = spark_plan = agg.dim_customers(c, t)._jdf.queryExecution().optimizedPlan().toString()
    join_at = p.index("Join LeftOuter")
    assert "Aggregate [customer_id" in p[join_at:]
    assert spark_plan


def test_as_of_version_read_prunes_load_partitions(spark, scratch):
    import datetime as dt

    from edge_rows import sales_df
    from tillroll.operators import history

    tx = sales_df(spark)
    root = f"{scratch}/h"
    utc = dt.timezone.utc
    history.initial_load(staging.filter_month(tx, 2025, 1), root, dt.datetime(2025, 2, 1, tzinfo=utc))
    history.append_load(staging.filter_month(tx, 2025, 2), root, dt.datetime(2025, 3, 1, tzinfo=utc))
    history.append_load(staging.filter_month(tx, 2025, 3), root, dt.datetime(2025, 4, 1, tzinfo=utc))
    df = history.read_as_of_version(spark, root, 2)
    p = plan(df)
    assert "PartitionFilters: [" in p and "load_id" in p.split("PartitionFilters: [")[1].split("]")[0]
    assert df.count() == 5
