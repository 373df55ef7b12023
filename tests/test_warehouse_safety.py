"""Whole messages only, tables that survive a failed write, dumps in many files, long chains."""

import os

import pytest
from pyspark.sql import functions as F

from tests.batches import message_frame
from tests.helpers import bag
from walletflow.operators.insights import device_sharing_summary, shared_device_components
from walletflow.operators.transform import checked_messages
from walletflow.operators.upsert import merge_facts
from walletflow.plans import jobs
from walletflow.schemas import FACT_NAMES
from walletflow.sources.warehouse import Warehouse

GOOD = '"transaction_id":"t","transaction_type":"P","amount":1,"currency":"USD","status":"S","transaction_time":"2024-01-01T00:00:00"'


@pytest.mark.parametrize("value, reasons", [
    (f'{{"user_id":1,{GOOD}}}', []),
    (f' {{"user_id":1,{GOOD}}} \n', []),
    (f'{{"user_id":1,{GOOD}}} junk', ["unreadable"]),
    (f'{{"user_id":1,{GOOD}}}{{}}', ["unreadable"]),
    (f'{{"user_id":1,{GOOD}}},{{}}', ["unreadable"]),
    (f'{{"user_id":{10**20},{GOOD}}}', ["overflow:user_id"]),
    (f'{{"user_id":{"9" * 40},{GOOD}}}', ["overflow:user_id"]),
    (f'{{"user_id":null,{GOOD}}}', ["missing:user_id"]),
    (f'{{"user_id":"1",{GOOD}}}', ["unreadable"]),
])
def test_one_whole_object_a_message(spark, value, reasons):
    assert checked_messages(message_frame(spark, [value.encode()])).first()["reasons"] == reasons


def test_failed_write_keeps_the_old_rows(spark, sf001):
    wh = Warehouse.working_copy(spark, sf001, "failing")
    before = bag(wh.facts().collect())
    broken = wh.facts().withColumn("currency", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        wh.replace("fact_transactions", broken)
    assert bag(wh.facts().collect()) == before
    wh.replace("fact_transactions", wh.facts().limit(3))
    assert wh.facts().count() == 3


def test_streams_read_a_dump_of_many_files(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name.startswith(("fact_", "dim_time")):
            os.symlink(f"{sf001}/{name}", f"{tmp_path}/{name}")
    spark.read.parquet(f"{sf001}/txn_messages.parquet").repartition(3).write.parquet(f"{tmp_path}/txn_messages.parquet")
    one, many = (jobs.incremental_etl(spark, str(d)).drop("etl_updated_at").collect() for d in (sf001, tmp_path))
    assert bag(one) == bag(many)


def test_small_batch_leaves_the_stored_table_unshuffled(spark, sf001):
    stored = jobs.facts(spark, sf001)
    batch = stored.limit(2).withColumns({"offset": F.lit(1), "partition": F.lit(0)}).checkpoint()
    plan = merge_facts(stored, batch)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert bag(merge_facts(stored, batch).collect()) == bag(stored.select(*FACT_NAMES).collect())


def test_long_chain_of_accounts_is_one_component(spark):
    links = spark.range(1, 2001).selectExpr("inline(array(struct(id AS user_id, id AS d), struct(id + 1 AS user_id, id AS d)))")
    found = shared_device_components(links.select("user_id", F.col("d").cast("string").alias("device_id")))
    assert found.groupBy("component_id", "component_size").count().collect() == [(1, 2001, 2001)]


def test_devices_are_ranked_by_accounts(spark):
    rows = [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 2), ("", 3), (None, 4)]
    found = device_sharing_summary(spark.createDataFrame(rows, "device_id string, user_id int")).collect()
    assert found == [(1, "b", 2, 3), (1, "a", 2, 2), (3, "", 1, 1)]


def test_load_outcome_names_the_first_bad_message(spark, sf001):
    row = jobs.load_outcome(spark, sf001).collect()
    bad = jobs.constraint_violations(spark, sf001).orderBy("offset", "partition", "reason").collect()
    assert [(r["outcome"], r["rows_loaded"], r["error_partition"], r["error_offset"]) for r in row] == [
        ("failed", 0, bad[0]["partition"], bad[0]["offset"])]
