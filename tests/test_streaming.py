"""Streaming loads: stopping and restarting gives the batch result."""

import datetime as dt
import os

import pyarrow.parquet as pq

from tests.batches import fresh_warehouse, message_frame
from tests.helpers import bag, diff
from walletflow.schemas import FACT_NAMES


def write_batches(spark, folder, batches):
    """One dump file per batch, in arrival order."""
    offset = 0
    for i, records in enumerate(batches):
        frame = message_frame(spark, records, start_offset=offset)
        frame.coalesce(1).write.parquet(os.path.join(folder, f"part-{i:03d}"))
        offset += len(records)
    return offset


def facts_without_stamp(wh):
    return [tuple(r[n] for n in FACT_NAMES if n != "etl_updated_at") for r in wh.facts().collect()]


def test_streamed_reports_equal_batch_reports(spark, data_root):
    from walletflow.operators import reports
    from walletflow.plans import jobs
    d = os.path.join(data_root, "sf0.001")
    assert bag(jobs.streaming_daily_volume(spark, d).collect()) == bag(jobs.messages_to_daily_volume(spark, d).collect())
    batch_facts = jobs.etl_quarantine_load(spark, d)
    expected = reports.user_transaction_summary(batch_facts).collect()
    assert bag(jobs.streaming_user_summary(spark, d).collect()) == bag(expected)
    assert bag(r[:14] for r in jobs.incremental_etl(spark, d).collect()) == bag(r[:14] for r in batch_facts.collect())
