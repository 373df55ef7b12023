"""Streams that rewrite touched dates only, archive raw messages and resume where they stopped."""

import datetime as dt
import os

import pytest

from tests.batches import fresh_warehouse, message_frame
from tests.helpers import bag, diff
from walletflow.operators import reports
from walletflow.plans import jobs, loading
from walletflow.sources.warehouse import Warehouse


def put(spark, folder, name, records, **place):
    message_frame(spark, records, **place).coalesce(1).write.parquet(f"{folder}/{name}")


def files_of(wh, table):
    """Every file of a date-split table with its time of change, by date."""
    found = {}
    for path, _, names in os.walk(f"{wh.location}/{table}"):
        if "date=" in path:
            found.setdefault(path.rsplit("date=", 1)[1], {}).update({n: os.stat(f"{path}/{n}").st_mtime_ns for n in names})
    return found


def expected_report(spark, tmp_path, folder):
    batch = fresh_warehouse(spark, tmp_path)
    loading.quarantine_load(batch, spark.read.parquet(f"{folder}/*"), dt.datetime(2026, 12, 1))
    return reports.daily_transaction_volume(batch.facts()).collect()


def test_a_load_from_the_archive_equals_one_from_the_topic(spark, sf001, tmp_path):
    archive = jobs.topic_archive(spark, sf001).filter("topic = 'wallet.transactions'")
    wh = Warehouse.working_copy(spark, sf001, "from-archive")
    loading.quarantine_load(wh, archive, jobs.RUN_TIME)
    assert bag(wh.facts().collect()) == bag(jobs.etl_quarantine_load(spark, sf001).collect())


def batches_of(spark, state):
    """The micro-batches that the stream of ``state`` has finished."""
    return [n for n in os.listdir(f"{Warehouse.named(spark, '', state).location}-progress/commits") if n.isdigit()]


@pytest.fixture(scope="module")
def in_files(spark, sf001, tmp_path_factory):
    """The tables of ``sf001`` with both topics in four files each."""
    folder = tmp_path_factory.mktemp("in_files")
    for name in os.listdir(sf001):
        if name.endswith("_messages.parquet"):
            spark.read.parquet(f"{sf001}/{name}").repartition(4).write.parquet(f"{folder}/{name}")
        else:
            os.symlink(f"{sf001}/{name}", f"{folder}/{name}")
    return str(folder)


WAITING = ["activity_stream_ingest", "incremental_etl", "streaming_daily_volume", "streaming_daily_volume_by_date",
           "streaming_user_summary", "streaming_flag_alerts", "topic_archive"]


@pytest.mark.parametrize("name", WAITING)
def test_waiting_files_are_loaded_at_once(spark, sf001, in_files, name):
    state = f"{name}_{os.getpid()}"
    got, want = getattr(jobs, name)(spark, in_files, state), getattr(jobs, name)(spark, sf001)
    assert bag(got.drop("etl_updated_at").collect()) == bag(want.drop("etl_updated_at").collect())
    assert batches_of(spark, state) == ["0"]
