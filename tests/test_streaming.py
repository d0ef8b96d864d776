"""Streaming jobs end equal to the batch loads, with rows split over
several files and exact repeats arriving in a later file."""

import os
import random

import pyarrow.parquet as pq
import pytest

from starmart import DEFAULT_LOAD_TIME
from starmart.operators.loader import LoadContext
from starmart.plans import retail, sales
from starmart.sources.reader import read_sources
from starmart.sources.schemas import SOURCE_DDL
from starmart.streaming import facts
from starmart.streaming.batches import append_batch, stream_source

STREAMED = ("order_lines", "proceeding_violations", "shoppers")


@pytest.fixture(scope="module")
def split_folder(sf001):
    import tempfile

    folder = tempfile.mkdtemp(prefix="starmart-stream-", dir="/tmp")
    for f in os.listdir(sf001):
        if f.removesuffix(".parquet") not in STREAMED:
            os.symlink(os.path.join(sf001, f), os.path.join(folder, f))
    for t in STREAMED:
        table = pq.read_table(os.path.join(sf001, f"{t}.parquet"))
        order = list(range(table.num_rows))
        random.Random(5).shuffle(order)
        os.makedirs(os.path.join(folder, f"{t}.parquet"))
        for i in range(3):
            pq.write_table(table.take(order[i::3]), os.path.join(folder, f"{t}.parquet", f"part-{i}.parquet"))
        pq.write_table(table.take(order[: table.num_rows // 10]), os.path.join(folder, f"{t}.parquet", "part-9.parquet"))
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_streaming_sales_fact_equals_batch(spark, sf001, split_folder):
    assert _rows(facts.streaming_sales_fact(spark, split_folder, 1)) == _rows(sales.sales_fact(spark, sf001))


def test_streaming_customer_dimension(spark, sf001, split_folder):
    got = facts.streaming_customer_dimension(spark, split_folder, 1)
    want = retail.retail_dim_customer(spark, sf001)
    assert _rows(got.drop("customer_key", "load_time")) == _rows(want.drop("customer_key", "load_time"))
    keys = [r.customer_key for r in got.collect()]
    assert len(set(keys)) == len(keys) and min(keys) > 0


def test_streaming_sales_fact_resumes_after_a_stop(spark, sf001, scratch):
    from datetime import datetime

    src = read_sources(spark, sf001)
    ctx = LoadContext(spark, scratch, datetime(2025, 2, 1))
    sales.load_dim_product(ctx, src)
    sales.load_dim_territory(ctx, src)
    sales.load_dim_date(ctx, src)
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(os.path.join(inbox, "order_lines.parquet"))
    table = pq.read_table(os.path.join(sf001, "order_lines.parquet"))
    half = table.num_rows // 2

    def run():
        lines = stream_source(spark, inbox, "order_lines", SOURCE_DDL["order_lines"], 1)
        facts.stream_sales_fact(ctx, src, lines, os.path.join(scratch, "out"), os.path.join(scratch, "cp"))

    pq.write_table(table.slice(0, half), os.path.join(inbox, "order_lines.parquet", "part-0.parquet"))
    run()
    # After the stop: the rest of the lines, and repeats of lines already counted.
    pq.write_table(table.slice(half), os.path.join(inbox, "order_lines.parquet", "part-1.parquet"))
    pq.write_table(table.slice(0, half // 3), os.path.join(inbox, "order_lines.parquet", "part-2.parquet"))
    run()
    got = facts.read_sales_fact(spark, os.path.join(scratch, "out"))
    assert _rows(got) == _rows(sales.sales_fact(spark, sf001))


def _start_inspections(spark, src, ctx, inbox, scratch):
    violations = stream_source(spark, inbox, "proceeding_violations", SOURCE_DDL["proceeding_violations"], 2)
    paths = [os.path.join(scratch, p) for p in ("out", "seen", "cp")]
    facts.stream_inspections_fact(ctx, src, violations, *paths)


def _start_sales(spark, src, ctx, inbox, scratch):
    lines = stream_source(spark, inbox, "order_lines", SOURCE_DDL["order_lines"], 2)
    facts.stream_sales_fact(ctx, src, lines, os.path.join(scratch, "out"), os.path.join(scratch, "cp"))


def _start_customers(spark, src, ctx, inbox, scratch):
    shoppers = stream_source(spark, inbox, "shoppers", SOURCE_DDL["shoppers"], 2)
    facts.stream_customer_dimension(shoppers, os.path.join(scratch, "out"), os.path.join(scratch, "cp"))


@pytest.fixture(scope="module")
def header_files(sf001):
    """Order headers in three files that follow no order, so that many come after their lines."""
    table = pq.read_table(os.path.join(sf001, "order_headers.parquet"))
    order = list(range(table.num_rows))
    random.Random(8).shuffle(order)
    return [table.take(order[i::3]) for i in range(3)]


def test_streaming_retail_fact_resumes_and_equals_batch(spark, sf001, split_folder, header_files, scratch):
    ctx = LoadContext(spark, scratch, DEFAULT_LOAD_TIME)
    src = read_sources(spark, sf001)
    retail.load_dim_product(ctx, src)
    retail.load_dim_customer(ctx, src)
    os.makedirs(f"{scratch}/in/order_headers.parquet")

    def run():
        headers = stream_source(spark, f"{scratch}/in", "order_headers", SOURCE_DDL["order_headers"], 1)
        lines = stream_source(spark, split_folder, "order_lines", SOURCE_DDL["order_lines"], 1)
        return facts.stream_retail_fact(ctx, headers, lines, f"{scratch}/out", f"{scratch}/seen", f"{scratch}/progress")

    for i, part in enumerate(header_files):
        pq.write_table(part, f"{scratch}/in/order_headers.parquet/part-{i}.parquet")
        if i != 1:  # the first run ends before most headers are there; the second goes on from it
            assert not run().lastProgress["stateOperators"]  # waiting rows are stored, not held in memory
    streamed, loaded = facts.read_retail_fact(spark, f"{scratch}/out"), retail.retail_fact(spark, sf001)
    assert sorted(map(str, streamed.collect())) == sorted(map(str, loaded.collect()))  # as text: some years are null
