"""Streams end at the batch result, across restarts, replays and repeated input."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import scale_root
from ledgerline.functions.forms import NO_SUCH_ID
from ledgerline.operators import settlement
from ledgerline.operators.cleansing import clean_invoice_forms
from ledgerline.operators.common import high_water_mark
from ledgerline.operators.upserts import apply_posts
from ledgerline.settings import DEFAULT_SETTINGS
from ledgerline.sources.tables import read_table, schema_of
from ledgerline.streaming import forms as form_stream
from ledgerline.streaming import orders as order_stream
from ledgerline.streaming import settlements as settle_stream
from ledgerline.streaming.state import VersionedState


def write_parts(df, order_col, parts, folder, repeat_first_in_last=False):
    """Split ``df`` by ``order_col`` into ``parts`` Parquet files, written one after another."""
    os.makedirs(folder, exist_ok=True)
    pdf = df.orderBy(order_col).toPandas()
    base = pa.Schema.from_pandas(pdf, preserve_index=False)
    schema = pa.schema([pa.field(f.name, pa.timestamp("us", tz="UTC")) if pa.types.is_timestamp(f.type) else f
                        for f in base])
    size = -(-len(pdf) // parts)
    chunks = [pdf.iloc[i * size:(i + 1) * size] for i in range(parts)]
    if repeat_first_in_last:
        chunks[-1] = chunks[-1]._append(chunks[0].head(50))
    for i, chunk in enumerate(chunks):
        table = pa.Table.from_pandas(chunk, preserve_index=False)
        table = table.cast(schema)
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def rows(df, key):
    return sorted(tuple(r) for r in df.select(*key).collect())


def test_settlement_stream_restart_replay_and_repeats(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    events = read_table(spark, root, "order_events")
    invoices = read_table(spark, root, "invoices")
    clients = read_table(spark, root, "billing_clients")
    source = os.path.join(scratch, "events")
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    write_parts(events, "received_ts", 4, source, repeat_first_in_last=True)
    all_files = sorted(os.listdir(source))
    hidden = os.path.join(scratch, "later")
    os.makedirs(hidden)
    for name in all_files[2:]:
        os.rename(os.path.join(source, name), os.path.join(hidden, name))

    stream = settle_stream.order_event_stream(spark, source, files_per_batch=1)
    settle_stream.start_settlement_stream(stream, invoices, clients, DEFAULT_SETTINGS, state, checkpoint).awaitTermination()
    first_part = settle_stream.settled_so_far(spark, state).count()
    for name in all_files[2:]:
        os.rename(os.path.join(hidden, name), os.path.join(source, name))
    stream = settle_stream.order_event_stream(spark, source, files_per_batch=1)
    settle_stream.start_settlement_stream(stream, invoices, clients, DEFAULT_SETTINGS, state, checkpoint).awaitTermination()

    got = settle_stream.settled_so_far(spark, state)
    expected = settlement.settlements(invoices, events, settlement.ARRIVAL_ORDER)
    key = ["invoice_id", "order_id", "date_paid", "method_id"]
    settled_count = got.count()
    assert 0 < first_part < settled_count
    assert rows(got, key) == rows(expected, key)
    assert got.groupBy("invoice_id").count().where("count > 1").count() == 0

    store = VersionedState(spark, state)
    last_batch = store.latest("invoices", 1 << 62)[0]
    paid = store.read("invoices", last_batch)
    assert paid.where(F.col("status_id") == 2).count() == invoices.where(F.col("status_id") == 2).count() + settled_count
    outbox = store.read_all("outbox", store.read("outbox", last_batch).schema)
    assert outbox.groupBy("invoice_id").count().where("count <> 2").count() == 0

    handler = settle_stream.SettlementBatches(spark, invoices, clients, DEFAULT_SETTINGS, store)
    replayed = spark.read.schema(schema_of("order_events")).parquet(os.path.join(source, all_files[-1]))
    before = rows(store.read("settlements", last_batch), key)
    handler(replayed, last_batch)
    assert rows(store.read("settlements", last_batch), key) == before

    daily = settle_stream.daily_totals(spark, state)
    assert daily.agg(F.sum("settled_invoices")).first()[0] == settled_count

    completed = settlement.complete_orders(events).where("invoice_only")
    assert rows(settle_stream.completed_orders(spark, state), ["order_id"]) == rows(completed, ["order_id"]) != []
    log = spark.read.parquet(store.log_path).withColumn("file", F.input_file_name())
    assert log.where(F.col("batch_id") == 0).select("file").distinct().count() == 1


def test_order_completion_stream_equals_batch(spark, data_dir, scratch):
    root = scale_root(data_dir, "odd")
    events = read_table(spark, root, "order_events")
    source = os.path.join(scratch, "events")
    write_parts(events, "received_ts", 3, source, repeat_first_in_last=True)
    stream = settle_stream.order_event_stream(spark, source, files_per_batch=1)
    output = os.path.join(scratch, "changes")
    order_stream.start_order_completion(stream, output, os.path.join(scratch, "checkpoint")).awaitTermination()
    got = order_stream.current_completion(spark.read.parquet(output))
    expected = settlement.complete_orders(events)
    key = ["order_id", "invoice_only", "order_status_after"]
    assert rows(got, key) == rows(expected, key)


def test_form_stream_equals_batch_ingest(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    invoices = read_table(spark, root, "invoices")
    forms = read_table(spark, root, "invoice_forms")
    source = os.path.join(scratch, "forms")
    write_parts(forms, "post_id", 3, source, repeat_first_in_last=True)
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    stream = form_stream.form_post_stream(spark, source, files_per_batch=1)
    form_stream.start_form_ingest(stream, invoices, state, checkpoint).awaitTermination()
    got = form_stream.current_invoices(spark, state, invoices)
    expected, _, _ = apply_posts(invoices, clean_invoice_forms(forms), high_water_mark(invoices))
    assert rows(got, invoices.columns) == rows(expected, invoices.columns)


def test_incremental_settlement_mode_matches_full_rewrite(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    events = read_table(spark, root, "order_events")
    invoices = read_table(spark, root, "invoices")
    clients = read_table(spark, root, "billing_clients")
    source = os.path.join(scratch, "events")
    write_parts(events, "received_ts", 3, source, repeat_first_in_last=True)
    results = {}
    for rewrite in (True, False):
        state = os.path.join(scratch, f"state-{rewrite}")
        stream = settle_stream.order_event_stream(spark, source, files_per_batch=1)
        settle_stream.start_settlement_stream(stream, invoices, clients, DEFAULT_SETTINGS, state,
                                              os.path.join(scratch, f"checkpoint-{rewrite}"),
                                              rewrite_invoices=rewrite).awaitTermination()
        results[rewrite] = (rows(settle_stream.settled_so_far(spark, state), ["invoice_id", "order_id", "date_paid", "method_id"]),
                            rows(settle_stream.current_invoices(spark, state, invoices), invoices.columns),
                            rows(settle_stream.daily_totals(spark, state), ["settle_date", "settled_invoices", "settled_amount"]))
    assert results[True] == results[False]


def test_incremental_form_stream_matches_batch_ingest(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    invoices = read_table(spark, root, "invoices")
    forms = read_table(spark, root, "invoice_forms")
    source = os.path.join(scratch, "forms")
    write_parts(forms, "post_id", 3, source, repeat_first_in_last=True)
    state, checkpoint = os.path.join(scratch, "state"), os.path.join(scratch, "checkpoint")
    stream = form_stream.form_post_stream(spark, source, files_per_batch=1)
    form_stream.start_form_ingest(stream, invoices, state, checkpoint, rewrite_invoices=False).awaitTermination()
    got = form_stream.current_invoices(spark, state, invoices)
    expected, _, _ = apply_posts(invoices, clean_invoice_forms(forms), high_water_mark(invoices))
    assert rows(got, invoices.columns) == rows(expected, invoices.columns)
    assert not os.path.exists(os.path.join(state, "invoices"))


@pytest.mark.parametrize("rewrite", [True, False])
def test_posts_delivered_out_of_order_give_the_batch_result(spark, data_dir, scratch, rewrite):
    root = os.path.join(data_dir, "sf0.001")
    invoices = read_table(spark, root, "invoices")
    forms = read_table(spark, root, "invoice_forms")
    handler = form_stream.FormBatches(spark, invoices, VersionedState(spark, os.path.join(scratch, "state")), rewrite)
    # The second third of the posts arrives first, the first third last, and some arrive twice.
    for batch, part in enumerate(("post_id % 3 = 1 and post_id > 40", "post_id % 3 = 2", "post_id % 3 <> 2 or post_id < 20")):
        handler(forms.where(part), batch)
    got = form_stream.current_invoices(spark, os.path.join(scratch, "state"), invoices)
    expected, _, rejected = apply_posts(invoices, clean_invoice_forms(forms, NO_SUCH_ID), high_water_mark(invoices))
    assert rows(got, invoices.columns) == rows(expected, invoices.columns)
    quarantine = handler.state.read_all("quarantine", rejected.schema)
    assert rows(quarantine.distinct(), ["post_id"]) == rows(rejected, ["post_id"]) != []
    assert quarantine.distinct().count() == quarantine.select("post_id").distinct().count()


def test_old_versions_are_removed_and_the_last_batch_can_be_replayed(spark, scratch):
    table = spark.range(5).withColumn("name", F.lit("a"))
    earlier = VersionedState(spark, scratch)
    earlier.write(table, "t", 0)
    earlier.commit({"t": 0}, 0)
    store = VersionedState(spark, scratch)
    for batch in range(1, 12):
        found = store.latest("t", batch)
        store.write(store.read("t", found[0]).withColumn("name", F.concat("name", F.lit("b"))), "t", batch)
        store.commit({"t": 0}, batch)
        store.forget_older("t", batch)
        # What another run wrote stays, then the newest version and the one a replay starts from.
        assert sorted(os.listdir(os.path.join(scratch, "t"))) == sorted({"batch=0", f"batch={batch - 1}", f"batch={batch}"})
    replayed = store.read("t", store.latest("t", 11)[0]).withColumn("name", F.concat("name", F.lit("b")))
    assert rows(replayed, ["id", "name"]) == rows(store.read("t", 11), ["id", "name"])
