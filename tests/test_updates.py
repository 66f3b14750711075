"""Tests for batch tables and for how jobs and streams handle crashes, replays and out-of-order data."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from firmweave import sizing
from firmweave.cli import main
from firmweave.jobs import accepts_option, all_jobs
from firmweave.operators.frames import create_local_dataframe
from firmweave.plans.fusion import COMPANY_FIELDS
from firmweave.plans.stored_fusion import FusedTable
from firmweave.plans.updates import apply_source_updates, incremental_fusion
from firmweave.sources import record_store
from firmweave.sources.batch_tables import AppendTable, KeyedTable
from firmweave.sources.catalog import SOCIAL
from firmweave.sources.feeds import (
    STACKED_KEY,
    read_feeds,
    stack_messages,
    stack_records,
    usable_messages,
)
from firmweave.sources.record_store import RecordStore
from firmweave.sources.tables import SourceTables, read_source
from firmweave.streaming import runner
from firmweave.streaming.confirmations import stream_phone_confirmations
from firmweave.streaming.current import stream_latest_records
from firmweave.streaming.ingest import IngestedTables, stream_export_ingest
from tests.conftest import new_session
from tests.metrics import counted_shuffles, measured_tasks
from tests.tables import (
    generate_edge_case_rows,
    to_multiset,
    to_csv_text,
    make_delivery,
    make_message,
    write_tables,
)

STREAMING_JOBS = [
    name for name, job in all_jobs().items() if accepts_option(job, "every")
]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_after_write(monkeypatch: pytest.MonkeyPatch, write_number: int) -> None:
    """Patch `AppendTable.append` to raise `SimulatedCrash` right after the n-th batch directory is written."""
    original_append = AppendTable.append
    write_counter = count(1)

    def append_and_crash(*args):
        written_df = original_append(*args)
        if next(write_counter) == write_number:
            raise SimulatedCrash("simulated stop")
        return written_df

    monkeypatch.setattr(AppendTable, "append", append_and_crash)


def test_append_table_overwrites_replayed_batch_and_ignores_uncommitted_batch(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    for batch_id, row_count in ((0, 2), (10, 5), (10, 1), (11, 7)):
        table.append(batch_id, spark.range(row_count))
    (tmp_path / "batch=11" / "_SUCCESS").unlink()
    assert to_multiset(table.read()) == {(0,): 2, (1,): 1}
    assert table.read(before=10).count() == 2


def test_keyed_table_replaces_rows_by_key_and_compacts_changes(any_spark, tmp_path):
    def make_df(values_by_key: dict[str | None, list[int]]):
        return create_local_dataframe(
            any_spark,
            [(key, v) for key, values in values_by_key.items() for v in values],
            "k string, v int",
        )

    table = KeyedTable(
        any_spark, str(tmp_path), "k string, v int", ["k"], max_changes=2
    )
    state = {"a": [1, 1], "b": [2], "c": [3], None: [4, 4]}
    table.load(0, make_df(state))
    for batch_id, change in enumerate(
        [{"a": [5]}, {"a": [], "d": [6, 7]}, {"b": []}, {"a": [8], "d": [9]}, {}], 1
    ):
        for _ in range(2):
            table.replace(
                batch_id, make_df(change), touched=make_df(dict.fromkeys(change, [0]))
            )
        state |= change
        assert to_multiset(table.read()) == to_multiset(make_df(state))
    assert sorted(
        batch_dir.name for batch_dir in (tmp_path / "snapshots").iterdir()
    ) == ["batch=2", "batch=4"]


def test_reading_multiple_batches_scans_changes_once(spark, tmp_path):
    def make_df(*rows: tuple):
        return create_local_dataframe(spark, rows, "k string, v int")

    table = KeyedTable(spark, str(tmp_path), "k string, v int", ["k"])
    table.replace(
        1,
        make_df(("kept", None), ("kept", None), ("changed", 1), ("gone", 1), (None, 1)),
    )
    table.replace(2, make_df(("changed", 2)), touched=make_df(("gone", 0)))
    with measured_tasks(spark) as tasks:
        assert to_multiset(table.read()) == {("kept", None): 2, ("changed", 2): 1}
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) <= 7


def test_first_batch_reads_messages_once(spark, tables, tmp_path):
    feed = [
        make_message(1, 0, domain="a.test"),
        *[make_message(2, 1, domain="a.test", name="Newer")] * 2,
        make_message(3, 2),
    ]
    data_dir = tables(
        social=[{"domain": "a.test"}, {"name": "No domain"}], social_updates=feed
    )
    store = RecordStore(
        spark, str(tmp_path / "records"), SOCIAL.schema, SOCIAL.record_key
    )
    store.load(read_source(spark, data_dir, SOCIAL))
    with measured_tasks(spark) as tasks:
        store.merge(1, usable_messages(SOCIAL, read_feeds(spark, data_dir)[SOCIAL]))
    assert to_multiset(store.read(), "domain", "name") == {
        ("a.test", "Newer"): 1,
        (None, "No domain"): 1,
    }
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) == len(feed)


def test_read_unchanged_returns_latest_rows_not_replaced_by_batch(any_spark, tmp_path):
    def make_df(*rows: tuple):
        return create_local_dataframe(any_spark, rows, "d string, k string, v int")

    table = KeyedTable(
        any_spark, str(tmp_path), "d string, k string, v int", ["d", "k"]
    )
    retained_rows = [("a", None, 0)] * 9 + [("a", "kept", 0)] * 2
    table.load(
        0,
        make_df(
            *retained_rows,
            ("a", "changed", 0),
            ("a", "gone", 0),
            ("a", "replaced", 0),
            ("b", "other", 0),
        ),
    )
    table.replace(
        1,
        make_df(("a", "changed", 1), ("a", "replaced", 1)),
        touched=make_df(("a", "gone", 1)),
    )
    replaced_df = table.replace(2, make_df(("a", "replaced", 2), ("a", "new", 2)))
    unchanged_df = table.read_unchanged(
        2, replaced_df, only=replaced_df.select("d").distinct()
    )
    assert to_multiset(unchanged_df) == to_multiset(
        make_df(*retained_rows, ("a", "changed", 1))
    )


def test_long_run_limits_batch_directories_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    def write_batch(table: KeyedTable, batch_id: int) -> None:
        table.replace(
            batch_id,
            create_local_dataframe(spark, [(batch_id % 7, batch_id)], "k int, v int"),
        )

    def get_batch_dirs(subdir: str) -> set[Path]:
        return set(tmp_path.glob(f"{subdir}/batch=*"))

    first_run, second_run = (
        KeyedTable(spark, str(tmp_path), "k int, v int", ["k"], max_changes=5)
        for _ in range(2)
    )
    for batch_id in range(50):
        write_batch(first_run, batch_id)
        assert len(get_batch_dirs("snapshots")) <= 2
        assert len(get_batch_dirs("changes")) <= 2 * 5
    crash_after_write(monkeypatch, 1)
    with pytest.raises(SimulatedCrash):
        write_batch(first_run, 50)

    dirs_after_crash = get_batch_dirs("*")
    for batch_id in range(50, 62):
        write_batch(second_run, batch_id)
    assert to_multiset(second_run.read()) == {
        (batch_id % 7, batch_id): 1 for batch_id in range(55, 62)
    }
    assert dirs_after_crash < get_batch_dirs("*")


def test_merge_is_idempotent(spark, tables, tmp_path):
    data_dir = tables(**generate_edge_case_rows(seed=3))
    messages_df = usable_messages(SOCIAL, read_feeds(spark, data_dir)[SOCIAL])
    store = RecordStore(
        spark, str(tmp_path / "records"), SOCIAL.schema, SOCIAL.record_key
    )
    store.load(read_source(spark, data_dir, SOCIAL))
    assert store.merge(1, messages_df).count() > 0
    rows_after_first_merge = to_multiset(store.read())
    assert store.merge(2, messages_df).count() == 0
    assert to_multiset(store.read()) == rows_after_first_merge


def test_updates_from_lagging_feed_are_applied(spark, tables, tmp_path):
    data_dir = tables(
        social_updates=[make_message(1, 100, domain="a.test")],
        website_updates=[make_message(1, 1, root_domain="b.test")],
    )
    apply_source_updates(spark, data_dir, str(tmp_path), batches=1)
    tables(
        listing_updates=[make_message(1, 0, domain="c.test", address="1")],
        website_updates=[make_message(2, 2, root_domain="d.test")],
    )
    current_df = apply_source_updates(spark, data_dir, str(tmp_path), batches=2)
    assert sorted(row.domain for row in current_df.collect()) == [
        "a.test",
        "b.test",
        "c.test",
        "d.test",
    ]


def test_overwritten_feed_file_is_reprocessed(spark, tables, tmp_path):
    first = make_message(1, 9, domain="a.test")
    second = make_message(2, 1, domain="b.test")
    data_dir = tables(social_updates=[first])
    apply_source_updates(spark, data_dir, str(tmp_path), batches=1)
    staging_dir = write_tables(tmp_path / "longer", social_updates=[first, second])
    feed_file = "social_updates.parquet/000.parquet"
    Path(data_dir, feed_file).write_bytes(Path(staging_dir, feed_file).read_bytes())
    assert apply_source_updates(spark, data_dir, str(tmp_path), batches=1).count() == 2


@pytest.mark.parametrize(
    "name",
    [
        "apply_source_updates",
        "incremental_fusion",
        "stream_check_against_fused",
        "stream_shared_domains",
    ],
)
def test_batch_shuffle_size_does_not_grow_with_store_size(
    spark, tmp_path, monkeypatch, name
):
    # These settings prevent the large store from being broadcast.
    settings = {
        sizing.SMALL_INPUT_BYTES.setting: 20_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    session = new_session(spark, settings | {"spark.sql.shuffle.partitions": 2})
    job = all_jobs()[name]
    shuffle_sizes = []
    # `temporary_tables` wraps every batch and nothing else, so patching it measures shuffles per batch.
    for module in (record_store, runner):
        monkeypatch.setattr(
            module, "temporary_tables", partial(counted_shuffles, costs=shuffle_sizes)
        )

    def measure_single_update_shuffle(store_size: int) -> int:
        base_dir = tmp_path / str(store_size)
        records = [
            {"domain": f"firm{n}.test", "address": "1"} for n in range(store_size)
        ]
        history = [
            make_message(update_id, 0, **record)
            for update_id, record in enumerate(records)
        ]
        write_tables(base_dir, social=records, listing=records)
        data_dir = write_tables(
            base_dir, social_updates=history, listing_updates=history
        )
        job(session, data_dir, f"{base_dir}/out")
        new_messages = [make_message(store_size, 1, domain="firm7.test", address="2")]
        write_tables(
            base_dir, social_updates=new_messages, listing_updates=new_messages
        )
        job(session, data_dir, f"{base_dir}/out")
        return shuffle_sizes[-1]

    assert (
        measure_single_update_shuffle(20_000) < measure_single_update_shuffle(20) + 50
    )


def test_revise_scans_stored_records_only_to_sample_and_filter(spark, tables, tmp_path):
    settings = {
        sizing.SMALL_INPUT_BYTES.setting: 0,
        sizing.BLOOM_FILTER_RATIO.setting: 0,
    }
    session = new_session(spark, settings)
    records = [{"domain": f"firm{n}.test", "address": "1"} for n in range(2000)]
    data_dir = tables(
        social=records,
        listing=records,
        listing_updates=[make_message(1, 0, domain="firm7.test", address="2")],
    )
    initial_df = stack_records(SourceTables.read(session, data_dir), *COMPANY_FIELDS)
    store = RecordStore(
        session,
        f"{tmp_path}/records",
        initial_df.schema.toNullable().toDDL(),
        STACKED_KEY,
    )
    store.load(initial_df)
    changes_df = store.merge(
        1, stack_messages(read_feeds(session, data_dir), *COMPANY_FIELDS)
    )
    fused_table = FusedTable(session, str(tmp_path))
    with measured_tasks(session) as tasks:
        fused_table.revise(1, changes_df, store)
    assert to_multiset(fused_table.read(), "domain") == {("firm7.test",): 3}
    assert (
        sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < 2.1 * initial_df.count()
    )


def test_domain_is_unlinked_and_relinked_without_rewriting_other_domains(
    spark, tables, tmp_path
):
    def apply_and_get_scores(*messages: dict) -> list[tuple[str, int]]:
        fused_df = incremental_fusion(
            spark, tables(listing_updates=list(messages)), str(tmp_path), batches=1
        )
        return sorted(to_multiset(fused_df, "domain", "score").elements())

    tables(
        social=[{"domain": "a.test"}, {"domain": "z.test"}],
        listing=[{"domain": "a.test", "address": "1"}],
    )
    second_listing = {"domain": "a.test", "address": "2"}
    assert apply_and_get_scores(make_message(1, 5, **second_listing)) == [
        ("a.test", 10)
    ] * 3 + [("z.test", 10)]
    assert apply_and_get_scores(make_message(2, 6, "delete", **second_listing)) == [
        ("a.test", 20),
        ("z.test", 10),
    ]
    assert apply_and_get_scores(make_message(3, 4, delay=9, **second_listing)) == [
        ("a.test", 20),
        ("z.test", 10),
    ]
    assert set(
        to_multiset(spark.read.parquet(f"{tmp_path}/fused/changes"), "domain")
    ) == {("a.test",)}


@pytest.mark.parametrize(
    ("as_of", "names"),
    [
        ("2025-02-01", ["First"]),
        ("2025-03-01T01:00", ["Second"]),
        ("2025-03-01T01:00-01:00", []),
    ],
)
def test_fused_as_of_includes_late_arriving_messages(
    spark, tables, tmp_path, as_of, names
):
    data_dir = tables(
        social=[{"domain": "a.test", "name": "First"}],
        social_updates=[
            make_message(1, 1, delay=500, domain="a.test", name="Second"),
            make_message(2, 2, "delete", domain="a.test"),
        ],
    )
    main(
        [
            "run",
            "fused_as_of",
            f"--data={data_dir}",
            f"--output={tmp_path}",
            f"--as-of={as_of}",
        ]
    )
    assert [
        row.name for row in spark.read.parquet(f"{tmp_path}/result").collect()
    ] == names


def test_only_newer_upsert_restores_deleted_record(spark, tables, tmp_path):
    def apply_and_get_names(update_id: int, hour: int, change_type: str) -> list[str]:
        message = make_message(
            update_id,
            hour,
            change_type,
            domain="a.test",
            address="1",
            name=f"version {update_id}",
        )
        current_df = stream_latest_records(
            spark, tables(listing_updates=[message]), str(tmp_path)
        )
        return [row.name for row in current_df.collect()]

    assert apply_and_get_names(5, 10, "delete") == []
    assert apply_and_get_names(4, 10, "upsert") == []
    assert apply_and_get_names(6, 10, "upsert") == ["version 6"]


def test_stream_processes_new_file_with_old_modification_time(spark, tables, tmp_path):
    data_dir = tables(
        listing_updates=[make_message(1, 0, domain="a.test", address="1")]
    )
    stream_latest_records(spark, data_dir, str(tmp_path))
    tables(listing_updates=[make_message(2, 0, domain="b.test", address="1")])
    os.utime(max(Path(data_dir, "listing_updates.parquet").iterdir()), (1, 1))
    assert stream_latest_records(spark, data_dir, str(tmp_path)).count() == 2


def test_running_stream_picks_up_new_files(spark, tables, tmp_path):
    session = new_session(spark, {"spark.sql.shuffle.partitions": 2})
    data_dir = tables(
        listing_updates=[make_message(1, 0, domain="a.test", address="1")]
    )
    staging_dir = write_tables(
        tmp_path / "arriving",
        listing_updates=[make_message(2, 0, domain="b.test", address="1")],
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_latest_records,
            session,
            data_dir,
            str(tmp_path),
            every="200 milliseconds",
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        for query in session.streams.active:
            try:
                query.processAllAvailable()
                (feed_file,) = Path(staging_dir, "listing_updates.parquet").iterdir()
                feed_file.rename(
                    Path(data_dir, "listing_updates.parquet", "late.parquet")
                )
                query.processAllAvailable()
                # Wait again: the previous call may return after a file listing that began before the file arrived.
                query.processAllAvailable()
            finally:
                query.stop()
    assert future.result().count() == 2


def test_phone_confirmation_window_is_three_days_inclusive(spark, tables):
    hours = [-500_000, *range(0, 300, 24), 72.001]
    data_dir = tables(
        social_updates=[
            make_message(n, hour, domain="a.test", phone="+1")
            for n, hour in enumerate(hours)
        ],
        website_updates=[
            make_message(n, hour, root_domain="a.test", phone="(1)")
            for n, hour in enumerate(hours)
        ],
    )
    expected = {
        (s, w): 1
        for s, s_hour in enumerate(hours)
        for w, w_hour in enumerate(hours)
        if abs(s_hour - w_hour) <= 72
    }
    assert (
        to_multiset(
            stream_phone_confirmations(spark, data_dir),
            "social_update_id",
            "website_update_id",
        )
        == expected
    )


def test_ingest_routes_data_to_stored_quarantined_and_rejected_tables(
    spark, tables, tmp_path
):
    content = to_csv_text(
        SOCIAL, [{"domain": "a.test", "name": "A"}, {"domain": "B", "name": "B"}]
    )
    data_dir = tables(
        export_files=[
            make_delivery(1, "social", content),
            make_delivery(2, "listing", content),
        ]
    )
    stream_export_ingest(spark, data_dir, str(tmp_path / "out"))
    ingested = IngestedTables(spark, str(tmp_path / "out"))
    assert to_multiset(ingested.stored[SOCIAL].read(), "file_id", "name") == {
        (1, "A"): 1
    }
    assert to_multiset(ingested.quarantined[SOCIAL].read(), "name", "reason") == {
        ("B", "malformed"): 1
    }
    assert to_multiset(ingested.rejected.read(), "file_id", "content") == {
        (2, content): 1
    }
