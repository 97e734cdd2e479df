"""Tests for versioned publishing, incremental tables, and the shared checkpoint directory."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from prizeledger import session
from prizeledger.schemas import LONG, layout
from prizeledger.sources import incremental
from prizeledger.sources.incremental import BUCKETS_SETTING, AppendTable, KeyedTable
from prizeledger.sources.versions import (
    NotPublishedError,
    Version,
    get_latest_version,
    publish,
    superseded,
)
from tests.support import (
    frame,
    physical_plan,
    count_scanned_rows,
    count_shuffled_rows,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = layout(key=LONG, value=LONG)


def test_version_is_visible_only_after_publish_completes(spark, tmp_path):
    root = str(tmp_path / "output")
    with publish(spark, root) as first_version:
        first_version.write("numbers", spark.range(1))
        with pytest.raises(NotPublishedError):
            get_latest_version(spark, root)
    with pytest.raises(InterruptedError), publish(spark, root) as failed_version:
        failed_version.write("numbers", spark.range(2))
        raise InterruptedError
    assert get_latest_version(spark, root) == first_version
    assert superseded(spark, root) == []

    with publish(spark, root) as second_version:
        second_version.write("numbers", spark.range(3))
    assert get_latest_version(spark, root).read("numbers").count() == 3
    assert first_version.read("numbers").count() == 1
    assert set(superseded(spark, root)) == {first_version.folder, failed_version.folder}


def test_append_is_idempotent_per_step(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(0, frame(spark, KEY_VALUE_SCHEMA, [(1, 1)]))
    table.append(1, frame(spark, KEY_VALUE_SCHEMA, [(2, 2)]))
    assert collect_sorted_rows(
        table.append(0, frame(spark, KEY_VALUE_SCHEMA, [(9, 9)]))
    ) == [(1, 1)]
    assert collect_sorted_rows(table.read()) == [(1, 1), (2, 2)]
    assert superseded(spark, str(tmp_path)) == []


def test_keyed_table_behaves_like_a_dict_across_rewrites(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    rng, snapshots = random.Random(3), [{}]
    for step in range(8):
        changes = [
            (key, rng.choice([None, step]), rng.random() < 0.3)
            for key in rng.sample(range(12), 5)
        ]
        table.upsert(
            step, frame(spark, "key long, value long, deleted boolean", changes)
        )
        table.upsert(step, frame(spark, KEY_VALUE_SCHEMA, [(99, 99)]))
        deleted_keys = {key for key, _, deleted in changes if deleted}
        merged = snapshots[-1] | {key: value for key, value, _ in changes}
        snapshots.append(
            {key: value for key, value in merged.items() if key not in deleted_keys}
        )

    assert [
        dict(collect_sorted_rows(table.read(before=step))) for step in range(9)
    ] == snapshots
    keys_df = frame(spark, "key long", [(key,) for key in (1, 1, 2, 3, 50)])
    assert collect_sorted_rows(table.read(keys_df)) == sorted(
        item for item in snapshots[-1].items() if item[0] in (1, 2, 3)
    )


@pytest.mark.parametrize("kind", ["long", "string"])
def test_step_reads_and_rewrites_only_affected_buckets(spark, tmp_path, kind):
    initial_df = spark.range(16_000).selectExpr(
        f"cast(id AS {kind}) AS key", "0L AS value"
    )
    table = KeyedTable(spark, str(tmp_path), initial_df.schema, ["key"])
    with session.settings(spark, {BUCKETS_SETTING: "16"}):
        table.upsert(0, initial_df)
    # Update thousands of keys in just two buckets. The table keeps its 16 buckets even if the session config changes.
    changes_df = (
        get_latest_version(spark, table.root)
        .read("rows")
        .where("bucket IN (3, 9)")
        .selectExpr("key", "1L AS value")
    )
    with session.settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read(session.materialize(changes_df))
        assert re.search(r"PartitionFilters: \[[^]]*bucket", physical_plan(matched_df))
        assert (
            count_scanned_rows(matched_df)
            == 2 * matched_df.count()
            == 2 * changes_df.count()
            > 3000
        )
    table.add(1, changes_df)

    version = get_latest_version(spark, table.root)
    assert not version.full and collect_sorted_rows(
        version.read("rows"), "key", "value"
    ) == collect_sorted_rows(changes_df)
    assert (
        "Exchange" not in physical_plan(table.read())
        and count_scanned_rows(table.read()) == 16_000
    )
    assert superseded(spark, table.root) == []
    table.upsert(2, initial_df.withColumn("deleted", initial_df.value == 0))
    assert table.read().isEmpty() and len(superseded(spark, table.root)) == 2


def test_oversized_table_is_rebucketed_on_next_full_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "BUCKET_BYTES", 2000)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    rows = [(key, 1) for key in range(4000)]
    with session.settings(spark, {BUCKETS_SETTING: "2"}):
        table.upsert(0, frame(spark, KEY_VALUE_SCHEMA, rows))
    rewritten_counts = []
    for step, increments in enumerate([rows[:1], rows[:100], rows[:1]], 1):
        table.add(step, frame(spark, KEY_VALUE_SCHEMA, increments))
        rewritten_counts.append(
            get_latest_version(spark, table.root).read("rows").count()
        )

    assert (
        1800 < rewritten_counts[0] < 2200
        and rewritten_counts[1] == 4000
        and rewritten_counts[2] < 700
    )
    assert collect_sorted_rows(table.read(before=2)) == [(0, 2), *rows[1:]]
    assert collect_sorted_rows(table.read()) == [
        (0, 4),
        *[(key, 2) for key in range(1, 100)],
        *rows[100:],
    ]


def test_large_table_shuffles_only_changed_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "LARGE_FILE_BYTES", 0)
    state = {(key // 4, key % 4): 1 for key in range(8000)}
    df = frame(
        spark,
        "team long, member long, value long",
        [(*key, value) for key, value in state.items()],
    )
    table = KeyedTable(spark, str(tmp_path), df.schema, ["team", "member"])
    written_dfs = []
    original_write = Version.write
    table.upsert(0, df)
    monkeypatch.setattr(
        Version,
        "write",
        lambda *args: written_dfs.append(args[2]) or original_write(*args),
    )

    increments_df = df.where("team < 40 AND member < 2")
    table.add(1, increments_df, delete_if=F.col("member") == 0)
    table.replace(
        2,
        df.where("team >= 1960").select("team"),
        frame(spark, df.schema, [(1999, 7, 5)]),
    )
    table.replace(2, df, df)

    assert len(written_dfs) == 2 and all(
        count_shuffled_rows(query) < 800
        for query in [*written_dfs, table.read(increments_df)]
    )
    state |= {(team, 1): 2 for team in range(40)}
    retained_rows = [
        (team, member, value)
        for (team, member), value in state.items()
        if team < 1960 and (member or team >= 40)
    ]
    assert collect_sorted_rows(table.read()) == [*retained_rows, (1999, 7, 5)]


def test_partition_sizing_scales_only_large_jobs_and_restores_config(spark):
    original_conf = spark.conf.getAll
    with session.scoped_partition_sizing(spark, session.ROWS_PER_TASK):
        assert spark.conf.getAll == original_conf
    with session.scoped_partition_sizing(spark, 50 * session.ROWS_PER_TASK):
        assert ", 50)" in physical_plan(spark.range(9).groupBy(F.col("id") % 2).count())
    assert spark.conf.getAll == original_conf


def make_fake_session(master, checkpoint_dir):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_shared_dir(make_fake_session("yarn", None))
    configured_session = make_fake_session("yarn", "hdfs:///shared")
    session.get_shared_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = session.get_shared_dir(spark).removeprefix("file:")
    files = session.materialize(spark.range(5)).inputFiles()
    assert files and all(shared_dir in file for file in files)


def test_scratch_space_deletes_only_tables_created_in_scope(spark):
    def file_exists(uri):
        return Path(urlparse(uri).path).exists()

    existing_df = session.materialize(spark.range(5))
    with session.scratch_space(spark):
        (scratch_files,) = session.run_concurrently(
            spark, [lambda: session.materialize(spark.range(5)).inputFiles()]
        )
        assert scratch_files and all(map(file_exists, scratch_files))
    assert not any(map(file_exists, scratch_files))
    assert existing_df.count() == session.materialize(spark.range(5)).count() == 5


def test_concurrent_actions_inherit_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert session.run_concurrently(
            spark, [lambda: context.getLocalProperty("spark.jobGroup.id")]
        ) == ["nightly"]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
