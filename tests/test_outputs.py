"""Tests for the side outputs of jobs and where they are written."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from firmweave import workspace
from firmweave.cli import main
from firmweave.errors import MissingColumnsError, SetupError
from firmweave.jobs import all_jobs
from firmweave.operators.frames import create_local_dataframe
from firmweave.plans.profiling import PREVIEW_ROWS, profile_sources
from firmweave.plans.publishing import CountryPartitionedTable, publish_by_country
from firmweave.plans.validation import quarantine_invalid_domains
from firmweave.sources.catalog import LISTING, SOURCES
from firmweave.sources.tables import SourceTables
from tests.tables import to_multiset


def test_every_row_is_accepted_or_quarantined(spark, sample_dir, tables, tmp_path):
    quarantine_invalid_domains(
        spark, tables(social=[{"domain": "old.test"}, {}]), str(tmp_path)
    )
    quarantine_invalid_domains(spark, sample_dir, str(tmp_path))
    for source, source_df in SourceTables.read(spark, sample_dir).items():
        accepted_df = spark.read.parquet(f"{tmp_path}/accepted/{source.name}")
        quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined/{source.name}")
        assert to_multiset(accepted_df) + to_multiset(
            quarantined_df.drop("reason")
        ) == to_multiset(source_df)
        assert set(to_multiset(quarantined_df, "reason")) == {
            ("missing",),
            ("malformed",),
        }


def test_profile_writes_previews_of_valid_rows(spark, tables, tmp_path):
    data_dir = tables(
        social=[{"domain": "BAD"}, {"domain": "a.test"}],
        listing=[{"domain": "a.test"}] * 30,
    )
    profile_sources(spark, data_dir, str(tmp_path))
    preview_dfs = [
        spark.read.parquet(f"{tmp_path}/preview/{source.name}") for source in SOURCES
    ]
    assert [df.count() for df in preview_dfs] == [1, PREVIEW_ROWS, 0]
    assert [tuple(df.columns) for df in preview_dfs] == [
        source.columns for source in SOURCES
    ]


def test_publish_one_overwrites_only_target_country_partition(
    spark, sample_dir, tmp_path
):
    def list_other_partition_files() -> set[Path]:
        return {
            file
            for file in tmp_path.glob("by_country/*/*.parquet")
            if file.parent.name != "country_code=xb"
        }

    published_df = workspace.stage(
        publish_by_country(spark, sample_dir, str(tmp_path)), "published"
    )
    files_before = list_other_partition_files()
    table = CountryPartitionedTable(spark, f"{tmp_path}/by_country")
    table.publish_one(published_df.withColumn("name", lit("renamed")), "xb")
    assert list_other_partition_files() == files_before
    assert to_multiset(table.read()) == to_multiset(
        published_df.withColumn(
            "name", expr("IF(country_code = 'xb', 'renamed', name)")
        )
    )
    with pytest.raises(ValueError, match="no records"):
        table.publish_one(published_df, "absent")


def test_bind_resolves_columns_by_name_and_casts_to_string(spark):
    columns = ["extra", *map(str.upper, reversed(LISTING.columns))]
    df = create_local_dataframe(
        spark, [range(len(columns))], ", ".join(f"{column} int" for column in columns)
    )
    assert LISTING.bind(df).first().asDict() == {
        c: str(columns.index(c.upper())) for c in LISTING.columns
    }
    with pytest.raises(MissingColumnsError, match="city, phone"):
        LISTING.bind(df.drop("city").selectExpr("*", "1 AS phone"))


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file
        for file in workspace.stage(spark.range(3), "numbers").inputFiles()
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    outer_df = workspace.stage(spark.range(3), "outside")
    with workspace.temporary_tables(spark):
        (inner_df,) = workspace.run_concurrently(
            spark, [lambda: workspace.stage(outer_df, "inside")]
        )
        files = inner_df.inputFiles()
        assert all(workspace.glob_paths(spark, file) for file in files)
    assert not any(workspace.glob_paths(spark, file) for file in files)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(SetupError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_dir(spark)


def test_cli_rejects_trigger_interval_for_batch_job(capsys):
    with pytest.raises(SystemExit):
        main(
            ["run", "fused_companies", "--data=in", "--output=out", "--every=1 minute"]
        )
    assert "not a streaming job" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
