"""Tests for the end-to-end pipeline, jobs with SQL equivalents, and the CLI."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from firmweave.errors import SetupError
from firmweave.jobs import get_module_jobs
from firmweave.llm import jobs, statements
from firmweave.llm.__main__ import main
from firmweave.operators.frames import create_local_dataframe
from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import (
    assert_reserved_columns_preserved,
    documents,
    with_reserved_columns,
    words,
)
from tests.tables import to_multiset

# Synthetic vocabulary for generated documents.
VOCABULARY = words(random.Random(0), 300)


def generate_random_text(seed: object, num_words: int = 120) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=num_words))


def write_corpus(spark, data_dir: Path, rows: list[tuple]) -> str:
    documents_df = documents(
        spark, [(*row, -1) for row in rows], "lang string, source string, n_chars long"
    )
    with_reserved_columns(documents_df).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = create_local_dataframe(
        spark, [(0, generate_random_text("item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_each_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    clean_rows = [
        (
            doc_id,
            f"{generate_random_text(doc_id)}\n{generate_random_text('footer', 8)}",
            "aa",
            "site",
        )
        for doc_id in range(20)
    ]
    edge_case_rows = [
        (20, None, "aa", "site"),
        (21, "", None, None),
        (22, " ".join(words(random.Random(1), 100, "абвгдежз")), None, "site"),
        (23, generate_random_text(3), "aa", None),
        (
            24,
            f"{generate_random_text(4)} {generate_random_text('extra', 2)}",
            "aa",
            "other",
        ),
        (
            25,
            f"{generate_random_text(25)} {generate_random_text('item', 20)}",
            "aa",
            "other",
        ),
        (26, generate_random_text(26, 30_000), None, None),
        (None, generate_random_text("no id"), "aa", "other"),
        clean_rows[5],
    ]
    data_dir = write_corpus(spark, tmp_path / "tables", clean_rows + edge_case_rows)
    packed_rows = to_multiset(corpus_pipeline.run(spark, data_dir, str(tmp_path)))

    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids_by_stage = [to_multiset(df, "doc_id") for df in (source_df, *stage_dfs)]
    dropped_ids = [
        sorted(doc_id for (doc_id,) in before - after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [[20, 21, 22], [], [5, 23, 24], [25]]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    assert_reserved_columns_preserved(stage_dfs[-1])
    assert to_multiset(stage_dfs[-1].where("doc_id = 0"), "text", "n_chars") == {
        (generate_random_text(0), len(generate_random_text(0))): 1
    }
    assert {(row[0],) for row in packed_rows} == set(ids_by_stage[-1])

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert (
        to_multiset(corpus_pipeline.run(spark, data_dir, str(tmp_path))) == packed_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.strip_boilerplate, statements.STRIPPED_DOCUMENTS_SQL),
        (jobs.archive_pages, statements.ARCHIVED_PAGES_SQL),
        (jobs.find_benchmark_leaks, statements.BENCHMARK_LEAKS_SQL),
    ],
    ids=["boilerplate", "archives", "benchmark leaks"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    assert_same_table(job(spark, sample_dir), run_sql(statement, sample_dir))


def test_cli_runs_job(spark, sample_dir, tmp_path):
    main(["archive_pages", f"--data={sample_dir}", f"--output={tmp_path}"])
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )
    assert list(tmp_path.glob("archives/*.wacz"))


def test_unset_tokenizer_dir_raises_setup_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(SetupError, match="TOKENIZER_DIR"):
        jobs.vocabulary()


def test_readme_lists_every_job():
    readme = (Path(jobs.__file__).parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_module_jobs(jobs) if f"`{name}`" not in readme] == []
