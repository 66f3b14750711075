"""Tests for CSV files and deliveries. The malformed inputs are synthetic."""

import csv
import gzip
import random
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import pytest

from firmweave.cli import main
from firmweave.errors import MissingColumnsError
from firmweave.operators.frames import create_local_dataframe
from firmweave.plans.landing import (
    export_schema_check,
    fuse_delivered_exports,
    ragged_export_records,
)
from firmweave.plans.publishing import fuse_exports
from firmweave.sources.catalog import LISTING, SOCIAL, SOURCES, WEBSITE
from firmweave.sources.csv_files import read_export, write_sorted_csv
from firmweave.sources.deliveries import DELIVERIES_TABLE, read_records
from firmweave.sources.tables import read_table
from tests.conftest import new_session
from tests.metrics import measured_tasks
from tests.tables import to_multiset, to_csv_text, make_delivery


@pytest.fixture
def exports(tmp_path: Path) -> list[str]:
    social = [
        {
            "domain": "a.test",
            "name": ' Acme "One" ',
            "description": "two\nlines",
            "phone": "007",
        }
    ]
    branch = {"domain": "b.test", "name": "Branch"}
    listing = [
        {"domain": "a.test", "name": "Acme, One"},
        branch,
        branch,
        {"domain": "B"},
    ]
    website = [
        {
            "root_domain": "c.test",
            "legal_name": "",
            "site_name": "Sea, Side",
            "phone": "01",
        }
    ]
    texts = [
        to_csv_text(SOCIAL, social),
        to_csv_text(
            LISTING, listing, ["extra", *map(str.upper, reversed(LISTING.columns))]
        ),
        to_csv_text(WEBSITE, website, line_end="\r\n"),
    ]
    for source, text in zip(SOURCES, texts):
        (tmp_path / f"{source.name}.csv").write_bytes(text.encode())
    return [str(tmp_path / f"{source.name}.csv") for source in SOURCES]


def read_csv_files(csv_dir: Path) -> list[list[list[str]]]:
    lines_per_file = (
        file.read_text().splitlines() for file in sorted(csv_dir.glob("*.csv"))
    )
    return [list(csv.reader(lines, escapechar="\\")) for lines in lines_per_file]


def test_batch_job_overwrites_output_with_single_ranked_file(
    any_spark, exports, tmp_path
):
    output_dir = tmp_path / "result"
    (output_dir / "_temporary").mkdir(parents=True)
    (output_dir / "part-left-by-an-interrupted-run.csv").write_text("stale")
    for _ in range(2):
        result_df = fuse_exports(any_spark, *exports, str(output_dir))
        ((header, *records),) = read_csv_files(output_dir)
        assert header == result_df.columns
        assert records == [
            ["a.test", "", "", "", "007", 'Acme "One"', "23"],
            ["c.test", "", "", "", "01", "Sea, Side", "12"],
            *[["b.test", "", "", "", "", "Branch", "11"]] * 2,
        ]
        assert to_multiset(result_df) == Counter(
            (*record[:-1], int(record[-1])) for record in records
        )


def test_skewed_domain_does_not_trigger_extra_listing_scan(
    large_spark, exports, tmp_path
):
    def count_records_read(domains: list[str]) -> int:
        listings = [
            {"domain": domain} for domain in [*domains, None, "", "Not a domain"]
        ]
        Path(exports[1]).write_text(to_csv_text(LISTING, listings))
        with measured_tasks(large_spark) as task_metrics:
            fused_df = fuse_exports(large_spark, *exports, str(tmp_path / "result"))
        assert to_multiset(fused_df, "domain") == Counter(
            (domain,) for domain in [*domains, "a.test", "c.test"]
        )
        return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)

    unique_domains = [f"firm{i}.test" for i in range(900)]
    assert (
        count_records_read([*unique_domains[:600], *["platform.test"] * 300])
        < count_records_read(unique_domains) + 100
    )


def test_missing_column_fails_job_and_preserves_previous_output(
    spark, exports, tmp_path
):
    fuse_exports(spark, *exports, str(tmp_path / "result"))
    previous_output = read_csv_files(tmp_path / "result")
    Path(exports[2]).write_text(to_csv_text(WEBSITE, [], list(WEBSITE.columns[:-1])))
    with pytest.raises(MissingColumnsError, match="s_category"):
        fuse_exports(spark, *exports, str(tmp_path / "result"))
    assert read_csv_files(tmp_path / "result") == previous_output


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_read_export_allows_different_column_order_per_file(spark, tmp_path, source):
    def make_csv_bytes(file_id: int, header: Sequence[str]) -> bytes:
        return to_csv_text(
            source,
            [{source.domain: f"{file_id}.test", "phone": f"0{file_id}"}],
            list(header),
        ).encode()

    (tmp_path / "plain.csv").write_bytes(make_csv_bytes(1, source.columns))
    # Spark's multiline reader treats brackets in a filename as a glob pattern, regardless of how the path is passed.
    special_filename = (
        "odd name 100%.csv" if source.multiline else "odd [name] 100%.csv"
    )
    (tmp_path / special_filename).write_bytes(make_csv_bytes(2, source.columns[::-1]))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(make_csv_bytes(3, source.columns[::-1]))
    )
    (tmp_path / "empty.csv").touch()
    assert to_multiset(
        read_export(spark, str(tmp_path), source), source.domain, "phone"
    ) == {(f"{file_id}.test", f"0{file_id}"): 1 for file_id in (1, 2, 3)}
    (tmp_path / "short.csv").write_bytes(make_csv_bytes(4, source.columns[1:]))
    with pytest.raises(MissingColumnsError, match=source.columns[0]):
        read_export(spark, str(tmp_path), source)


def test_returned_dataframe_matches_single_file_and_keeps_multiple_partitions(
    spark, tmp_path
):
    rng = random.Random(0)
    session = new_session(spark, {"spark.sql.adaptive.enabled": "false"})
    fragments = ["a", " ", "\t", "\x00", "\xa0", ",", '"', "\n", "\r\n", "é🙂", "#"]
    values = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(500)),
    ]
    input_df = create_local_dataframe(session, enumerate(values), "n int, value string")
    result_df = write_sorted_csv(input_df, str(tmp_path / "sorted"), ["n"])
    parsed_df = session.read.csv(
        str(tmp_path / "sorted"),
        input_df.schema,
        header=True,
        multiLine=True,
        lineSep="\n",
    )
    assert result_df.rdd.getNumPartitions() > 1
    assert result_df.collect() == parsed_df.fillna("").collect()


@pytest.mark.parametrize(("single_file", "files"), [(True, 1), (False, 8)])
def test_distributed_sort_writes_globally_ordered_files(
    spark, tmp_path, single_file, files
):
    input_df = (
        new_session(spark, {"spark.sql.adaptive.enabled": "false"})
        .range(1000)
        .selectExpr("id * 37 % 1000 AS n")
    )
    write_sorted_csv(input_df, str(tmp_path / "sorted"), ["n"], single_file)
    parts = read_csv_files(tmp_path / "sorted")
    assert len(parts) == files
    assert [int(n) for part in parts for (n,) in part[1:]] == list(range(1000))


def test_cli_fuses_exports(spark, exports, tmp_path):
    main(
        [
            "fuse",
            *(f"--{s.name}={path}" for s, path in zip(SOURCES, exports)),
            f"--result={tmp_path / 'result'}",
        ]
    )
    assert len(read_csv_files(tmp_path / "result")[0]) == 5


def test_cli_rejects_output_dir_containing_input_export(
    spark, exports, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(
            [
                "fuse",
                *(f"--{s.name}={path}" for s, path in zip(SOURCES, exports)),
                f"--result={tmp_path}/new/..",
            ]
        )
    assert "holds the export" in capsys.readouterr().err
    assert all(Path(export).exists() for export in exports)


@pytest.mark.parametrize("source", SOURCES, ids=lambda source: source.name)
def test_delivered_records_round_trip(spark, tables, source):
    rng = random.Random(0)
    fragments = [
        "a",
        "007",
        " ",
        "\t",
        ",",
        ";",
        '"',
        "é🙂",
        "\u2028",
        "\x85",
        "#",
        *["\n"] * source.multiline,
    ]
    files, expected = [], Counter()
    for file_id in range(20):
        rows = [
            {
                c: "".join(rng.choices(fragments, k=rng.randrange(4)))
                for c in source.columns
            }
            for _ in range(20)
        ]
        rows[0]["phone"] = 'very "long", ' * 20_000
        header = rng.sample([*source.columns, "extra"], len(source.columns) + 1)
        line_end = rng.choice(["\n", "\r\n", "\n\n"])
        files.append(
            make_delivery(
                file_id, source.name, to_csv_text(source, rows, header, line_end)
            )
        )
        expected.update(
            (file_id, *(row[column] or None for column in source.columns))
            for row in rows
        )
    assert (
        to_multiset(
            read_records(
                read_table(spark, tables(export_files=files), DELIVERIES_TABLE), source
            )
        )
        == expected
    )


def test_source_filter_is_pushed_down_to_scan(spark, sample_dir, capsys):
    read_records(read_table(spark, sample_dir, DELIVERIES_TABLE), WEBSITE).explain(
        "formatted"
    )
    assert "EqualTo(source,website)" in capsys.readouterr().out


def test_schema_check_validates_headers(spark, tables):
    header = ";".join(WEBSITE.columns)
    contents = [
        f'{header.upper()};x;"x";\r\n1',
        f"{header};tld",
        header.replace(";tld", "; tld"),
        "",
        f"\n{header}",
    ]
    files = [
        make_delivery(file_id, "website", content)
        for file_id, content in enumerate(contents)
    ]
    validation_df = export_schema_check(
        spark, tables(export_files=[*files, make_delivery(9, "Website", header)])
    )
    assert [row[2:] for row in sorted(validation_df.collect())] == [
        (True, "", 3),
        (False, "tld", 0),
        (False, "tld", 1),
        *[(False, ",".join(WEBSITE.columns), 0)] * 2,
        (False, None, None),
    ]


def test_ragged_record_numbering_skips_empty_lines(spark, tables):
    content = (
        to_csv_text(SOCIAL, [{"description": "a\n\nb,c"}]) + '\n\n"x,y"\r\n' + "," * 16
    )
    ragged_df = ragged_export_records(
        spark, tables(export_files=[make_delivery(1, "social", content)])
    )
    assert sorted(ragged_df.collect()) == [
        (1, 2, "social", 16, 1),
        (1, 3, "social", 16, 17),
    ]


def test_fusion_skips_duplicate_and_invalid_deliveries(any_spark, tables, tmp_path):
    listing, social = (
        to_csv_text(source, [{"domain": "a.test"}]) for source in (LISTING, SOCIAL)
    )
    contents = [
        ("listing", listing),
        ("listing", listing),
        ("social", social),
        ("website", social),
    ]
    data_dir = tables(
        export_files=[
            make_delivery(file_id, *file) for file_id, file in enumerate(contents)
        ]
    )
    for _ in range(2):
        assert to_multiset(
            fuse_delivered_exports(any_spark, data_dir, str(tmp_path)),
            "domain",
            "score",
        ) == {("a.test", 20): 1}
        assert to_multiset(
            any_spark.read.parquet(f"{tmp_path}/rejected_files"), "file_id", "content"
        ) == {(3, social): 1}
