"""Helpers for building small test corpora. All generated words and sentences are synthetic."""

import random
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmweave.operators.frames import create_local_dataframe

# Column names that the operators use internally, plus some that require quoting.
RESERVED_COLUMNS = (
    *(
        "row",
        "host",
        "id",
        "key",
        "hash",
        "words",
        "lines",
        "kept",
        "rank",
        "order",
        "cuts",
        "bytes",
        "count",
    ),
    *(
        "document",
        "verdict",
        "digest",
        "boilerplate",
        "stays",
        "_salt",
        "_hash",
        "a.b",
        "with space",
        "back`tick",
    ),
)


def words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randrange(3, 8))) for _ in range(count)]


def generate_text(
    seed: object, num_sentences: int = 10, words_per_sentence: int = 8
) -> str:
    """Generate deterministic random sentences that are distinct for each seed."""
    rng = random.Random(str(seed))
    return " ".join(
        " ".join(words(rng, words_per_sentence)).capitalize() + "."
        for _ in range(num_sentences)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return create_local_dataframe(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def with_reserved_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in RESERVED_COLUMNS))


def assert_reserved_columns_preserved(df: DataFrame) -> None:
    assert {tuple(row[name] for name in RESERVED_COLUMNS) for row in df.collect()} == {
        RESERVED_COLUMNS
    }


def split_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def word_ngrams(text: str | None, n: int) -> set[tuple[str, ...]]:
    tokens = split_words(text)
    return {tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)}


def read_sample_rows(sample_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def assert_no_python_udf_or_cross_join(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not regex.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )
