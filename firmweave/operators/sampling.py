"""Deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from firmweave.operators.ranking import top_per_group
from firmweave.workspace import stage


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, adding the group ``population`` and each row's ``weight``.

    Sampling is uniform, treats duplicate rows as separate units, and depends only on the seed and row
    contents. Each unit gets an exponentially distributed arrival time and the earliest are selected. For ``n``
    duplicates, the inter-arrival times are exponential with rates n, n - 1 and so on, so the
    first few arrivals can be generated without numbering or materialising the rest.
    """
    counts_df = stage(
        df.groupBy(*df.columns).agg(count("*").alias("_copies")), "sampled"
    )
    column_list = ", ".join(f"`{column}`" for column in df.columns)
    uniform = "(shiftrightunsigned(xxhash64(_seed, earlier), 11) + 1) / pow(2, 53)"
    arrival_time = f"aggregate(sequence(0, _unit), 0D, (time, earlier) -> time - ln({uniform}) / (_copies - earlier))"
    units_df = counts_df.selectExpr(
        "*",
        f"xxhash64({seed}, to_json(struct({column_list}))) AS _seed",
        f"explode(sequence(0, int(least(_copies, {size})) - 1)) AS _unit",
    )
    sampled_df = top_per_group(
        units_df.selectExpr("*", f"{arrival_time} AS _arrival"),
        keys,
        ["_arrival"],
        size,
    )
    populations = counts_df.groupBy(*keys).agg(F.sum("_copies").alias("population"))
    weight = expr(f"population / least(population, {size}) AS weight")
    return sampled_df.join(populations, list(keys)).select(
        *df.columns, "population", weight
    )
