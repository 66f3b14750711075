"""Match keys for every source value, for checking which values normalise to the same key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    posexplode,
    struct,
)

from firmweave.functions import keys
from firmweave.functions.text import fold, null_if_empty, words
from firmweave.operators.frames import alias_columns, union_all
from firmweave.operators.skew import look_up, ensure_parallelism, with_group_aggregates
from firmweave.plans.rules import LOCATION
from firmweave.sources.catalog import LISTING, SOCIAL, WEBSITE
from firmweave.sources.tables import (
    SourceTables,
    read_source,
    read_table,
    with_valid_domain,
)
from firmweave.workspace import stage_unless_small


def extract_all_names(tables: SourceTables) -> DataFrame:
    """Return every ``name`` in the sources, including duplicates. Websites contribute both legal and site names."""
    website_names = tables[WEBSITE].selectExpr(
        "explode(array(legal_name, site_name)) AS name"
    )
    return union_all(
        [tables[SOCIAL].select("name"), tables[LISTING].select("name"), website_names]
    ).dropna()


def name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each distinct name to the token set used as its match key."""
    names = extract_all_names(SourceTables.read(spark, data_dir)).distinct()
    name_tokens = names.withColumn("members", keys.name_words(col("name")))
    return name_tokens.selectExpr(
        "name", "array_join(members, ' ') AS name_key", "size(members) AS words"
    )


def category_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct category into the labels used for voting, in their original order, with their match keys."""
    categories = (
        SourceTables.read(spark, data_dir)
        .stacked("category")
        .select("category")
        .dropna()
        .distinct()
    )
    valid_tokens = F.filter(
        keys.split_distinct_labels("category"), lambda token: fold(token) != ""
    )
    exploded = categories.select(
        "category", posexplode(valid_tokens).alias("place", "token")
    )
    return exploded.select(
        "category",
        expr("place + 1 AS position"),
        "token",
        fold("token").alias("token_key"),
    )


def phone_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each distinct phone value to its digits and count the formatting variants per key."""
    phones = SourceTables.read(spark, data_dir).stacked("phone").dropna()
    keyed = phones.groupBy("phone").agg(
        *alias_columns(phone_key=keys.phone_key("phone"), row_count=count("*"))
    )
    variant_count = count_if(col("phone_key") != "")
    return with_group_aggregates(
        stage_unless_small(keyed, "phones"), ["phone_key"], spellings=variant_count
    )


def location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct (country, region) pair with its match key."""
    grouped = (
        SourceTables.read(spark, data_dir)
        .stacked("country", "region")
        .dropna()
        .groupBy("country", "region")
    )
    location = struct("country", "region")
    return grouped.agg(
        *alias_columns(
            location_key=null_if_empty(LOCATION.key(location)),
            is_defined=LOCATION.is_defined(location),
            row_count=count("*"),
        )
    )


def legal_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-word suffixes that legal names add to site names, to detect legal forms the name key may not handle."""
    sites = with_valid_domain(WEBSITE, read_source(spark, data_dir, WEBSITE)).where(
        "legal_name <> site_name"
    )
    name_tokens = ensure_parallelism(
        sites.select("root_domain", "legal_name", "site_name")
    ).select(
        "root_domain",
        *alias_columns(legal=words(col("legal_name")), site=words(col("site_name")))
    )
    suffixed_names = name_tokens.where(
        "size(site) > 0 AND size(legal) = size(site) + 1 AND slice(legal, 1, size(site)) = site"
    )
    suffix_counts = suffixed_names.groupBy(
        expr("try_element_at(legal, -1) AS word")
    ).agg(count_distinct("root_domain").alias("domains"))
    legal_forms = read_table(spark, data_dir, "legal_forms").selectExpr(
        "word", "true AS listed"
    )
    is_known = isnotnull("listed") | col("word").isin(*keys.LEGAL_FORM_STOPWORDS)
    return look_up(suffix_counts, legal_forms, ["word"]).select(
        "word", "domains", is_known.alias("known")
    )
