"""Schemas, CSV dialects and common field mappings for the three company sources."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from firmweave.errors import MissingColumnsError


@dataclass(frozen=True, eq=False)
class Source:
    """Schema and CSV format of a source. All columns are nullable strings.

    Attributes:
        fields: Mapping from common field name to its SQL expression in this source.
        shares_domains: Whether multiple locations can legitimately share a domain. Such rows are not
            linked by domain, and records use a composite key of domain and address.
        separator: The field delimiter of the CSV exports.
        multiline: Whether quoted fields in the exports can contain line breaks.
    """

    name: str
    columns: tuple[str, ...]
    fields: Mapping[str, str]
    shares_domains: bool = False
    separator: str = ","
    multiline: bool = False

    @property
    def domain(self) -> str:
        """The name of the web domain column."""
        return self.fields["domain"]

    @property
    def record_key(self) -> list[str]:
        """The key columns that identify a record in the change feed."""
        return [self.domain, "address"] if self.shares_domains else [self.domain]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{column}` string" for column in self.columns)

    def expression(self, field: str) -> str:
        """Return the SQL expression for a common field, or SQL NULL if this source lacks it.

        ``location`` is a (country, region) struct, which is null if either value is null.
        """
        if field == "location":
            country = self.fields["country"]
            region = self.fields["region"]
            location_expr = f"named_struct('country', {country}, 'region', {region})"
            return f"IF({country} IS NOT NULL AND {region} IS NOT NULL, {location_expr}, NULL)"
        if field not in COMMON_FIELDS:
            raise KeyError(f"No source has a field called {field!r}.")
        return self.fields.get(field, "CAST(NULL AS STRING)")

    def align(
        self, df: DataFrame, *fields: str, keep: tuple[str, ...] = ()
    ) -> DataFrame:
        """Select ``fields`` aliased to their common names, followed by the ``keep`` columns unchanged."""
        return df.selectExpr(
            *(f"{self.expression(field)} AS {field}" for field in fields), *keep
        )

    def bind(self, df: DataFrame) -> DataFrame:
        """Select this source's columns by name and cast to string, ignoring order, case and extra columns."""
        lower_columns = [column.lower() for column in df.columns]
        missing = [
            column for column in self.columns if lower_columns.count(column) != 1
        ]
        if missing:
            raise MissingColumnsError(
                f"The {self.name} source lacks the columns {', '.join(missing)}."
            )
        original_names = dict(zip(lower_columns, df.columns))
        return df.selectExpr(
            *(f"CAST(`{original_names[c]}` AS STRING) AS `{c}`" for c in self.columns)
        )


SOCIAL = Source(
    name="social",
    columns=(
        "domain",
        "address",
        "categories",
        "city",
        "country_code",
        "country_name",
        "description",
        "email",
        "link",
        "name",
        "page_type",
        "phone",
        "phone_country_code",
        "region_code",
        "region_name",
        "zip_code",
    ),
    fields={
        "domain": "domain",
        "name": "name",
        "category": "categories",
        "phone": "phone",
        "country": "country_name",
        "region": "region_name",
        "city": "city",
        "zip_code": "zip_code",
        "address": "address",
    },
    multiline=True,
)

LISTING = Source(
    name="listing",
    columns=(
        "address",
        "category",
        "city",
        "country_code",
        "country_name",
        "name",
        "phone",
        "phone_country_code",
        "raw_address",
        "raw_phone",
        "region_code",
        "region_name",
        "text",
        "zip_code",
        "domain",
    ),
    fields={
        "domain": "domain",
        "name": "name",
        "category": "category",
        "phone": "phone",
        "country": "country_name",
        "region": "region_name",
        "city": "city",
        "zip_code": "zip_code",
        "address": "address",
        "street_line": "raw_address",
    },
    shares_domains=True,
)

WEBSITE = Source(
    name="website",
    columns=(
        "root_domain",
        "domain_suffix",
        "language",
        "legal_name",
        "main_city",
        "main_country",
        "main_region",
        "phone",
        "site_name",
        "tld",
        "s_category",
    ),
    fields={
        "domain": "root_domain",
        "name": "IF(legal_name <> '', legal_name, site_name)",
        "category": "s_category",
        "phone": "phone",
        "country": "main_country",
        "region": "main_region",
        "city": "main_city",
    },
    separator=";",
)

SOURCES = (SOCIAL, LISTING, WEBSITE)
SOURCE_NAMES = tuple(source.name for source in SOURCES)
COMMON_FIELDS = frozenset(field for source in SOURCES for field in source.fields)
ALL_COLUMNS = tuple(
    dict.fromkeys(column for source in SOURCES for column in source.columns)
)


def align_mixed_records(df: DataFrame, *fields: str) -> DataFrame:
    """Select ``source`` and common fields from a DataFrame containing the rows and columns of all sources."""

    def build_case_expr(field: str) -> str:
        cases = " ".join(
            f"WHEN '{source.name}' THEN {source.expression(field)}"
            for source in SOURCES
        )
        return f"CASE source {cases} END AS {field}"

    return df.selectExpr("source", *map(build_case_expr, fields))
