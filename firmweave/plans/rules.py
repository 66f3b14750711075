"""Voting rules for resolving the fields of company records."""

from dataclasses import replace

from pyspark.sql import Column
from pyspark.sql.functions import lit

from firmweave.functions import keys
from firmweave.functions.text import fold, is_filled
from firmweave.operators.frames import record
from firmweave.operators.voting import FieldRule, earliest


def _has_country_and_region(location: Column) -> Column:
    return is_filled(location["country"]) & is_filled(location["region"])


def _empty_location() -> Column:
    return record(country=lit(""), region=lit(""))


NAME = FieldRule(
    "name", ballot_order=("social", "listing", "website"), key=keys.name_key
)

CATEGORY = FieldRule(
    "category",
    ballot_order=("social", "listing", "website"),
    key=fold,
    separator=keys.CATEGORY_SEPARATOR,
)

PHONE = FieldRule(
    "phone", ballot_order=("listing", "social", "website"), key=keys.phone_key
)

# Resolve country and region as one struct so a record never pairs one source's country with another's region.
LOCATION = FieldRule(
    "location",
    ballot_order=("website", "listing", "social"),
    trust_order=("social", "listing", "website"),
    key=keys.country_key,
    prefer=earliest,
    is_defined=_has_country_and_region,
    empty=_empty_location,
)

COMPANY_RULES = (NAME, CATEGORY, PHONE, LOCATION)

STRICT_LOCATION = replace(LOCATION, key=keys.country_and_region_key)

INTERNATIONAL_PHONE = replace(
    PHONE, key=keys.international_phone_key, key_context=("dial_code",)
)

CITY = FieldRule(
    "city", ballot_order=("website", "listing", "social"), key=fold, prefer=earliest
)

POSTCODE = FieldRule(
    "zip_code", ballot_order=("listing", "social"), key=keys.postcode_key
)
