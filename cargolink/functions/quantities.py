"""Conversions between barrels and tonnes, in exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

# API gravity is defined as 141.5 / specific gravity - 131.5, relative to water at 60 °F.
API_SCALE = Decimal("141.5")
API_OFFSET = Decimal("131.5")
WATER_TONNES_PER_CUBIC_METRE = Decimal("0.999016")
CUBIC_METRES_PER_BARREL = Decimal("0.158987294928")


def barrels_per_tonne(api: Column) -> Column:
    """Return the barrels-per-tonne conversion factor for crude of the given API gravity."""
    divisor = API_SCALE * WATER_TONNES_PER_CUBIC_METRE * CUBIC_METRES_PER_BARREL
    return (api + lit(API_OFFSET)) / lit(divisor)


def fill_missing_barrels(barrels: Column, tonnes: Column, factor: Column) -> Column:
    """Fill null barrels by converting from tonnes, defaulting to 0, and round to whole barrels."""
    return F.round(coalesce(barrels, tonnes * factor, lit(0))).cast("bigint")


def fill_missing_tonnes(barrels: Column, tonnes: Column, factor: Column) -> Column:
    """Fill null tonnes by converting from barrels, defaulting to 0."""
    converted = F.round(try_divide(barrels, factor), 6)
    return coalesce(tonnes, converted, lit(0)).cast("decimal(18,6)")
