"""Job inputs: each business's detail and summary tables, and the football results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from trendscore.functions.times import TimeLike
from trendscore.operators import matches
from trendscore.operators.histories import Histories
from trendscore.operators.panels import PanelSpec, SeriesSpec
from trendscore.sources import tables
from trendscore.sources.tables import Table

# Inclusive start dates for summary rows and matches. Detail rows have no cutoff.
SUMMARY_SINCE = "2015-01-01"
MATCHES_SINCE = "2020-01-01"


@dataclass(frozen=True)
class BusinessConfig:
    """A business's detail and summary tables, and its report's column names for the score and run timestamp."""

    detail_table: Table
    panel: PanelSpec
    summary_table: Table
    series: SeriesSpec
    score_name: str = "health_score"
    stamp_name: str = "createddatetime"

    def details(
        self, spark: SparkSession, location: str, *extra_columns: Column | str
    ) -> DataFrame:
        """Read the detail rows with non-null keys, a non-null date and a positive amount."""
        return self.panel.usable(
            self.detail_table.read(spark, location), *extra_columns
        )

    def detail_histories(self, spark: SparkSession, location: str) -> Histories:
        return self.panel.histories(self.details(spark, location))

    def summary(
        self, spark: SparkSession, location: str, since: TimeLike = SUMMARY_SINCE
    ) -> DataFrame:
        return self.series.since(self.summary_table.read(spark, location), since)

    def summary_histories(
        self, spark: SparkSession, location: str, since: TimeLike = SUMMARY_SINCE
    ) -> Histories:
        return self.series.histories(self.summary(spark, location, since))


HOSPITAL = BusinessConfig(
    tables.STAGED_TREATMENTS,
    PanelSpec(
        "patientid", "treatmentdate", "treatmentcost", ("treatmentid", "loadedat")
    ),
    tables.STAGED_HOSPITAL_SUMMARY,
    SeriesSpec("treatmentdate", "totalcost"),
    "hospital_health_score",
)
HOSPITAL_FACTS = BusinessConfig(
    tables.TREATMENT_FACTS,
    PanelSpec("patient_id", "treatment_date", "treatment_cost", ("treatment_id",)),
    tables.HOSPITAL_SUMMARY_FACTS,
    SeriesSpec("treatment_date", "total_cost"),
    "hospital_health_score",
    "created_datetime",
)
RESTAURANT = BusinessConfig(
    tables.DISH_SALES,
    PanelSpec("dishid", "saledate", "revenue", ("saleid",)),
    tables.RESTAURANT_SUMMARY,
    SeriesSpec("saledate", "totalrevenue"),
    "restaurant_health_score",
)
SUPERMARKET = BusinessConfig(
    tables.PRODUCT_SALES,
    PanelSpec("productid", "saledate", "revenue", ("saleid",)),
    tables.MARKET_SUMMARY,
    SeriesSpec("saledate", "marketvalue"),
    "supermarket_health_score",
)
BUSINESSES = (HOSPITAL, HOSPITAL_FACTS, RESTAURANT, SUPERMARKET)

# Store-level view of the supermarket: each store is treated as a separate business.
STORES = BusinessConfig(
    tables.PRODUCT_SALES,
    SUPERMARKET.panel.per("storeid"),
    tables.STORE_SUMMARY,
    SeriesSpec("saledate", "marketvalue", by=("storeid",)),
)
FRANCHISES = BusinessConfig(
    tables.FRANCHISE_SALES,
    PanelSpec("productid", "saledate", "revenue", ("revenue",), by=("storeid",)),
    tables.FRANCHISE_SUMMARY,
    STORES.series,
)


def read_matches(
    spark: SparkSession, location: str, since: TimeLike = MATCHES_SINCE
) -> DataFrame:
    """Read all matches on or after ``since``, including duplicate and invalid rows."""
    return matches.select_matches_since(tables.MATCHES.read(spark, location), since)


def read_played_matches(
    spark: SparkSession, location: str, since: TimeLike = MATCHES_SINCE
) -> DataFrame:
    """Read deduplicated matches that have two distinct teams and a valid result."""
    return (
        read_matches(spark, location, since)
        .filter(matches.has_valid_result())
        .distinct()
    )
