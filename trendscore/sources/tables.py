"""Warehouse table definitions, with their declared schemas and a validating reader."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, raise_error, when

CATALOG_PREFIX = "catalog:"

ID = "bigint"
COUNT = "bigint"
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
NET_MONEY = "decimal(18,4)"
# Target type for amounts that are stored as floating-point numbers or strings.
HIGH_PRECISION_MONEY = "decimal(26,10)"
TEXT = "string"
TIME = "timestamp_ntz"

# Row IDs, load times and store IDs. The health and team form reports also run on tables that lack them.
OPTIONAL_COLUMNS = {
    "saleid",
    "treatmentid",
    "treatment_id",
    "match_id",
    "loadedat",
    "loaded_at",
    "storeid",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an unexpected type."""


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table. ``loaded`` names the load time column, if there is one.

    Rows with the same load time and the same values in the ``identity`` columns are duplicates.
    """

    name: str
    columns: dict[str, str]
    loaded: str | None = None
    identity: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def read(
        self, spark: SparkSession, location: str, *, strict: bool = False
    ) -> DataFrame:
        """Read the declared columns of this table; Spark prunes those that a job does not use.

        ``location`` is a folder containing ``<name>.parquet``, or ``catalog:<schema>`` for the table
        ``<schema>.<name>`` in any catalog available to the session. Timestamps are cast from their stored
        type. IDs and decimal amounts keep their stored types, and other amounts are cast to ten decimal places.
        With ``strict``, any type mismatch or missing optional column raises ``SchemaError``.
        """
        if location.startswith(CATALOG_PREFIX):
            rows = spark.table(f"{location.removeprefix(CATALOG_PREFIX)}.{self.name}")
        else:
            rows = spark.read.parquet(f"{location.rstrip('/')}/{self.name}.parquet")
        actual = {name.lower(): dtype for name, dtype in rows.dtypes}
        missing_optional = set() if strict else OPTIONAL_COLUMNS - set(actual)
        expected = [
            (name, dtype)
            for name, dtype in self.columns.items()
            if name not in missing_optional
        ]
        for name, dtype in expected:
            if name not in actual:
                raise SchemaError(f"{self.name} has no column {name}")
            if strict and actual[name] != dtype:
                raise SchemaError(
                    f"{self.name}.{name} is {actual[name]}, expected {dtype}"
                )
        if rows.dtypes == expected:
            return rows
        return rows.select(
            [
                _cast_to_declared_type(name, actual[name], dtype).alias(name)
                for name, dtype in expected
            ]
        )


def _cast_to_declared_type(name: str, stored_type: str, declared_type: str) -> Column:
    value = col(name)
    is_money = declared_type.startswith("decimal")
    if is_money and stored_type in ("float", "double", "string"):
        # Cast via string to preserve the float's printed digits.
        amount = when(~isnan(value), value.cast("string").cast(HIGH_PRECISION_MONEY))
        underflows = (amount == 0) & (value.cast("double") != 0)
        return when(
            underflows,
            raise_error(f"{name} has an amount too small for {HIGH_PRECISION_MONEY}"),
        ).otherwise(amount)
    return (
        value
        if declared_type == ID or is_money and stored_type.startswith("decimal")
        else value.cast(declared_type)
    )


PRODUCT_SALES = Table(
    "stg_sales_product",
    {
        "saleid": ID,
        "storeid": ID,
        "productid": ID,
        "saledate": TIME,
        "revenue": MONEY,
        "loadedat": TIME,
    },
    loaded="loadedat",
    identity=("saleid",),
)
MARKET_SUMMARY = Table("stg_market_summary", {"saledate": TIME, "marketvalue": MONEY})
STORE_SUMMARY = Table(
    "stg_store_summary",
    {"storeid": ID, "saledate": TIME, "marketvalue": MONEY, "loadedat": TIME},
    loaded="loadedat",
    identity=("storeid", "saledate"),
)
FRANCHISE_SALES = Table(
    "stg_franchise_sales",
    {"storeid": ID, "productid": ID, "saledate": TIME, "revenue": NET_MONEY},
)
FRANCHISE_SUMMARY = Table(
    "stg_franchise_summary", {"storeid": ID, "saledate": TIME, "marketvalue": MONEY}
)
DISH_SALES = Table(
    "stg_sales",
    {"saleid": ID, "dishid": ID, "saledate": TIME, "revenue": MONEY, "loadedat": TIME},
    loaded="loadedat",
    identity=("saleid",),
)
RESTAURANT_SUMMARY = Table("stg_summary", {"saledate": TIME, "totalrevenue": MONEY})
DISH_FEED = Table(
    "raw_dish_feed", {"line_id": ID, "file_name": TEXT, "line_text": TEXT}
)
STAGED_TREATMENTS = Table(
    "stg_patient_treatment",
    {
        "treatmentid": ID,
        "patientid": ID,
        "treatmentdate": TIME,
        "treatmentcost": MONEY,
        "loadedat": TIME,
    },
    loaded="loadedat",
    identity=("treatmentid",),
)
STAGED_HOSPITAL_SUMMARY = Table(
    "stg_hospital_summary", {"treatmentdate": TIME, "totalcost": MONEY}
)
TREATMENT_FACTS = Table(
    "fact_patient_treatment",
    {
        "treatment_id": ID,
        "patient_id": ID,
        "treatment_date": TIME,
        "treatment_cost": MONEY,
        "loaded_at": TIME,
    },
    loaded="loaded_at",
    identity=("treatment_id",),
)
HOSPITAL_SUMMARY_FACTS = Table(
    "fact_hospital_summary", {"treatment_date": TIME, "total_cost": MONEY}
)
MATCHES = Table(
    "stg_football_matches",
    {
        "match_id": ID,
        "match_date": TIME,
        "home_team": ID,
        "away_team": ID,
        "home_goals": COUNT,
        "away_goals": COUNT,
        "loaded_at": TIME,
    },
    loaded="loaded_at",
    identity=("match_id",),
)
TEAMS = Table("stg_football_teams", {"team_id": ID, "team_name": TEXT, "country": TEXT})
EVENTS = Table("events", {"event_id": ID, "ts": TIME, "user_id": ID, "value": "double"})
