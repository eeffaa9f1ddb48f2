"""The restaurants' text exports: one ``dishid,saledate,revenue`` line per sale, without quoting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, isnull, lit, size, split, trim, when

from trendscore.functions.arithmetic import first_matching_label
from trendscore.sources.tables import ID, MONEY, TIME

# Fields in line order, each with its data type and the regex that its raw value must match.
FIELDS = {
    "dishid": (ID, "[0-9]{1,18}"),
    "saledate": (
        TIME,
        "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
    ),
    "revenue": (MONEY, r"-?[0-9]{1,16}(\.[0-9]{1,2})?"),
}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed fields and a ``status``. The fields are null unless the status is ``ok``."""
    raw_fields = {
        name: trim(get("_fields", index)) for index, name in enumerate(FIELDS)
    }
    parsed_df = lines_df.withColumn("_fields", split("line_text", ",")).withColumns(
        {name: _parse_field(raw_fields[name], *FIELDS[name]) for name in FIELDS}
    )
    status = first_matching_label(
        "ok",
        empty=isnull("line_text") | (trim("line_text") == ""),
        bad_fields=size("_fields") != len(FIELDS),
        header=array(*raw_fields.values()) == lit(list(FIELDS)),
        bad_dish=isnull("dishid"),
        bad_date=isnull("saledate"),
        bad_revenue=isnull("revenue"),
    )
    validated_fields = [
        when(col("status") == "ok", col(name)).alias(name) for name in FIELDS
    ]
    return parsed_df.withColumn("status", status).select(
        *lines_df.columns, "status", *validated_fields
    )


def _parse_field(text: Column, data_type: str, pattern: str) -> Column:
    """Cast ``text`` if it matches ``pattern``. A cast alone is too lenient: it accepts tabs, exponents and short dates."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
