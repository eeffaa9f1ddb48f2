"""DuckDB SQL for the output tables of the load and publish jobs."""

from trendscore.plans.health_sql import scored
from trendscore.plans.inputs import BUSINESSES
from trendscore.plans.inputs_sql import WINDOWED_PRODUCT_SALES

ALL_HEALTH_SCORES_PUBLISH = " UNION ALL ".join(f"""
    SELECT '{business.summary_table.name}' AS source_table, dated AS score_date, score AS health_score, total,
        localtimestamp AS createddatetime
    FROM {scored(business)}
    """ for business in BUSINESSES)

DISH_FEED_LOAD = r"""
WITH split AS (
    SELECT line_id, line_text, [trim(field, ' ') FOR field IN string_split(line_text, ',')] AS fields FROM raw_dish_feed
), judged AS (
    SELECT line_id, fields,
        CASE WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'empty'
            WHEN fields = ['dishid', 'saledate', 'revenue'] THEN 'header'
            WHEN len(fields) <> 3 THEN 'bad_fields'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_dish'
            WHEN NOT regexp_full_match(fields[2], '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                OR fields[2] LIKE '0000%' OR try_cast(fields[2] AS TIMESTAMP) IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(fields[3], '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'bad_revenue'
            ELSE 'ok' END AS status
    FROM split
)
SELECT line_id, status, good[1]::BIGINT AS dishid, good[2]::TIMESTAMP AS saledate, good[3]::DECIMAL(18, 2) AS revenue
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS good FROM judged)
"""

TREATMENT_FACT_MERGE = """
SELECT * EXCLUDE (is_staged),
    CASE WHEN NOT is_staged THEN 'kept' WHEN bool_and(is_staged) OVER w THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM (SELECT *, false AS is_staged FROM fact_patient_treatment UNION ALL SELECT *, true FROM stg_patient_treatment)
WINDOW w AS (PARTITION BY treatment_id)
QUALIFY row_number() OVER (w ORDER BY loaded_at DESC, is_staged) = 1
"""

PRODUCT_HISTORY_EXPORT = f"""
SELECT row_number() OVER (ORDER BY productid, nth) AS row_position, nth AS product_position,
    saleid, productid, saledate, revenue
FROM {WINDOWED_PRODUCT_SALES}
"""
