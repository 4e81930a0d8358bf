"""DuckDB reference queries for the shopper jobs."""

from itertools import combinations

from tamiz.plans.sql_fragments import NUMERIC_SUMMARY, finite_or_null, unpivot
from tamiz.plans.tables import SHOPPERS

_TEXT_COLUMNS = SHOPPERS.of_type("string")

PREPARED_SHOPPERS = f"""
SELECT customer_id, age, gender, item_purchased, category, purchase_amount_usd AS purchase_amount, season,
       coalesce(rating, median(rating) FILTER (category IS NOT NULL) OVER (PARTITION BY category)) AS review_rating,
       subscription_status, discount_applied, frequency_of_purchases,
       CASE WHEN age <= cuts[1] THEN 'Young Adult' WHEN age <= cuts[2] THEN 'Adult'
            WHEN age <= cuts[3] THEN 'Middle-aged' WHEN age > cuts[3] THEN 'Senior' END AS age_group,
       CASE frequency_of_purchases WHEN 'Weekly' THEN 7 WHEN 'Fortnightly' THEN 14 WHEN 'Bi-Weekly' THEN 14
            WHEN 'Monthly' THEN 30 WHEN 'Quarterly' THEN 90 WHEN 'Every 3 Months' THEN 90
            WHEN 'Annually' THEN 365 END AS purchase_frequency_days
FROM (SELECT *, {finite_or_null("review_rating")} AS rating,
             (SELECT quantile_cont(age, [0.25, 0.5, 0.75]) FROM shoppers) AS cuts
      FROM shoppers)"""

COLUMN_SUMMARIES = f"""
SELECT variable AS column_name, CAST(coalesce(sum(n) FILTER (value IS NOT NULL), 0) AS BIGINT) AS n_values,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS n_missing, count(value) AS n_distinct,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (SELECT *, count(*) AS n FROM ({unpivot("shoppers", _TEXT_COLUMNS)}) GROUP BY ALL) GROUP BY 1
UNION ALL BY NAME
SELECT variable AS column_name, count(value) AS n_values, count(*) - count(value) AS n_missing, {NUMERIC_SUMMARY}
FROM ({unpivot("shoppers", ["age", "purchase_amount_usd", "review_rating"], finite_or_null("CAST({} AS DOUBLE)"))})
GROUP BY 1"""

REDUNDANT_COLUMNS = "\nUNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_rows, count(*) FILTER ({a} = {b}) AS n_equal,
       n_rows - n_equal AS n_mismatch, n_mismatch = 0 AS all_equal FROM shoppers"""
    for a, b in combinations(sorted(_TEXT_COLUMNS), 2)
)
