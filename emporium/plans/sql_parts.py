"""DuckDB SQL fragments stating the parsing rules, used by the oracle SQL of each analysis.

The oracle SQL (the ``*_sql.py`` modules beside each analysis) restates what
an analysis returns in plain SQL over the raw tables registered as views
under their own names. The tests run it in DuckDB and compare.
"""

from __future__ import annotations

MDY_SHAPE = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"


def mdy(x: str) -> str:
    """Month/day/year text to a DATE, null for anything else."""
    return f"(CASE WHEN regexp_full_match({x}, '{MDY_SHAPE}') THEN try_strptime({x}, '%m/%d/%Y')::DATE END)"


def money(x: str, keep_point: bool = True) -> str:
    """Money text to DECIMAL(10,2) after stripping '$', ',' and white space (and '.' if asked)."""
    strip = "[$,\\s]" if keep_point else "[$.,\\s]"
    shape = "[0-9]+(\\.[0-9]+)?" if keep_point else "[0-9]+"
    s = f"regexp_replace({x}, '{strip}', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '{shape}') THEN try_cast({s} AS DECIMAL(10,2)) END)"


def age(birthday_date: str, as_of: str = "2022-01-01") -> str:
    """Completed years from a DATE to the reference day."""
    ref = f"DATE '{as_of}'"
    return (
        f"(year({ref}) - year({birthday_date}) - CASE WHEN month({ref}) < month({birthday_date}) "
        f"OR (month({ref}) = month({birthday_date}) AND day({ref}) < day({birthday_date})) THEN 1 ELSE 0 END)"
    )


def age_band(a: str) -> str:
    """Bands of the business questions; null ages in the last band."""
    return (
        f"(CASE WHEN {a} < 18 THEN 'Under 18' WHEN {a} BETWEEN 18 AND 24 THEN '18-24' "
        f"WHEN {a} BETWEEN 25 AND 34 THEN '25-34' WHEN {a} BETWEEN 35 AND 44 THEN '35-44' "
        f"WHEN {a} BETWEEN 45 AND 54 THEN '45-54' ELSE '55 and above' END)"
    )


def age_group(a: str) -> str:
    """Half-open dashboard bins; null outside [0, 100)."""
    return (
        f"(CASE WHEN {a} >= 0 AND {a} < 18 THEN '0-18' WHEN {a} >= 18 AND {a} < 30 THEN '19-30' "
        f"WHEN {a} >= 30 AND {a} < 40 THEN '31-40' WHEN {a} >= 40 AND {a} < 50 THEN '41-50' "
        f"WHEN {a} >= 50 AND {a} < 60 THEN '51-60' WHEN {a} >= 60 AND {a} < 100 THEN '60+' END)"
    )


# Customers with their parsed age, as a derived table.
CUSTOMER_AGES = f"(SELECT *, {age(mdy('birthday'))} AS age FROM shoppers)"

# Buying customers' metrics, as a derived table.
PURCHASE_METRICS = """(
    SELECT o.customer_key, count(DISTINCT o.order_number) AS purchase_frequency,
           coalesce(sum(o.quantity), 0)::BIGINT AS quantity,
           coalesce(sum(o.quantity), 0)::DOUBLE / count(DISTINCT o.order_number) AS aov
    FROM order_lines o
    WHERE o.customer_key IN (SELECT customer_key FROM shoppers)
    GROUP BY o.customer_key
)"""
