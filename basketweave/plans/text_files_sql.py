"""DuckDB reference queries for the jobs in `text_files` that read tables of raw text lines."""


def trim_sql(text_expr: str) -> str:
    """Build SQL that strips leading and trailing spaces and control characters."""
    return rf"regexp_replace({text_expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


NUMBERED_LINES_CTE = """
numbered AS (
    SELECT *, CAST(CAST('0x' || left(md5(basket_id || ':42'), 8) AS BIGINT) % 1000 AS INT)
        AS customer_id
    FROM (
        SELECT row_number() OVER (ORDER BY file_name, byte_offset) - 1 AS basket_id, line_text
        FROM basket_lines
    )
)"""

PARSED_CATEGORY_CTES = f"""
fields AS (SELECT line_text, string_split(line_text, ',') AS field FROM category_lines),
paths AS (
    SELECT line_text, {trim_sql("field[1]")} AS product,
           list_transform(
               string_split(regexp_replace(field[2], '/+$', ''), '/'),
               lambda piece: {trim_sql("piece")}
           ) AS categories
    FROM fields
),
parsed AS (
    SELECT *, categories[1] AS class, categories[2] AS subclass,
           CASE WHEN NOT contains(line_text, ',') OR product = '' THEN 'malformed'
                WHEN categories[1] NOT IN ('', '?') AND categories[2] NOT IN ('', '?') THEN 'kept'
                ELSE 'uncategorized' END AS status
    FROM paths
),
known AS (SELECT product, categories, class, subclass FROM parsed WHERE status = 'kept')"""

ASSIGNED_CUSTOMERS = (
    f"WITH {NUMBERED_LINES_CTE} SELECT basket_id, customer_id FROM numbered"
)

TAXONOMY_VIOLATIONS = f"""
WITH {PARSED_CATEGORY_CTES}
SELECT status AS problem, CASE status WHEN 'malformed' THEN line_text ELSE product END AS subject,
       count(*) AS n
FROM parsed WHERE status <> 'kept' GROUP BY ALL
UNION ALL
SELECT 'repeated_product', product, count(*) AS n FROM known GROUP BY product HAVING n > 1
UNION ALL
SELECT 'conflicting_product', product, count(DISTINCT (class, subclass)) AS n
FROM known GROUP BY product HAVING n > 1
UNION ALL
SELECT 'split_subclass', subclass, count(DISTINCT class) AS n
FROM known GROUP BY subclass HAVING n > 1
"""
