-- Each statement with at least one line: totals by type (0 when none) and line counts.
WITH s AS (
  SELECT statement_id,
         COALESCE(SUM(CASE WHEN expense_type = 0 THEN amount END), 0) AS o,
         COALESCE(SUM(CASE WHEN expense_type = 1 THEN amount END), 0) AS e,
         COUNT(CASE WHEN expense_type = 0 THEN 1 END) AS ol,
         COUNT(CASE WHEN expense_type = 1 THEN 1 END) AS el
  FROM expenses GROUP BY statement_id)
SELECT st.statement_id, st.building_id, st.year, st.month,
       CAST(o AS DECIMAL(28,2)) AS ordinary_total, CAST(e AS DECIMAL(28,2)) AS extraordinary_total,
       CAST(o + e AS DECIMAL(28,2)) AS total,
       CAST(ol AS BIGINT) AS ordinary_lines, CAST(el AS BIGINT) AS extraordinary_lines
FROM statements st JOIN s USING (statement_id)
