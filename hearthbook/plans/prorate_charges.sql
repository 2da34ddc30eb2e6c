-- Each statement's total split among its building's units by share percentage.
WITH t AS (SELECT statement_id, CAST(SUM(amount) AS DECIMAL(20,2)) AS total FROM expenses GROUP BY statement_id)
SELECT u.unit_id, st.statement_id, st.building_id, st.year, st.month,
       CAST(t.total AS DECIMAL(28,2)) AS statement_total, u.share_pct,
       CAST(ROUND(t.total * u.share_pct * 0.01, 6) AS DECIMAL(24,6)) AS charge
FROM statements st JOIN t USING (statement_id) JOIN units u ON u.building_id = st.building_id
