-- What each building billed and collected per calendar month.
WITH billed AS (
  SELECT st.building_id, st.year, st.month, SUM(e.amount) AS billed
  FROM statements st JOIN expenses e USING (statement_id) GROUP BY 1, 2, 3),
collected AS (
  SELECT u.building_id, year(p.paid_on) AS year, month(p.paid_on) AS month,
         SUM(p.amount) AS collected, COUNT(*) AS n_payments
  FROM payments p JOIN units u USING (unit_id) GROUP BY 1, 2, 3)
SELECT building_id, year, month,
       CAST(billed AS DECIMAL(28,2)) AS billed,
       CAST(COALESCE(collected, 0) AS DECIMAL(28,2)) AS collected,
       CAST(COALESCE(n_payments, 0) AS BIGINT) AS n_payments,
       CASE WHEN billed <> 0 THEN CAST(COALESCE(collected, 0) AS DOUBLE) / CAST(billed AS DOUBLE) END AS collection_ratio
FROM billed FULL OUTER JOIN collected USING (building_id, year, month)
