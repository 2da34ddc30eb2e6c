-- Weekly collections per building of payments matched to a statement month with lines,
-- each split once between ordinary and extraordinary, with running totals per building.
WITH sums AS (
  SELECT st.building_id, st.year, st.month, COUNT(g.expense_id) AS n_lines,
         COALESCE(SUM(CASE WHEN g.expense_type = 0 THEN g.amount END), 0) AS o,
         COALESCE(SUM(CASE WHEN g.expense_type = 1 THEN g.amount END), 0) AS e
  FROM statements st LEFT JOIN expenses g USING (statement_id)
  GROUP BY 1, 2, 3),
parts AS (
  SELECT u.building_id, year(p.paid_on) AS year,
         CAST((dayofyear(p.paid_on) + dayofweek(date_trunc('year', p.paid_on)) - 1) // 7 + 1 AS INTEGER) AS week,
         p.amount,
         CAST(p.amount * 100 AS HUGEINT) * CAST(sums.o * 100 AS HUGEINT) AS num,
         CAST((sums.o + sums.e) * 100 AS HUGEINT) AS den
  FROM payments p JOIN units u USING (unit_id)
  JOIN sums ON sums.building_id = u.building_id AND sums.year = year(p.paid_on) AND sums.month = month(p.paid_on)
  WHERE sums.n_lines > 0),
split AS (
  SELECT building_id, year, week, amount,
         CASE WHEN den <> 0
              THEN CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(30,0))
                        * 0.01 AS DECIMAL(38,2))
              ELSE amount END AS ord_part
  FROM parts),
w AS (
  SELECT building_id, year, week, SUM(ord_part) AS o, SUM(amount - ord_part) AS e, COUNT(*) AS n
  FROM split GROUP BY 1, 2, 3)
SELECT building_id, year, week, CAST(o AS DECIMAL(38,2)) AS ordinary, CAST(e AS DECIMAL(38,2)) AS extraordinary,
       CAST(o + e AS DECIMAL(38,2)) AS total, CAST(n AS BIGINT) AS n_payments,
       CAST(SUM(o + e) OVER (PARTITION BY building_id ORDER BY year, week ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2))
         AS running_total
FROM w
