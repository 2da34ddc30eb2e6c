-- Weekly collections over all payments, each matched payment split once between ordinary
-- and extraordinary by its statement month's line sums (whole payment ordinary when the
-- total is 0 or NULL), rounded per payment half away from zero.
WITH wk AS (
  SELECT payment_id, unit_id, paid_on, amount, year(paid_on) AS year,
         CAST((dayofyear(paid_on) + dayofweek(date_trunc('year', paid_on)) - 1) // 7 + 1 AS INTEGER) AS week
  FROM payments),
weeks AS (SELECT year, week, MIN(paid_on) AS week_start, MAX(paid_on) AS week_end FROM wk GROUP BY 1, 2),
sums AS (
  SELECT st.building_id, st.year, st.month,
         COALESCE(SUM(CASE WHEN g.expense_type = 0 THEN g.amount END), 0) AS o,
         COALESCE(SUM(CASE WHEN g.expense_type = 1 THEN g.amount END), 0) AS e
  FROM statements st LEFT JOIN expenses g USING (statement_id)
  GROUP BY 1, 2, 3),
parts AS (
  SELECT wk.year, wk.week, wk.amount, sums.o, sums.e,
         CAST(wk.amount * 100 AS HUGEINT) * CAST(sums.o * 100 AS HUGEINT) AS num,
         CAST((sums.o + sums.e) * 100 AS HUGEINT) AS den,
         sums.building_id IS NOT NULL AS matched
  FROM wk
  LEFT JOIN units u ON u.unit_id = wk.unit_id
  LEFT JOIN sums ON sums.building_id = u.building_id AND sums.year = year(wk.paid_on)
                AND sums.month = month(wk.paid_on)),
split AS (
  SELECT year, week, matched, amount,
         CASE WHEN den <> 0
              THEN CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // (2 * abs(den))) AS DECIMAL(30,0))
                        * 0.01 AS DECIMAL(38,2))
              ELSE amount END AS ord_part
  FROM parts),
agg AS (
  SELECT year, week,
         COALESCE(SUM(CASE WHEN matched THEN ord_part END), 0) AS o,
         COALESCE(SUM(CASE WHEN matched THEN amount - ord_part END), 0) AS e
  FROM split GROUP BY 1, 2),
t AS (
  SELECT weeks.*, o, e, o + e AS total,
         CAST(SUM(o + e) OVER () * 100 AS HUGEINT) AS s_cents, COUNT(*) OVER () AS n
  FROM weeks JOIN agg USING (year, week))
SELECT year, week, week_start, week_end,
       CAST(o AS DECIMAL(38,2)) AS ordinary, CAST(e AS DECIMAL(38,2)) AS extraordinary,
       CAST(total AS DECIMAL(38,2)) AS total,
       CAST(CAST(sign(s_cents) * ((2 * abs(s_cents) + n) // (2 * n)) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2))
         AS period_avg,
       CAST(SUM(total) OVER (ORDER BY year, week ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS running_total
FROM t
ORDER BY year, week
