-- Latest line item per (order, line number); null-key rows all kept.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY l_orderkey, l_linenumber ORDER BY
      l_shipdate DESC NULLS LAST, l_partkey DESC NULLS LAST, l_suppkey DESC NULLS LAST,
      l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST, l_discount DESC NULLS LAST,
      l_tax DESC NULLS LAST, l_returnflag DESC NULLS LAST, l_linestatus DESC NULLS LAST) AS rn
  FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
UNION ALL
SELECT * FROM lineitem WHERE l_orderkey IS NULL OR l_linenumber IS NULL
