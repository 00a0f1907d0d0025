-- Nations with their region name.
SELECT n.n_nationkey, n.n_name, n.n_regionkey, r.r_name
FROM nation n LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
