-- Cumulative upper bound of every stored profile row and whether its profile is valid.
WITH validity AS (
    SELECT profile_name,
           bool_and(kind IN ('normal', 'missing_fields', 'extra_quotes', 'negative_price', 'huge_price',
                             'future_timestamp', 'malformed_json', 'duplicate', 'null_values', 'sql_injection',
                             'binary_garbage', 'encoding_problem', 'empty_record'))
           AND count(*) = count(DISTINCT kind)
           AND bool_and(probability IS NOT NULL AND probability >= 0)
           AND coalesce(sum(probability) <= 1 + 1e-9, false) AS profile_valid
    FROM anomaly_profiles
    GROUP BY profile_name
)
SELECT p.profile_name,
       p.position,
       p.kind,
       p.probability,
       CASE WHEN count(*) FILTER (WHERE p.probability IS NULL) OVER w = 0 THEN sum(p.probability) OVER w END
           AS upper_bound,
       v.profile_valid
FROM anomaly_profiles p JOIN validity v USING (profile_name)
WINDOW w AS (PARTITION BY p.profile_name ORDER BY p.position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
