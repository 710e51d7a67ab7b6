-- uses: integrity_checks identity_report coverage_gates breadth_gates anchor_checks reconcile_returns
-- uses: benchmark_crosscheck factor_replication
WITH checked AS (
    SELECT 'integrity' AS gate, count(*) AS n_checked, count(*) FILTER (n_violations > 0) AS n_failed
    FROM integrity_checks WHERE table_name <> 'raw_price_staging'
    UNION ALL SELECT 'identity', count(*), count(*) FILTER (n > 0)
              FROM identity_report WHERE metric IN ('isin_spanning_entities', 'ticker_conflicts')
    UNION ALL SELECT 'completeness', count(*), count(*) FILTER (NOT passed) FROM coverage_gates
    UNION ALL SELECT 'breadth', count(*), count(*) FILTER (NOT passed) FROM breadth_gates
    UNION ALL SELECT 'anchors', count(*), count(*) FILTER (NOT passed) FROM anchor_checks
    UNION ALL SELECT 'vendor_returns', count(*), count(*) FILTER (NOT passed) FROM reconcile_returns
    UNION ALL SELECT 'independent_extract', count(*), count(*) FILTER (NOT passed) FROM benchmark_crosscheck
    UNION ALL SELECT 'factors', count(DISTINCT factor_name), count(DISTINCT factor_name) FILTER (NOT passed)
              FROM factor_replication
), gates AS (SELECT *, n_checked > 0 AND n_failed = 0 AS passed FROM checked)
SELECT * FROM gates UNION ALL SELECT 'all', count(*), count(*) FILTER (NOT passed), bool_and(passed) FROM gates
