WITH RECURSIVE edges AS (
    SELECT DISTINCT *
    FROM (SELECT unnest(input_datasets) AS source, output_dataset AS target FROM task_runs WHERE run_state = 'success')
    WHERE source <> '' AND target <> '' AND source <> target
), paths(upstream, downstream, hops) USING KEY (upstream, downstream) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.upstream, target, p.hops + 1
    FROM paths p JOIN edges ON source = p.downstream
    WHERE p.upstream <> target
        AND NOT EXISTS (SELECT 1 FROM recurring.paths seen
            WHERE seen.upstream = p.upstream AND seen.downstream = target)
)
SELECT * FROM paths
