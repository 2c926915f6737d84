"""DuckDB SQL equivalents of the graph queries."""

_LINKS = """
links AS MATERIALIZED (
    SELECT DISTINCT src_id, dst_id FROM citation_edges WHERE src_id <> dst_id
), degrees AS MATERIALIZED (
    SELECT id, count(*) FILTER (is_cited) AS cited_by, count(*) FILTER (NOT is_cited) AS cites
    FROM (SELECT src_id AS id, false AS is_cited FROM links UNION ALL SELECT dst_id, true FROM links)
    GROUP BY id
)"""

PAIR_GRAPH_FEATURES_SQL = """
WITH cited AS (
    SELECT src_id, dst_id FROM train_pairs WHERE label = 1 AND src_id <> dst_id
), neighbours AS (
    SELECT src_id AS id, dst_id AS via FROM cited UNION SELECT dst_id, src_id FROM cited
), degrees AS (
    SELECT id, count(*) AS degree FROM neighbours GROUP BY id
), pairs AS (
    SELECT DISTINCT src_id, dst_id FROM test_pairs WHERE src_id <> dst_id
), shared AS (
    SELECT src_id, dst_id, count(*) AS common, sum(1 / ln(degree)) AS weighted
    FROM pairs
    JOIN neighbours of_source ON of_source.id = src_id
    JOIN neighbours of_target ON of_target.id = dst_id AND of_target.via = of_source.via
    JOIN degrees ON degrees.id = of_source.via
    GROUP BY ALL
)
SELECT src_id, dst_id, coalesce(citing.degree, 0) AS src_degree, coalesce(target.degree, 0) AS dst_degree,
       coalesce(common, 0) AS common_neighbours, coalesce(common / (src_degree + dst_degree - common), 0) AS jaccard,
       coalesce(weighted, 0) AS weighted_neighbours
FROM pairs
LEFT JOIN shared USING (src_id, dst_id)
LEFT JOIN degrees citing ON citing.id = src_id
LEFT JOIN degrees target ON target.id = dst_id
"""

TWO_HOP_CANDIDATES_SQL = f"""
WITH {_LINKS}, reached AS (
    SELECT near.src_id, far.dst_id, count(*) AS paths
    FROM links near JOIN links far ON far.src_id = near.dst_id
    WHERE near.src_id <> far.dst_id
    GROUP BY ALL
)
SELECT * FROM reached ANTI JOIN links USING (src_id, dst_id)
"""

# Compute PageRank by summing damped walks of up to 200 steps; longer walks weigh less than 0.85 ** 200, about 1e-14.
CITATION_RANK_SQL = f"""
WITH RECURSIVE {_LINKS}, walks(steps, id, mass) AS (
    SELECT 0, id, 1::DOUBLE FROM degrees
    UNION ALL
    SELECT steps + 1, dst_id, 0.85 * sum(mass / cites)
    FROM walks JOIN degrees USING (id) JOIN links ON src_id = id
    WHERE steps < 200
    GROUP BY ALL
)
SELECT id, cited_by, cites, sum(mass) / (SELECT sum(mass) FROM walks) AS influence
FROM degrees JOIN walks USING (id)
GROUP BY id, cited_by, cites
"""

CITATION_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS}, both_ways AS MATERIALIZED (
    SELECT src_id, dst_id FROM links UNION ALL SELECT dst_id, src_id FROM links
), smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM degrees
    UNION ALL
    SELECT known.id, min(changed.component)
    FROM smallest changed
    JOIN both_ways ON src_id = changed.id
    JOIN recurring.smallest known ON known.id = dst_id
    WHERE changed.component < known.component
    GROUP BY known.id
)
SELECT id, component, count(*) OVER (PARTITION BY component) AS component_size FROM smallest
"""
