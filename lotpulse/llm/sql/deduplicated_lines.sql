WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS position
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, position, list(line) OVER ahead AS content
    FROM lines
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
later AS (
    SELECT doc_id, position
    FROM windows
    WHERE len(content) = 3 AND regexp_matches(array_to_string(content, ''), '[^ \t-\r]')
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, position) > 1
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(position, position + 3)) AS position FROM later
),
spans AS (
    SELECT doc_id, min(position) AS first, max(position) + 1 AS stop
    FROM (
        SELECT *, position - row_number() OVER (PARTITION BY doc_id ORDER BY position) AS run
        FROM covered
    )
    GROUP BY doc_id, run
),
removed AS (
    SELECT doc_id, sum(stop - first) AS n, string_agg(first || ':' || stop, ',' ORDER BY first) AS listed
    FROM spans
    GROUP BY doc_id
),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY position) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, position)
    GROUP BY doc_id
)
SELECT
    doc_id,
    CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(n, 0)::BIGINT AS n_removed_lines,
    coalesce(listed, '') AS removed_spans
FROM documents
LEFT JOIN kept USING (doc_id)
LEFT JOIN removed USING (doc_id)
