"""DuckDB SQL reference implementations for some of `queries`, written for clarity, not scale."""

SITE_BOILERPLATE_REMOVAL_SQL = """
    WITH lines AS (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place,
               trim(line, ' ' || chr(9) || chr(13)) AS content
        FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ),
    distinct_pages AS (
        SELECT DISTINCT source, list_sort(list(DISTINCT content) FILTER (content <> '')) AS contents
        FROM lines GROUP BY doc_id, source
    ),
    boilerplate AS (
        SELECT source, content, true AS goes
        FROM (
            SELECT source, unnest(contents) AS content, total
            FROM (SELECT *, count(*) OVER (PARTITION BY source) AS total FROM distinct_pages)
        )
        GROUP BY source, content, total HAVING count(*) >= 2 AND count(*) * 50 > total
    ),
    cleaned AS (
        SELECT doc_id, count(goes) AS n_dropped_lines,
               coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS kept
        FROM lines LEFT JOIN boilerplate
          ON boilerplate.source IS NOT DISTINCT FROM lines.source
         AND boilerplate.content = lines.content
        GROUP BY doc_id
    )
    SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN kept END AS text, n_dropped_lines
    FROM documents JOIN cleaned USING (doc_id)"""

# Applies the URL rules only, which gives the final verdict as long as no page declares an alias.
URL_RULE_VERDICTS_SQL = """
    WITH rules(action, domain, prefix) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    ),
    located AS (
        SELECT page_id,
               translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages
    )
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
           coalesce(arg_max(action, length(domain || prefix)), 'allow') AS verdict
    FROM located LEFT JOIN rules
      ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
    GROUP BY page_id, host, path"""

TOP_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
    )
    SELECT query.vec_id AS query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, other.vec_id))::INTEGER
               AS rank,
           other.vec_id, score
    FROM vectors AS query
    JOIN vectors AS other ON other.vec_id <> query.vec_id,
    LATERAL (SELECT list_inner_product(query.vector, other.vector)::BIGINT AS score)
    WHERE query.vec_id % 100 = 0
    QUALIFY rank <= 10"""
