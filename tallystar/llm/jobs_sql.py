"""Brute-force DuckDB SQL reference queries for the corpus jobs that can be expressed in SQL."""


def _components_sql(ids_relation: str) -> str:
    """Build CTEs that map each id in `ids_relation` to the minimum id reachable via the symmetric ``links`` table."""
    return f"""reach(id, other) AS (
    SELECT id, id FROM {ids_relation} UNION SELECT id, b FROM reach JOIN links ON other = a
), components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""


def _ascii_lower(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


DOCUMENT_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all({_ascii_lower("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM worded)
    WINDOW w AS (PARTITION BY id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (id) GROUP BY id
), overlapping AS (
    SELECT x.id AS a, y.id AS b, count(*) AS shared FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM overlapping JOIN sizes AS x ON x.id = a JOIN sizes AS y ON y.id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
), {_components_sql("sizes")}
SELECT id AS doc_id, n AS n_shingles, component_id, id = component_id AS kept FROM sizes JOIN components USING (id)
"""

_FINITE_VECTORS = """(
    SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE directed AS (
    FROM {_FINITE_VECTORS} WHERE list_dot_product(v, v) > 0
), links AS (
    SELECT x.id AS a, y.id AS b FROM directed AS x JOIN directed AS y ON x.id <> y.id
    WHERE list_cosine_similarity(x.v, y.v) >= 0.9
), {_components_sql("(SELECT vec_id AS id FROM embeddings)")}
SELECT id AS vec_id, count(b) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links ON id = a GROUP BY id, component_id
"""

NEAREST_EMBEDDINGS = f"""
WITH integers AS (SELECT id, [floor(256 * x) FOR x IN v] AS v FROM {_FINITE_VECTORS}), scored AS (
    SELECT q.id AS query_id, c.id AS vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM integers AS q JOIN integers AS c ON q.id <> c.id WHERE q.id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(verdict, site, folder) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), fitted AS (
    SELECT page_id, host, path, site || folder AS rule, verdict,
           CASE WHEN site IS NOT NULL OR path = '' THEN NULL
                WHEN host LIKE '%casino%' THEN '*casino*/**'
                WHEN host LIKE '%-bets.%' THEN '*-bets.*/**'
                WHEN host LIKE 'adult-%' THEN 'adult-*/**'
                WHEN host LIKE '%.adult-%' THEN '*.adult-*/**'
                WHEN host LIKE '%-pills.%' THEN '*-pills.*/**'
                WHEN host LIKE '%spam-%' THEN '*spam-*/**'
                WHEN host LIKE 'ads-%' THEN 'ads-*/**'
                WHEN host LIKE '%.ads-%' THEN '*.ads-*/**'
                WHEN path LIKE '%.exe' THEN '*/**.exe'
                WHEN path LIKE '%.zip' THEN '*/**.zip' END AS junk_pattern
    FROM parts LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || folder) DESC) = 1
)
SELECT * REPLACE (coalesce(verdict, IF(junk_pattern IS NULL, 'allow', 'block')) AS verdict) FROM fitted
"""
