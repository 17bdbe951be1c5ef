"""Brute-force DuckDB reference queries for the corpus query columns that SQL can express."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TOKENIZED_DOCS = f"""
SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words FROM documents
"""
_NGRAMS = """
SELECT doc_id, unnest(range(1, len(words) - {0} + 2)) AS start,
       unnest([array_to_string(words[i : i + {0} - 1], ' ')
               FOR i IN range(1, len(words) - {0} + 2)]) AS phrase
FROM split
"""
_COMPONENTS = """
reached (id, other) AS (
  SELECT id, id FROM nodes UNION SELECT reached.id, b FROM reached JOIN links ON a = other
), components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

REPEATED_PASSAGES = f"""
WITH split AS ({_TOKENIZED_DOCS}),
removed AS (
  SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
  FROM (FROM ({_NGRAMS.format(35)}) QUALIFY count(*) OVER (PARTITION BY phrase) > 1)
), kept AS (
  SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
  FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
  ANTI JOIN removed USING (doc_id, place)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

SECRET_COUNTS = """
SELECT doc_id,
       len([found FOR found IN regexp_extract_all(
              text,
              '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2
            ) IF length(found) >= 6]) AS n_assign,
       len([found FOR found IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(found) >= 20])
         AS n_access,
       len([found FOR found IN regexp_extract_all(text, '[0-9a-f]+') IF length(found) >= 24])
         AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""

TEXT_MEASURES = f"""
WITH split AS ({_TOKENIZED_DOCS}),
repeats AS (
  SELECT doc_id, len(list_distinct(flatten(list(range(start, start + 3))))) AS covered
  FROM (FROM ({_NGRAMS.format(3)}) QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT *, [line FOR line IN string_split(text, chr(10)) IF len({_WORDS.format("line")}) > 0]
                  AS lines FROM split)
LEFT JOIN repeats USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules (parent, start, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
         ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), places AS (
  SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages
), fitting AS (
  SELECT page_id, verdict, parent || start AS rule,
         ends_with('.' || host, '.' || parent) AND starts_with(path, start) AS as_written
  FROM places, rules
  WHERE as_written
     OR ends_with('.' || regexp_replace(host, '^.*@|[.]?(:[0-9]*)?$', '', 'g'), '.' || parent)
        AND starts_with(if(path = '', '/', path), start)
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY as_written DESC, length(rule) DESC) = 1
)
SELECT page_id, host, path, if(as_written, rule, NULL) AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM places LEFT JOIN fitting USING (page_id)
"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
             max(page_id) OVER (PARTITION BY payload) AS last_id FROM pages)
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
  FROM nodes
  WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN vector])
    AND list_bool_or([x != 0 FOR x IN vector])
), links AS MATERIALIZED (
  SELECT one.id AS a, other.id AS b FROM usable one JOIN usable other ON one.id != other.id
  WHERE CASE WHEN len(one.vector) = len(other.vector)
             THEN list_cosine_similarity(one.vector, other.vector) >= 0.9 END
), {_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE nodes AS MATERIALIZED (
  SELECT doc_id AS id, list_distinct([
           array_to_string(words[i : i + 4], ' ')
           FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
  FROM (SELECT doc_id, {_WORDS.format(_LOWER.format("text"))} AS words FROM documents)
), held AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS MATERIALIZED (
  SELECT one.id AS a, other.id AS b FROM held one JOIN held other USING (shingle)
  GROUP BY a, b, one.size, other.size
  HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), {_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""
