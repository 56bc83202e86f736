"""DuckDB reference queries that tests use to verify the output of some corpus jobs."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS width FROM benchmark
), windows AS (
    SELECT item_id, width, array_to_string(words[start : start + width - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(start)
    WHERE width > 0
), places AS (
    SELECT row, unnest(range(len(words))) AS start, unnest(words) AS word FROM docs
), ahead AS (
    SELECT row, start,
           list(word) OVER (PARTITION BY row ORDER BY start
                            ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM places
), stretches AS (
    SELECT row, start, width, array_to_string(words[1 : width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width, split_part(passage, ' ', 1) AS opening FROM windows)
        ON words[1] = opening
), found AS MATERIALIZED (
    SELECT row, item_id, start, width FROM stretches JOIN windows USING (width, passage)
), runs AS (
    SELECT row, count(*) AS length
    FROM (SELECT row, place - row_number() OVER (PARTITION BY row ORDER BY place) AS run
          FROM (SELECT DISTINCT row, unnest(range(start, start + width)) AS place FROM found))
    GROUP BY row, run
), hits AS (
    SELECT row, sum(length)::BIGINT AS hit, max(length) AS longest FROM runs GROUP BY row
), sources AS (
    SELECT row, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids FROM found GROUP BY row
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(hit, 0) AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
       coalesce(longest, 0) AS longest_run
FROM docs LEFT JOIN hits USING (row) LEFT JOIN sources USING (row)
"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), split AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, best.rule,
       coalesce(best.verdict, if(list_has_any(string_split_regex(host, '[^a-z]+'), [
           'ads', 'adult', 'bet', 'bets', 'betting', 'casino', 'escort', 'pills', 'poker', 'porn',
           'spam', 'viagra', 'xxx']), 'block', 'allow')) AS verdict
FROM split LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, rules.verdict
    FROM rules
    WHERE ends_with('.' || split.host, '.' || rules.host) AND starts_with(split.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
"""
