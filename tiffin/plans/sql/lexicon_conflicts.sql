SELECT key_phrase, list_sort(list_distinct(list(phrase))) AS phrases, count(*)::BIGINT AS rows
FROM (SELECT *, regexp_replace(lower(phrase), '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS key_phrase
      FROM feedback_lexicon WHERE active)
GROUP BY key_phrase
HAVING count(*) >= 2 AND count(DISTINCT (phrase, coalesce(category, chr(0)), coalesce(sentiment, chr(0)), category IS NULL, sentiment IS NULL)) >= 2
