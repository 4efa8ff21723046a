WITH messages AS (
    SELECT DISTINCT message_id, section_id, sg_uf, sent_at
    FROM bulletin_feed
    WHERE sg_uf IS NOT NULL AND sent_at IS NOT NULL
), marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY sg_uf ORDER BY sent_at) + INTERVAL 15 MINUTE
        AS after_silence
    FROM messages
), numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY sg_uf ORDER BY sent_at) AS burst
    FROM marked
)
SELECT sg_uf, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS messages,
       count(DISTINCT section_id) AS section_count
FROM numbered
GROUP BY sg_uf, burst
