SELECT sg_uf, to_timestamp(floor(epoch_us(sent_at) / 600000000) * 600) AS window_start,
       count(*) AS messages, coalesce(sum(qt_comparecimento), 0)::BIGINT AS turnout,
       count(*) FILTER (received_at > sent_at + INTERVAL 30 MINUTE) AS late_messages
FROM (SELECT DISTINCT ON (message_id) * FROM bulletin_feed)
WHERE sent_at IS NOT NULL
GROUP BY ALL
