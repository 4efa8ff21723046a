-- The message that stands for each section and round.
SELECT *
FROM bulletin_feed
QUALIFY row_number() OVER (
    PARTITION BY section_id, nr_turno ORDER BY revision DESC, message_id DESC) = 1
