-- uses: typed_ballots, current_votes
WITH from_feed AS (
    SELECT section_id, nr_turno, nr_votavel, votes AS feed_votes
    FROM current_votes SEMI JOIN polling_sections USING (section_id)
), from_files AS (
    SELECT section_id, nr_turno, nr_votavel, sum(qt_votos)::BIGINT AS file_votes
    FROM typed_ballots JOIN polling_sections USING (sg_uf, nr_zona, nr_secao)
    WHERE cd_cargo_pergunta = 1 AND nr_turno IS NOT NULL AND nr_votavel IS NOT NULL
      AND qt_votos >= 0
    GROUP BY ALL
)
SELECT *, coalesce(file_votes, 0) - coalesce(feed_votes, 0) AS difference
FROM from_feed FULL JOIN from_files USING (section_id, nr_turno, nr_votavel)
WHERE feed_votes IS DISTINCT FROM file_votes
