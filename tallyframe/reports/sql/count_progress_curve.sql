-- uses: typed_ballots
WITH arrivals AS (
    SELECT nr_turno, date_trunc('minute', received_at) AS minute_start, nr_votavel,
           sum(qt_votos) AS votes
    FROM typed_ballots
    WHERE cd_cargo_pergunta = 1 AND nr_turno IN (1, 2) AND qt_votos > 0
      AND ds_tipo_votavel = 'Nominal' AND nr_votavel IS NOT NULL AND received_at IS NOT NULL
    GROUP BY ALL
), curve AS (
    SELECT nr_turno, minute_start, nr_votavel,
           sum(coalesce(votes, 0)) OVER (PARTITION BY nr_turno, nr_votavel ORDER BY minute_start)
               ::BIGINT AS running_votes
    FROM (SELECT DISTINCT nr_turno, minute_start FROM arrivals)
    JOIN (SELECT DISTINCT nr_turno, nr_votavel FROM arrivals) USING (nr_turno)
    LEFT JOIN arrivals USING (nr_turno, minute_start, nr_votavel)
)
SELECT *, 100 * running_votes / sum(running_votes) OVER same_minute AS running_pct,
       running_votes = max(running_votes) OVER same_minute AS in_lead
FROM curve
WINDOW same_minute AS (PARTITION BY nr_turno, minute_start)
