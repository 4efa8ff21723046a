-- uses: typed_ballots
WITH sections AS (
    SELECT nr_turno, sg_uf, nr_zona, nr_secao,
           max(qt_aptos) AS eligible, max(qt_abstencoes) AS abstained
    FROM typed_ballots
    WHERE cd_cargo_pergunta = 1 AND qt_aptos >= 0 AND qt_abstencoes >= 0
      AND nr_zona IS NOT NULL AND nr_secao IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT nr_turno, sg_uf, sum(eligible)::BIGINT AS eligible, sum(abstained)::BIGINT AS abstained,
           100 * sum(abstained) / nullif(sum(eligible), 0) AS pct
    FROM sections
    GROUP BY ALL
)
SELECT sg_uf, a.eligible AS eligible_1t, b.eligible AS eligible_2t,
       a.abstained AS abstained_1t, b.abstained AS abstained_2t,
       a.pct AS pct_1t, b.pct AS pct_2t, b.pct - a.pct AS pct_diff
FROM states a JOIN states b USING (sg_uf)
WHERE a.nr_turno = 1 AND b.nr_turno = 2
