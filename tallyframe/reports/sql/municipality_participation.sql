-- uses: typed_ballots
WITH sections AS (
    SELECT sg_uf, nm_municipio, nr_turno, nr_zona, nr_secao, max(qt_aptos) AS voters,
           max(qt_comparecimento) AS came, max(qt_eleitores_biometria_nh) AS failed
    FROM typed_ballots
    WHERE nr_turno IN (1, 2)
      AND qt_aptos >= 0 AND qt_comparecimento >= 0 AND qt_eleitores_biometria_nh >= 0
      AND COLUMNS(['sg_uf', 'nm_municipio', 'nr_zona', 'nr_secao']) IS NOT NULL
    GROUP BY ALL
)
SELECT sg_uf, nm_municipio, nr_turno, count(*) AS section_count, sum(voters)::BIGINT AS eligible,
       sum(came)::BIGINT AS turnout, sum(failed)::BIGINT AS unmatched,
       100 * turnout / nullif(eligible, 0) AS turnout_pct,
       100 * unmatched / nullif(turnout, 0) AS unmatched_pct
FROM sections
GROUP BY sg_uf, nm_municipio, nr_turno
