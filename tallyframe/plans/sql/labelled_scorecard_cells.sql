-- uses: runoff_scorecard
SELECT sg_uf, nm_votavel,
       unnest(['VotosUFCandidato-1T', 'VotosUFCandidato-2T', '% Votos UF 1T', '% Votos UF 2T',
               'Dif. % Votos UF', 'Dif. VotosUFCandidato']) AS column_label,
       unnest([3, 4, 5, 6, 7, 8]) AS column_no,
       unnest([votes_1t, votes_2t, pct_1t, pct_2t, pct_diff, votes_diff]::DECIMAL(12, 2)[])
           AS cell_value
FROM runoff_scorecard
