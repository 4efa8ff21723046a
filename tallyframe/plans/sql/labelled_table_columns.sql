-- uses: published_table_sizes
WITH measures (measure, column_label, column_type) AS (VALUES
    ('state', 'SG_UF', 'string'),
    ('name', 'NM_VOTAVEL', 'string'),
    ('votes_1t', 'VotosUFCandidato-1T', 'int'),
    ('votes_2t', 'VotosUFCandidato-2T', 'int'),
    ('pct_1t', '% Votos UF 1T', 'decimal(5,2)'),
    ('pct_2t', '% Votos UF 2T', 'decimal(5,2)'),
    ('pct_diff', 'Dif. % Votos UF', 'decimal(6,2)'),
    ('votes_diff', 'Dif. VotosUFCandidato', 'int')
), layouts (table_name, folder, measures) AS (VALUES
    ('runoff_choices', 'candidatos_2t', ['name']),
    ('tally_round1', 'votosUFCandidato1t', ['state', 'name', 'votes_1t']),
    ('tally_round2', 'votosUFCandidato2t', ['state', 'name', 'votes_2t']),
    ('share_round1', 'votospercVotosCandidatoUF1t', ['state', 'name', 'pct_1t']),
    ('share_round2', 'percVotosCandidatoUF2t', ['state', 'name', 'pct_2t']),
    ('vote_swing', 'difVotosUFCandidato', ['state', 'name', 'votes_1t', 'votes_2t', 'votes_diff']),
    ('share_swing', 'difPercVotosCandidatoUF', ['state', 'name', 'pct_1t', 'pct_2t', 'pct_diff']),
    ('scorecard', 'tabela_final',
     ['state', 'name', 'votes_1t', 'votes_2t', 'pct_1t', 'pct_2t', 'pct_diff', 'votes_diff'])
)
SELECT folder AS table_name, list_position(layouts.measures, measure) AS column_no, column_label,
       column_type, row_count
FROM layouts
JOIN published_table_sizes USING (table_name)
JOIN measures ON list_contains(layouts.measures, measure)
