-- uses: deputy_votes
WITH used AS (
    SELECT * FROM deputy_votes WHERE nr_partido IS NOT NULL AND nr_votavel IS NOT NULL
), parties AS (
    SELECT sg_uf, cd_cargo_pergunta, nr_partido, sum(qt_votos)::BIGINT AS party_votes,
           if(cd_cargo_pergunta = 6, federal_seats, state_seats) AS seats
    FROM used JOIN federal_units USING (sg_uf)
    GROUP BY ALL
), won AS (
    SELECT *, row_number() OVER (
        PARTITION BY sg_uf, cd_cargo_pergunta
        ORDER BY party_votes::HUGEINT * 1000000000000 // place DESC, party_votes DESC, nr_partido
    )::INTEGER AS seat_no
    FROM (SELECT *, unnest(range(1, seats + 1)) AS place FROM parties)
    QUALIFY seat_no <= seats
), line_ups AS (
    SELECT sg_uf, cd_cargo_pergunta, nr_partido, nr_votavel, row_number() OVER (
        PARTITION BY sg_uf, cd_cargo_pergunta, nr_partido ORDER BY sum(qt_votos) DESC, nr_votavel
    ) AS place
    FROM used
    WHERE ds_tipo_votavel = 'Nominal'
    GROUP BY sg_uf, cd_cargo_pergunta, nr_partido, nr_votavel
)
SELECT sg_uf, cd_cargo_pergunta, seat_no, nr_partido, party_votes, nr_votavel
FROM won LEFT JOIN line_ups USING (sg_uf, cd_cargo_pergunta, nr_partido, place)
