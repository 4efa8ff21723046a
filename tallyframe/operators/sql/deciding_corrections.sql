-- The valid correction that was issued last for each bulletin line.
SELECT *
FROM ballot_corrections
WHERE change_kind = 'remove' OR (change_kind = 'set' AND qt_votos >= 0)
QUALIFY row_number() OVER (
    PARTITION BY sg_uf, nr_zona, nr_secao, nr_turno, cd_cargo_pergunta, nr_votavel
    ORDER BY issued_at DESC, correction_id DESC) = 1
