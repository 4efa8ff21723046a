-- uses: presidential_sums
SELECT sg_uf, nm_votavel, TRY_CAST(votes AS INTEGER) AS votes_2t
FROM presidential_sums
WHERE nr_turno = 2
