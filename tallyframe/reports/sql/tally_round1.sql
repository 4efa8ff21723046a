-- uses: presidential_sums, runoff_choices
SELECT sg_uf, nm_votavel, TRY_CAST(votes AS INTEGER) AS votes_1t
FROM presidential_sums JOIN runoff_choices USING (nm_votavel)
WHERE nr_turno = 1
