WITH runs AS (
    SELECT upper(unnest(regexp_extract_all(sequence, '[ACGTacgt]{21,}'))) AS bases FROM stored_reads
), windows AS (
    SELECT substr(bases, unnest(range(1, length(bases) - 19)), 21) AS kmer FROM runs
)
SELECT multiplicity, count(*) AS n_kmers
FROM (SELECT count(*) AS multiplicity FROM windows GROUP BY least(kmer, reverse(translate(kmer, 'ACGT', 'TGCA'))))
GROUP BY multiplicity
