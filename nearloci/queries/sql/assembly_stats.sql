-- uses: fasta_scan
SELECT genome, count(*) AS n_scaffolds, sum(size)::BIGINT AS n_bases, max(size) AS longest,
       max(size) FILTER (2 * at_least_as_long >= total) AS n50,
       sum(size - n_acgt)::BIGINT AS n_ambiguous, sum(n_gc) / nullif(sum(n_acgt), 0) AS gc_share
FROM (
    SELECT genome, n_bases AS size, sum(n_bases) OVER (PARTITION BY genome) AS total,
           sum(n_bases) OVER (PARTITION BY genome ORDER BY n_bases DESC) AS at_least_as_long,
           length(regexp_replace(bases, '[^ACGTacgt]+', '', 'g')) AS n_acgt,
           length(regexp_replace(bases, '[^CGcg]+', '', 'g')) AS n_gc
    FROM fasta_scan
    WHERE n_bases > 0
)
GROUP BY genome
