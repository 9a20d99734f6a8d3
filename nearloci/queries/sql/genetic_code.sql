-- The standard genetic code, for the codons in TCAG order.
SELECT 'TCAG'[n // 16 + 1] || 'TCAG'[n // 4 % 4 + 1] || 'TCAG'[n % 4 + 1] AS codon,
       'FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG'[n + 1] AS residue
FROM range(64) numbers(n)
