"""Compare the gene content of genomes with the operons defined in the metadata."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.operators.clusters import chain_sites
from nearloci.operators.joins import join_aggregate
from nearloci.operators.ordered import rank_by_count
from nearloci.operators.proximity import DEFAULT_THRESHOLD
from nearloci.operators.sites import matched_sites, merged_gene_sets
from nearloci.schemas import CLUSTER_KEY, SCAFFOLD_KEY

_OPERON_KEYS = ["operon_name"]


def operon_members(metadata: DataFrame) -> DataFrame:
    return metadata.where("operon_name IS NOT NULL AND gene IS NOT NULL")


def expected_genes(metadata: DataFrame) -> DataFrame:
    """Return each operon's sorted ``expected`` gene names, including genes that no profile can match."""
    return (
        operon_members(metadata)
        .groupBy(*_OPERON_KEYS)
        .agg(F.expr("sort_array(collect_set(gene)) AS expected"))
    )


def _operon_chains(
    hits: DataFrame, orfs: DataFrame, metadata: DataFrame, threshold: int
) -> DataFrame:
    return chain_sites(
        matched_sites(hits, orfs, operon_members(metadata), _OPERON_KEYS),
        threshold,
        _OPERON_KEYS,
    )


def operon_completeness(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """For each cluster of an operon's genes, compute the fraction of genes present and list the missing ones."""
    copies = _operon_chains(hits, orfs, metadata, threshold).where("n_orfs >= 2")
    return join_aggregate(copies, expected_genes(metadata), _OPERON_KEYS).selectExpr(
        *_OPERON_KEYS,
        *SCAFFOLD_KEY,
        "first_id",
        "last_id",
        "bigint(size(gene_set)) AS n_found",
        "bigint(size(expected)) AS n_expected",
        "size(gene_set) / size(expected) AS completeness",
        "array_join(array_except(expected, gene_set), ',') AS missing_genes",
    )


def operon_calls(
    hits: DataFrame,
    orfs: DataFrame,
    metadata: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Classify operons per genome as intact (one chain), scattered (one scaffold), split (several) or partial."""
    found_genes = (
        _operon_chains(hits, orfs, metadata, threshold)
        .groupBy(*SCAFFOLD_KEY, *_OPERON_KEYS)
        .agg(F.expr("max(size(gene_set)) AS n_best_chain"), merged_gene_sets())
        .groupBy("genome", *_OPERON_KEYS)
        .agg(
            F.expr("max(n_best_chain) AS n_best_chain"),
            F.expr("max(size(gene_set)) AS n_best"),
            merged_gene_sets(),
        )
    )
    return join_aggregate(
        found_genes, expected_genes(metadata), _OPERON_KEYS
    ).selectExpr(
        "genome",
        *_OPERON_KEYS,
        "bigint(size(expected)) AS n_expected",
        "bigint(size(gene_set)) AS n_found",
        "bigint(n_best_chain) AS n_best_chain",
        """CASE size(expected) WHEN n_best_chain THEN 'intact' WHEN n_best THEN 'scattered'
                WHEN size(gene_set) THEN 'split' ELSE 'partial' END AS verdict""",
    )


def gene_presence_matrix(
    colocated: DataFrame, genomes: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Count the ``colocated`` proteins per gene for each of ``genomes``. ``columns`` maps gene to column name."""
    counts = (
        colocated.select("genome", "gene_set")
        .unionByName(genomes.select("genome"), allowMissingColumns=True)
        .groupBy("genome")
        .agg(
            *(
                F.count_if(F.array_contains("gene_set", gene)).alias(name)
                for gene, name in columns.items()
            )
        )
    )
    return counts.withColumn(
        "n_present",
        F.expr(" + ".join(f"int(`{name}` > 0)" for name in columns.values())),
    )


def similar_clusters(clusters: DataFrame, query_genes: Sequence[str]) -> DataFrame:
    """Rank the clusters that share a gene with ``query_genes`` by edit distance, using the closer orientation.

    Each query gene is encoded as one character and all other genes as a shared placeholder, so Spark's built-in
    ``levenshtein`` counts gene-level edits.
    """
    gene_to_char = {
        gene: chr(0x100 + i) for i, gene in enumerate(dict.fromkeys(query_genes))
    }
    char_map = F.map_from_arrays(
        F.lit(list(gene_to_char)), F.lit(list(gene_to_char.values()))
    )
    query = F.lit("".join(gene_to_char[gene] for gene in query_genes))
    distances = (
        clusters.where(F.arrays_overlap("gene_list", F.map_keys(char_map)))
        .withColumn(
            "word",
            F.array_join(
                F.transform("gene_list", lambda gene: char_map[gene]), "", "?"
            ),
        )
        .withColumns(
            {
                "forwards": F.levenshtein("word", query),
                "backwards": F.levenshtein(F.reverse("word"), query),
            }
        )
        .selectExpr(
            *CLUSTER_KEY,
            "least(forwards, backwards) AS n_edits",
            "backwards < forwards AS is_reversed",
        )
    )
    return rank_by_count(distances, "n_edits", "match_rank")
