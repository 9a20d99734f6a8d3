"""Python worker batches must stay small regardless of how much DNA a task reads. The DNA is synthetic."""

import pytest

from nearloci.kernels import orfs
from nearloci.operators import genes, tiles
from tests.support import to_multiset

N_SCAFFOLDS = 120
GENE = f"ATG{'GCC' * 40}TAA"


@pytest.fixture
def scaffolds(spark, monkeypatch):
    """Return 12 MB of DNA in one partition, one gene per scaffold, and make gene calling fail on batches over 4 MiB."""
    find_orfs = orfs.find_orfs

    def find_orfs_with_size_check(batches, min_bases, sequences):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"A batch has {batch.nbytes} bytes.")
            yield from find_orfs([batch], min_bases, sequences)

    monkeypatch.setattr(orfs, "find_orfs", find_orfs_with_size_check)
    columns = (
        "'g' AS genome",
        "'s' || id AS scaffold",
        f"'{GENE}' || repeat('C', 100000 + int(id)) AS bases",
    )
    return spark.range(N_SCAFFOLDS, numPartitions=1).selectExpr(*columns)


def test_gene_prediction_uses_small_batches(scaffolds):
    assert to_multiset(genes.predict_genes(scaffolds).select("residues")) == {
        (f"M{'A' * 40}*",): N_SCAFFOLDS
    }


def test_gene_call_comparison_uses_small_batches(scaffolds):
    call_exprs = (
        "scaffold || '_1' AS protein",
        "1L AS start_pos",
        f"{len(GENE)}L AS end_pos",
        "1 AS strand",
    )
    comparison_df = genes.compare_gene_calls(
        genes.find_orfs(scaffolds),
        scaffolds.selectExpr("genome", *call_exprs),
        scaffolds,
    )
    assert to_multiset(comparison_df) == to_multiset(
        [("g", *[N_SCAFFOLDS] * 4, 0, 1.0)]
    )


def test_long_scaffold_tiles_use_small_batches(scaffolds, monkeypatch):
    monkeypatch.setattr(tiles, "task_count", lambda spark: 1)
    bases_expr = (
        f"repeat('{GENE}' || repeat('N', 10000 + length(scaffold)), 600) AS bases"
    )
    long_scaffolds = scaffolds.where("scaffold IN ('s0', 's1')").selectExpr(
        "genome", "scaffold", bases_expr
    )
    call_exprs = (
        "scaffold || '_1' AS protein",
        "1L AS start_pos",
        f"{len(GENE)}L AS end_pos",
        "1 AS strand",
    )
    comparison_df = genes.compare_gene_calls(
        genes.find_orfs(long_scaffolds),
        long_scaffolds.selectExpr("genome", *call_exprs),
        long_scaffolds,
    )
    assert to_multiset(comparison_df) == to_multiset([("g", 1200, 2, 2, 2, 1198, 1.0)])
