"""Each streaming job must converge to the batch result, regardless of row order, batching or replays."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nearloci.plans.hit_search import Searcher
from nearloci.schemas import PROFILE_METADATA, SCORE_COLUMNS
from nearloci.sinks.store import Transaction
from nearloci.sources.tables import Collection
from nearloci.streaming import files, hits
from tests.support import to_multiset, make_df, run_statement

JOBS = {
    "stream_best_hits": lambda read_stream, collection, output: hits.best_hits(
        read_stream("raw_hits"), output
    ),
    "stream_daily_hits": lambda read_stream, collection, output: hits.DailyHits(
        read_stream("raw_hits"), output
    ),
    "stream_operon_alerts": lambda read_stream, collection, output: hits.operon_alerts(
        read_stream("raw_hits"), collection.profile_metadata, output
    ),
    "stream_clusters": lambda read_stream, collection, output: hits.IncrementalClusters(
        read_stream("raw_hits"), collection.orfs, collection.profile_metadata, output
    ),
    "stream_tool_output": lambda read_stream, collection, output: files.ToolOutputPairing(
        read_stream("protein_files"), read_stream("hit_files"), output
    ),
    "stream_search_genomes": lambda read_stream, collection, output: files.GenomeSearch(
        read_stream("genome_files"),
        Searcher(collection.profile_files, collection.cutoffs),
        collection.profile_metadata,
        output,
    ),
}


def deliver(source_dir, target_dir, part_index):
    """Write the given third of each source table to the target directory. Source rows are in random order."""
    for name in ("raw_hits", "genome_files", "protein_files", "hit_files"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            table.take(list(range(part_index, table.num_rows, 3))),
            table_dir / f"{part_index}.parquet",
        )


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_despite_crashes_before_and_after_commit(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    original_commit = Transaction.commit

    def fail_before_commit(transaction):
        raise RuntimeError("stopped")

    def fail_after_commit(transaction):
        original_commit(transaction)
        raise RuntimeError("stopped")

    def restart_job():
        read_stream = Collection(spark, str(tmp_path)).stream
        return JOBS[name](
            read_stream, Collection(spark, awkward_folder), f"{tmp_path}/job"
        ).catch_up()

    for part_index, failing_commit in enumerate(
        [fail_after_commit, fail_before_commit]
    ):
        deliver(awkward_folder, tmp_path, part_index)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(Transaction, "commit", failing_commit)
            restart_job()
    deliver(awkward_folder, tmp_path, 2)
    assert to_multiset(restart_job()) == to_multiset(
        run_statement(awkward_folder, name)
    )


def test_micro_batch_prunes_orf_files_by_genome(spark, tmp_path):
    genes = spark.range(80).selectExpr(
        "'g' || id div 2 AS genome", "'s_' || id % 2 AS protein"
    )
    orfs = genes.selectExpr("*", "1L AS start_pos", "9L AS end_pos", "1 AS strand")
    batch_df = genes.where("genome = 'g7'").selectExpr(
        "*", "'P' AS query_name", *(f"1D AS {name}" for name in SCORE_COLUMNS)
    )
    job = hits.IncrementalClusters(
        batch_df,
        orfs,
        make_df(spark, [("P", "p", None, None)], PROFILE_METADATA),
        str(tmp_path),
    )

    # Corrupt the files that don't contain the batch's genome, so that opening one would fail the batch.
    orf_files = [Path(uri.removeprefix("file:")) for uri in job._orfs.inputFiles()]
    unrelated_files = [
        file
        for file in orf_files
        if "g7" not in pq.ParquetFile(file).read()["genome"].to_pylist()
    ]
    for file in unrelated_files:
        file.write_text("damaged")
    job.process(batch_df, 0)
    assert len(unrelated_files) > len(orf_files) / 2 and to_multiset(
        job.table()
    ) == to_multiset([("g7", "s", 0, 1, 2, 2)])
