"""Command-line interface for running the analysis on genomes, external tool output or TSV tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from nearloci.functions.names import stem_from_path
from nearloci.operators.proximity import NO_THRESHOLD
from nearloci.operators.ranking import BEST_HIT_SCOPES
from nearloci.plans.gene_calls import GENE_CALLERS
from nearloci.plans.genome_search import search_genomes
from nearloci.plans.operons import (
    OperonSettings,
    find_operons_from_merged,
    find_operons_from_tool_output,
    find_operons_from_tsv,
)
from nearloci.plans.verification import (
    INTEGRITY_FAILURES,
    record_result_checksums,
    verify_output,
)
from nearloci.plans.withdrawals import withdraw_absent, withdraw_genomes
from nearloci.schemas import CUTOFFS
from nearloci.session import build_session
from nearloci.sinks.profiles import concatenate_profile_files
from nearloci.sinks.tsv import write_tsv
from nearloci.sources.fasta import latest_per_genome
from nearloci.sources.files import FolderFiles
from nearloci.sources.tsv import read_tsv


def build_parser() -> argparse.ArgumentParser:
    path_opts = {"nargs": "+", "required": True, "metavar": "PATH"}
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--metadata", **path_opts, help="TSV with the columns hmm_name, gene and color"
    )
    shared.add_argument(
        "--output", required=True, help="folder for the results; use it again to resume"
    )
    shared.add_argument(
        "--name",
        required=True,
        help="what to call the operon in the names of the results",
    )
    shared.add_argument(
        "--anchor", help="gene that should point to the right on the gene maps"
    )
    shared.add_argument(
        "--threshold",
        type=int,
        default=NO_THRESHOLD,
        help="keep only hits at most this many genes from another; by default all are kept",
    )
    shared.add_argument(
        "--best-per",
        choices=BEST_HIT_SCOPES,
        help="keep only the best hits before measuring",
    )
    shared.add_argument(
        "--no-drawings",
        action="store_true",
        help="write the gene maps only as a table, not as SVG",
    )
    shared.add_argument(
        "--single-files",
        action="store_true",
        help="write each summary as one file, not in parts",
    )
    shared.add_argument(
        "--seal",
        action="store_true",
        help="record checksums of the summaries too, for verify",
    )

    parser = argparse.ArgumentParser(
        prog="nearloci", description="Find genes that lie together in many genomes."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    genomes = commands.add_parser(
        "from-genomes", parents=[shared], help="call genes, search them and analyse"
    )
    genomes.add_argument(
        "--genomes", **path_opts, help="DNA FASTA files, folders or globs"
    )
    genomes.add_argument(
        "--profiles", **path_opts, help="profile libraries in the HMMER3 text format"
    )
    genomes.add_argument(
        "--caller",
        choices=GENE_CALLERS,
        default="self_trained",
        help="default: %(default)s",
    )
    genomes.add_argument(
        "--cutoffs",
        help="TSV of query_name and min_score, for the faster ungapped search",
    )
    genomes.add_argument(
        "--library-name",
        help="for the hit tables; default: the one profile file's stem, or --name",
    )
    genomes.add_argument(
        "--withdraw-absent",
        action="store_true",
        help="retire the files of genomes that aren't given",
    )

    tools = commands.add_parser(
        "from-tool-output", parents=[shared], help="analyse outside gene calls and hits"
    )
    tools.add_argument(
        "--proteins",
        **path_opts,
        help="protein FASTA files with coordinates in their headers",
    )
    tools.add_argument(
        "--results", **path_opts, help="STEM_cleaned_LIBRARY.hmmtbl files"
    )

    tables = commands.add_parser(
        "from-tsv", parents=[shared], help="analyse per-genome ORF and hit tables"
    )
    tables.add_argument(
        "--tables",
        **path_opts,
        help="STEM_orf_summary.tsv and STEM_cleaned_LIBRARY.cleaned.tsv files",
    )

    merged = commands.add_parser(
        "from-merged", parents=[shared], help="analyse the two merged tables of a run"
    )
    merged.add_argument(
        "--hits",
        required=True,
        metavar="PATH",
        help="OPERON_summary.tsv, with or without genomes",
    )
    merged.add_argument("--orfs", required=True, metavar="PATH", help="orf_summary.tsv")

    verify = commands.add_parser(
        "verify", help="hold an output folder's files against their recorded checksums"
    )
    verify.add_argument(
        "--output", required=True, help="the folder of an earlier run, or a copy of it"
    )
    verify.add_argument(
        "--quick",
        action="store_true",
        help="trust the files whose length and time are as recorded",
    )
    verify.add_argument(
        "--report", metavar="PATH", help="TSV file for the files that are not sound"
    )

    withdraw = commands.add_parser(
        "withdraw",
        help="retire the files of some genomes; the next run redoes the summary",
    )
    withdraw.add_argument(
        "--output", required=True, help="the folder of an earlier run"
    )
    withdraw.add_argument("names", nargs="+", metavar="GENOME")
    return parser


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Withdraw the given genomes and print each one's retired file count, so mistyped names are easy to spot."""
    genomes = spark.createDataFrame([(name,) for name in args.names], "genome string")
    counts = dict(
        withdraw_genomes(genomes, args.output).groupBy("genome").count().collect()
    )
    for name in dict.fromkeys(args.names):
        print(f"{name}: {counts.get(name, 0)} files retired")


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print file counts by status and exit with code 1 if any file fails the integrity check."""
    files = verify_output(spark, args.output, read_all=not args.quick)
    if args.report:
        write_tsv(
            files.where("status != 'sound'"),
            args.report,
            ["file_name"],
            single_file=True,
        )
    counts = dict(files.groupBy("status").count().collect())
    print(
        ", ".join(f"{count} {status}" for status, count in sorted(counts.items()))
        or "no files"
    )
    if counts.keys() & INTEGRITY_FAILURES:
        raise SystemExit(1)


def _get_single_stem(files: FolderFiles) -> str | None:
    stems = files.listing.select(stem_from_path("file_path")).take(2)
    return stems[0][0] if len(stems) == 1 else None


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "verify":
        return _verify(build_session(), args)
    if args.command == "withdraw":
        return _withdraw(build_session(), args)
    try:
        output_opts = {"draw": not args.no_drawings, "single_files": args.single_files}
        settings = OperonSettings(
            args.name, args.anchor, args.threshold, args.best_per, **output_opts
        )
    except ValueError as error:
        parser.error(str(error))

    spark = build_session()
    common_args = FolderFiles(spark, args.metadata), args.output, settings
    if args.command == "from-genomes":
        cutoffs = (
            read_tsv(FolderFiles(spark, args.cutoffs), CUTOFFS)
            if args.cutoffs
            else None
        )
        genomes = FolderFiles(spark, args.genomes)
        profiles = FolderFiles(spark, args.profiles)
        single_stem = _get_single_stem(profiles)
        summary = search_genomes(
            genomes,
            profiles,
            cutoffs,
            *common_args,
            args.caller,
            args.library_name or single_stem,
        )
        if single_stem is None and not settings.single_files:
            concatenate_profile_files(profiles, settings.library_path(args.output))
        if args.withdraw_absent:
            withdraw_absent(latest_per_genome(genomes), args.output)
    elif args.command == "from-tool-output":
        inputs = FolderFiles(spark, args.proteins), FolderFiles(spark, args.results)
        summary = find_operons_from_tool_output(*inputs, *common_args)
    elif args.command == "from-merged":
        summary = find_operons_from_merged(args.hits, args.orfs, *common_args)
    else:
        summary = find_operons_from_tsv(FolderFiles(spark, args.tables), *common_args)
    if args.seal:
        record_result_checksums(spark, args.output)
    print(
        f"{summary.count()} hits kept in {settings.result_path(args.output, 'filtered_summary.tsv')}"
    )
