"""Tests that run analyses on a small synthetic collection and compare them with hand-computed results."""

import random

import pyarrow.parquet as pq
import pytest

from nearloci.queries import clusters, formats, genes
from nearloci.sources.tables import TABLE_SCHEMAS
from tests.support import (
    arrow_table,
    to_multiset,
    day,
    back_translate_gene,
    reverse_complement,
    profile_text,
)

# Columns: genome, protein, start, end, strand, matching profile (or None). The operon consists of genes a, b and c.
GENES = [
    ("g", "s_1", 1, 300, 1, "A"),
    ("g", "s_2", 241, 600, 1, "B"),
    ("g", "s_3", 751, 900, 1, "C"),
    ("g", "s_4", 1052, 1200, 1, None),
    ("g", "s_5", 1142, 1500, -1, None),
    ("g", "s_30", 5901, 6000, -1, "A"),
    ("h", "s_1", 1, 90, -1, None),
    ("h", "s_2", 101, 400, -1, "B"),
    ("h", "s_3", 421, 700, -1, "A"),
    ("h", "t_1", 1, 900, 1, "C"),
    ("h", "t_2", 100, 200, -1, None),
    ("k", "s_1", 1, 100, 1, "C"),
    ("k", "s_2", 5102, 5200, -1, "A"),
]
MOTIF = "WCHYF"
MOTIF_BASES = back_translate_gene(random.Random(0), MOTIF)[3:-3]
HIT_LINE = "s_1 - A - 1.0E-5 20 0 0 20 0 1.0 1 0 0 1 1 1 01 two\twords"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    hit_defaults = (0.0, 50.0, 0.0, 0.0, 50.0, 0.0, 1.0, *[1] * 7, "-", day(0), day(0))
    library_text = (
        profile_text("A", "DDDDD")
        + profile_text("B", MOTIF)
        + profile_text("C", "MWMWM")
    )
    tables = {
        "orfs": [gene[:5] for gene in GENES],
        "raw_hits": [
            (genome, protein, "-", profile, "-", *hit_defaults)
            for genome, protein, *_, profile in GENES
            if profile
        ],
        "profile_metadata": [
            ("A", "a", "red", "abc"),
            ("B", "b", None, "abc"),
            ("C", "c", None, "abc"),
        ],
        "genome_files": [
            ("g.fna", day(0), f">s\ncc{reverse_complement(MOTIF_BASES * 2).lower()}C")
        ],
        "protein_files": [
            ("x/g_genomic.faa.gz", day(0), ">s_1 # 007 # 9 # 1\nmk*\n>bad\nM"),
            ("h.faa", day(0), None),
        ],
        "hit_files": [
            ("g_genomic_cleaned_lib.hmmtbl", day(0), f"# comment\n{HIT_LINE}\nwarning")
        ],
        "profile_files": [("library.hmm", None, library_text)],
        "cutoffs": [("B", 17.925)],
    }
    collection_dir = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]), collection_dir / f"{name}.parquet"
        )
    return str(collection_dir)


def test_exchange_files_preserve_file_stem_and_value_formatting(spark, folder):
    lines = formats.export_exchange_files(spark, folder).where(
        "NOT (line_no = 1 AND endswith(file_name, 'tsv'))"
    )
    assert to_multiset(lines) == to_multiset(
        [
            ("g", "g_genomic_cleaned.faa", 1, ">s_1"),
            ("g", "g_genomic_cleaned.faa", 2, "mk*"),
            ("g", "g_genomic_orf_summary.tsv", 2, "g\ts_1\t007\t9\t1"),
            (
                "g",
                "g_genomic_cleaned_lib.cleaned.tsv",
                2,
                HIT_LINE.translate(str.maketrans(" \t", "\t ")),
            ),
            ("h", "h_cleaned.faa", 0, None),
        ]
    )
