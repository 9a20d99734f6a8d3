"""Explicit schemas for the library's input and output tables.

Positions are 1-based and inclusive, on the forward strand. Names are always strings, so that a genome
called ``007`` or a gene called ``NA`` round-trips through every format.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG, INSTANT = BooleanType(), TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The 19 fields of a profile search's tabular output, in file order.
HIT_FIELDS = _build_schema(
    target_name=TEXT,
    target_accession=TEXT,
    query_name=TEXT,
    query_accession=TEXT,
    full_evalue=DOUBLE,
    full_score=DOUBLE,
    full_bias=DOUBLE,
    dom_evalue=DOUBLE,
    dom_score=DOUBLE,
    dom_bias=DOUBLE,
    exp_dom=DOUBLE,
    reg=INT,
    clu=INT,
    ov=INT,
    env=INT,
    dom=INT,
    rep=INT,
    inc=INT,
    description=TEXT,
)

# Maps column names to TSV header names where they differ.
TSV_COLUMN_NAMES = {
    "start_pos": "start",
    "end_pos": "end",
    "full_evalue": "full_E-value",
    "dom_evalue": "dom_E-value",
    "exp_dom": "exp",
}

DELIVERED_FILES = _build_schema(file_path=TEXT, arrived_at=INSTANT, file_text=TEXT)
ORFS = _build_schema(
    genome=TEXT, protein=TEXT, start_pos=LONG, end_pos=LONG, strand=INT
)
GENOME_HITS = StructType([*_build_schema(genome=TEXT), *HIT_FIELDS])
RAW_HITS = StructType(
    [*GENOME_HITS, *_build_schema(searched_at=INSTANT, loaded_at=INSTANT)]
)
PROTEINS = _build_schema(genome=TEXT, protein=TEXT, residues=TEXT)
PAIR_LABELS = _build_schema(
    label_id=LONG,
    genome=TEXT,
    protein_a=TEXT,
    protein_b=TEXT,
    same_operon=FLAG,
    held_out=FLAG,
)
RUN_MANIFEST = _build_schema(genome=TEXT, config_hash=TEXT, finished_at=INSTANT)
PROFILE_METADATA = _build_schema(hmm_name=TEXT, gene=TEXT, color=TEXT, operon_name=TEXT)
CUTOFFS = _build_schema(query_name=TEXT, min_score=DOUBLE)

# Composite keys. Scaffold and protein names are not unique across genomes, so every key includes the genome.
SCAFFOLD_KEY = ["genome", "scaffold"]
SITE_KEY = ["genome", "scaffold", "protein_id"]
PROTEIN_KEY = ["genome", "protein"]
HIT_KEY = ["genome", "protein", "query_name"]
CLUSTER_KEY = ["genome", "scaffold", "cluster_id"]

COORDINATE_COLUMNS = ["start_pos", "end_pos", "strand"]
SCORE_COLUMNS = ["full_evalue", "full_score", "dom_evalue", "dom_score"]
ANNOTATED_COLUMNS = [
    *SITE_KEY,
    "protein",
    *COORDINATE_COLUMNS,
    "query_name",
    "gene_name",
    *SCORE_COLUMNS,
    "color",
]
SUMMARY_COLUMNS = [*ANNOTATED_COLUMNS, "upstream_dist", "downstream_dist"]

# A total order on annotated hits: position first, then every other column to break ties.
GENOMIC_ORDER = [
    *SITE_KEY,
    "query_name",
    "gene_name",
    "protein",
    *COORDINATE_COLUMNS,
    *SCORE_COLUMNS,
    "color",
]
