"""Parse profile libraries in the HMMER3 text format."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.text import DECIMAL, prevent_inlining, parse_field
from nearloci.kernels.arrays import RESIDUES
from nearloci.operators.ranking import first_per_group
from nearloci.schemas import DOUBLE, INT
from nearloci.session import task_count
from nearloci.sources.files import TextFiles

# Scores are integer millibits relative to a uniform background, so that their sums are exact.
MILLIBITS = 1000
MIN_SCORE = -10_000
MAX_SCORE = 2**31 - 1

SPACE = r"[^\S\n]"

# Probabilities are written as -ln(p), or * where p is 0.
COST = rf"(?:\*|{DECIMAL})"
POSITION_LINE = rf"[0-9]++(?:{SPACE}++{COST}){{{len(RESIDUES)}}}"

# Default -ln(p) transition costs for profiles that define none: m->m, m->i, m->d, i->m, i->i, d->m and d->d.
DEFAULT_TRANSITIONS = (0.02020, 4.60517, 4.60517, 0.61619, 0.77653, 0.48613, 0.95451)


def extract_tag_value(tag: str, index: int = 0, ignoring: str = "") -> Column:
    """Extract the token at ``index`` after ``tag`` from the first line of ``text`` that starts with that tag."""
    line = F.regexp_extract(
        "text", rf"(?md)^{SPACE}*{f'{SPACE}+'.join(tag.split())}(?!\S)(.*)", 1
    )
    return F.get(
        F.regexp_extract_all(F.replace(line, F.lit(ignoring)), F.lit(r"\S+"), 0), index
    )


def extract_model_lines(pattern: str) -> Column:
    """Extract matches of ``pattern`` at the start of each line after the ``HMM`` header line."""
    model = F.get(F.split("text", rf"(?md)^{SPACE}*HMM(?!\S)", 2), 1)
    return F.regexp_extract_all(
        F.coalesce(model, F.lit("")), F.lit(rf"\n{SPACE}*+({pattern})(?!\S)"), 1
    )


def _parse_positions() -> Column:
    """Parse the well-formed position lines into a sorted array of position numbers and per-residue scores."""

    def cost_to_score(cost: Column) -> Column:
        bits = (math.log(len(RESIDUES)) - cost.try_cast("double")) / math.log(2)
        return F.least(
            F.greatest(F.rint(MILLIBITS * bits), F.lit(MIN_SCORE)), F.lit(MAX_SCORE)
        ).cast("int")

    def parse_position(tokens: Column) -> Column:
        scores = F.transform(F.slice(tokens, 2, len(RESIDUES)), cost_to_score)
        return F.struct(tokens[0].try_cast("int").alias("pos"), scores.alias("scores"))

    lines = extract_model_lines(POSITION_LINE)
    return F.sort_array(
        F.transform(
            F.transform(lines, lambda line: F.split(line, r"\s+")), parse_position
        )
    )


def parse_profiles(files: TextFiles) -> DataFrame:
    """Parse each block into its ``text``, tags, ``scores`` by position and residue, and any validation ``problem``."""
    blocks = files.blocks("//").where(F.col("text").rlike(r"\S"))
    parsed = blocks.repartition(
        task_count(files.spark), "file_path", "block_no"
    ).select(
        "*",
        extract_tag_value("NAME").alias("query_name"),
        extract_tag_value("ACC").alias("accession"),
        parse_field(extract_tag_value("LENG"), INT).alias("n_positions"),
        parse_field(extract_tag_value("TC", 0, ignoring=";"), DOUBLE).alias("tc_seq"),
        parse_field(extract_tag_value("TC", 1, ignoring=";"), DOUBLE).alias("tc_dom"),
        prevent_inlining(_parse_positions()).alias("positions"),
    )
    error_sql = """
        CASE WHEN NOT is_closed THEN 'unclosed'
             WHEN query_name IS NULL THEN 'nameless'
             WHEN n_positions = size(positions) AND positions.pos = sequence(1, size(positions)) THEN NULL
             ELSE 'bad_positions' END"""
    return parsed.selectExpr(
        "*", "positions.scores AS scores", f"{error_sql} AS problem"
    ).drop("positions", "is_closed")


def accepted_profiles(parsed: DataFrame) -> DataFrame:
    """Return valid profiles deduplicated by name, keeping the first by file path and block number."""
    return first_per_group(
        parsed.where("problem IS NULL"), ["query_name"], ["file_path", "block_no"]
    ).drop("problem")


def rejected_profiles(parsed: DataFrame) -> DataFrame:
    """Return rejected blocks with a ``reason``: ``unclosed``, ``nameless``, ``bad_positions`` or ``repeated``."""
    rejected = parsed.join(
        accepted_profiles(parsed), ["file_path", "block_no"], "left_anti"
    )
    return rejected.selectExpr(
        "file_path", "block_no", "query_name", "coalesce(problem, 'repeated') AS reason"
    )


def read_profiles(files: TextFiles) -> DataFrame:
    """Read all files into a single library with one row per profile."""
    return accepted_profiles(parse_profiles(files))


def position_scores(profiles: DataFrame) -> DataFrame:
    """Explode to one row per profile, position and residue. The consensus is the first top-scoring residue."""
    tags = ["query_name", "accession", "n_positions", "tc_seq", "tc_dom"]
    return (
        profiles.selectExpr(*tags, "posexplode(scores) AS (place, by_residue)")
        .selectExpr(
            *tags,
            "place",
            "array_position(by_residue, array_max(by_residue)) - 1 AS best",
            "by_residue",
        )
        .selectExpr(*tags, "place", "best", "posexplode(by_residue) AS (letter, score)")
        .selectExpr(
            *tags,
            "place + 1 AS pos",
            f"substr('{RESIDUES}', letter + 1, 1) AS residue",
            "score",
            "letter = best AS is_consensus",
        )
    )
