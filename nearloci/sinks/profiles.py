"""Write profile libraries in the text format read by :mod:`nearloci.sources.profiles`."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.functions.text import remove_suffix
from nearloci.kernels.arrays import RESIDUES
from nearloci.operators.joins import join_aggregate
from nearloci.sinks.text import write_text
from nearloci.sources.files import TextFiles
from nearloci.sources.profiles import MILLIBITS, DEFAULT_TRANSITIONS
from nearloci.workspace import materialize


def write_profiles(profiles: DataFrame, path: str) -> None:
    """Write the ``text`` of all profiles as one library, sorted by name."""
    write_text(profiles, F.concat("text", F.lit("\n//")), path, ["query_name"])


def concatenate_profile_files(files: TextFiles, path: str) -> None:
    """Concatenate profile files in path order without validation, normalizing line endings to LF."""
    lines = materialize(files.lines())
    # Text after a file's final newline counts as a line only if it is non-empty.
    last_line_numbers = lines.groupBy("file_path").agg(
        F.max("line_no").alias("last_no")
    )
    output_lines = join_aggregate(lines, last_line_numbers, ["file_path"]).where(
        "line_no < last_no OR line != ''"
    )
    write_text(
        output_lines,
        remove_suffix("line", "\r"),
        path,
        ["file_path", "line_no"],
        single_file=True,
    )


def format_profiles(scores_df: DataFrame) -> DataFrame:
    """Return each profile's ``query_name`` and ``text``, built from ``score_bits`` per ``pos`` and ``residue``.

    Profiles use the default transitions. If a ``min_score`` column is present, it supplies the trusted cutoffs.
    """
    costs_sql = f"array_join(sort_array(collect_list(struct(residue, {_cost_sql('score_bits')} AS cost))).cost, ' ') AS costs"
    group_cols = [
        name for name in ("query_name", "min_score") if name in scores_df.columns
    ]
    positions_df = scores_df.groupBy(*group_cols, "pos").agg(F.expr(costs_sql))
    profiles_df = positions_df.groupBy(*group_cols).agg(
        F.expr("sort_array(collect_list(struct(pos, costs))) AS positions")
    )
    return profiles_df.select(
        *group_cols,
        _format_profile_text(
            "positions", "size(positions)", "min_score" in group_cols
        ).alias("text"),
    )


def write_scored_profiles(profiles: DataFrame, path: str) -> None:
    """Write a profile library from rows with ``min_score`` and ``scores`` (millibits per position and residue).

    Rows are sorted before formatting, so the much larger text is only generated in the task that writes it.
    """
    costs_sql = f"array_join(transform(by_residue, score -> {_cost_sql(f'score / {MILLIBITS}')}), ' ')"
    positions_sql = f"transform(scores, (by_residue, place) -> struct(place + 1 AS pos, {costs_sql} AS costs))"
    write_text(
        profiles,
        F.concat(
            _format_profile_text(positions_sql, "size(scores)", True), F.lit("\n//")
        ),
        path,
        ["query_name"],
    )


def _cost_sql(bits_sql: str) -> str:
    return f"format_string('%.7f', ln({len(RESIDUES)}) - {bits_sql} * ln(2))"


def _format_profile_text(
    positions_sql: str, length_sql: str, has_cutoff: bool
) -> Column:
    """Build a profile's text from an array of structs with each position's ``pos`` and formatted ``costs``."""
    cutoffs_sql = (
        "format_string('TC %.4f %.4f', min_score, min_score)" if has_cutoff else "NULL"
    )
    tags_sql = f"'HMMER3/f', 'NAME ' || query_name, 'LENG ' || {length_sql}, 'ALPH amino', {cutoffs_sql}"
    insert_emissions = " ".join([f"{math.log(len(RESIDUES)):.5f}"] * len(RESIDUES))
    transitions = " ".join(map(str, DEFAULT_TRANSITIONS))
    model_header_sql = rf"'HMM {' '.join(RESIDUES)}\nm->m m->i m->d i->m i->i d->m d->d\n{insert_emissions}\n{transitions}'"
    lines_sql = rf"transform({positions_sql}, one -> one.pos || ' ' || one.costs || '\n{insert_emissions}\n{transitions}')"
    return F.expr(rf"concat_ws('\n', {tags_sql}, {model_header_sql}, {lines_sql})")
