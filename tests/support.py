"""Result comparison helpers and naive reference implementations of the sequence algorithms."""

import math
import random
import re
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearloci.kernels.arrays import RESIDUES
from nearloci.kernels.codons import STANDARD_CODE
from nearloci.queries.statements import build_statement
from nearloci.schemas import DELIVERED_FILES
from nearloci.sources.files import DeliveredFiles
from nearloci.sources.tables import TABLE_SCHEMAS

CODON_TABLE = dict(zip(map("".join, product("TCAG", repeat=3)), STANDARD_CODE))
TRANSITIONS = "0.03046 3.91202 4.60517 0.59784 0.79851 0.51083 0.91629"


def day(offset_days: float) -> datetime:
    return datetime(2024, 2, 25, tzinfo=UTC) + timedelta(days=offset_days)


def arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_delivered_files(
    spark: SparkSession, texts: dict[str, str | None], arrival_day: float = 0
) -> DeliveredFiles:
    return DeliveredFiles(
        make_df(
            spark,
            [(path, day(arrival_day), text) for path, text in texts.items()],
            DELIVERED_FILES,
        )
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for comparisons that ignore row order and floating-point rounding error."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def run_statement(folder: str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the collection in ``folder``."""
    return run_sql(folder, build_statement(name))


def file_text(folder: Path) -> str:
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))


def read_folder_files(folder: Path) -> dict[str, str]:
    """Return the text of every file in a folder, including hidden files, keyed by file name."""
    return {file.name: file.read_bytes().decode() for file in folder.iterdir()}


def random_text(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(alphabet, k=length))


def reverse_complement(bases: str) -> str:
    return bases[::-1].translate(str.maketrans("ACGT", "TGCA"))


def back_translate_gene(rng: random.Random, residues: str) -> str:
    return "".join(
        rng.choice([codon for codon in CODON_TABLE if CODON_TABLE[codon] == residue])
        for residue in f"M{residues}*"
    )


def naive_orfs(bases: str, min_bases: int) -> list[tuple[int, int, int, str]]:
    """Return sorted (start, end, strand, translation) tuples for the six-frame ORFs of uppercase DNA."""
    orfs = []
    for (strand, sequence), frame in product(
        ((1, bases), (-1, reverse_complement(bases))), range(3)
    ):
        residues = "".join(
            CODON_TABLE.get(sequence[pos : pos + 3], "X")
            for pos in range(frame, len(sequence), 3)
        )
        for orf in re.finditer(r"M[^*X]*\*", residues):
            start = frame + 3 * orf.start() + 1
            end = frame + 3 * orf.end()
            if end - start + 1 >= min_bases:
                span = (
                    (start, end)
                    if strand == 1
                    else (len(bases) - end + 1, len(bases) - start + 1)
                )
                orfs.append((*span, strand, orf[0]))
    return sorted(orfs)


def profile_text(
    name: str, consensus: str, tags: str = "TC 10.0 8.0;", consensus_prob: float = 0.6
) -> str:
    """Build a profile HMM that gives each consensus residue ``consensus_prob`` and splits the remainder evenly."""
    return profile_from_columns(
        name, [profile_column({residue: consensus_prob}) for residue in consensus], tags
    )


def profile_column(fixed_probs: dict[str, float]) -> list[float]:
    """Return each residue's probability, splitting the remainder evenly among those not in ``fixed_probs``."""
    default_prob = (1 - sum(fixed_probs.values())) / (len(RESIDUES) - len(fixed_probs))
    return [fixed_probs.get(residue, default_prob) for residue in RESIDUES]


def profile_from_columns(name: str, columns: list[list[float]], tags: str) -> str:
    inserts = " ".join(["2.99573"] * 20)
    lines = [
        "HMMER3/f",
        f"NAME  {name}",
        f"LENG  {len(columns)}",
        tags,
        f"HMM   {'  '.join(RESIDUES)}",
    ]
    lines += [
        "  m->m m->i m->d i->m i->i d->m d->d",
        f"  COMPO {inserts}",
        f"  {inserts}",
        f"  {TRANSITIONS}",
    ]
    for pos, column in enumerate(columns, 1):
        costs = "  ".join(f"{-math.log(probability):.5f}" for probability in column)
        lines += [f"  {pos}  {costs}  {pos} - -", f"  {inserts}", f"  {TRANSITIONS}"]
    return "\n".join([*lines, "//", ""])
