"""A small test dataset of edge cases. All names, sequences and corrupted lines are synthetic."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from nearloci.kernels.arrays import RESIDUES
from nearloci.schemas import HIT_FIELDS
from nearloci.sources.tables import TABLE_SCHEMAS
from nearloci.sources.tsv import header_line
from tests.support import (
    arrow_table,
    day,
    back_translate_gene,
    reverse_complement,
    profile_text,
    random_text,
)

GENOMES = ["007", "7", "a b+c", "étang", "ｚ", "𝔤", "NA", "g=1%2B:[x]", "plain"]
SCAFFOLDS = ["c_1", "c", "C", "_", "é|1"]
GENES = [f"qlx{letter}" for letter in "ABCDEFGH"] + ["NA", "σQ", "a b", "a"]
PROFILES = [f"P{number}" for number in range(len(GENES) + 2)]
SCORES = [None, math.nan, 0.0, -3.5, 10.0, 10.0, 25.5, 300.0, math.inf]


def write_collection(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    motifs = {name: random_text(rng, RESIDUES, rng.randint(7, 12)) for name in PROFILES}
    orfs = _orfs(rng)
    tables = {
        **_make_deliveries(rng, motifs),
        "tsv_files": _make_tsv_files(rng),
        "profile_files": _make_profile_files(motifs),
        "orfs": orfs,
        "raw_hits": _make_hits(rng, orfs),
        "proteins": _make_proteins(rng, orfs, motifs),
        "pair_labels": _make_labels(rng, orfs),
        "run_manifest": [
            (
                rng.choice(GENOMES),
                rng.choice(["c7e1a9d4", "other"]),
                rng.choice([None, day(-1), day(1), day(9)]),
            )
            for _ in range(12)
        ],
        "profile_metadata": _metadata(),
        "cutoffs": [
            *((name, 12.0) for name in PROFILES[:10]),
            ("P10", None),
            ("P13", -5.0),
            ("none", 1.0),
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            arrow_table(rows, TABLE_SCHEMAS[name]), folder / f"{name}.parquet"
        )


def _metadata() -> list[tuple]:
    base_rows = [
        (name, gene, "#123", "qlx" if gene.startswith("qlx") else None)
        for name, gene in zip(PROFILES, GENES)
    ]
    return [
        *base_rows,
        base_rows[1],
        ("P0", "twice", None, "a/b c"),
        ("P2", "twice", "", "a/b c"),
        ("P3", "other", None, "a/b c"),
        ("P4", "alone", None, "007"),
        ("P12", None, "red", "qlx"),
        (None, "unmatched", None, "007"),
        ("p5 ", "misspelt", None, None),
    ]


def _orfs(rng: random.Random) -> list[tuple]:
    rows = [("no hits", "c_1", 1, 90, 1)]
    for genome in GENOMES:
        for scaffold in rng.sample(SCAFFOLDS, 3):
            ordinal = rng.choice([0, 1, 60, 10**18 - 2000])
            start = 1
            strand = 1
            for _ in range(rng.choice([1, 20, 50])):
                length = rng.choice([59, 60, 300, 300, 900, 900, 9000])
                rows.append(
                    (genome, f"{scaffold}_{ordinal}", start, start + length - 1, strand)
                )
                ordinal += rng.choice([1] * 12 + [2, 19, 20, 21])
                start = max(
                    start
                    + length
                    + rng.choice([-8000, -60, -59, 0, 150, 150, 151, 5000, 5001]),
                    1,
                )
                strand = rng.choice([strand, strand, -strand])
    for genome, protein, start, end, strand in rng.sample(rows, 90):
        padded = "_0".join(protein.rsplit("_", 1))
        variants = [
            (protein, start, end, strand),
            (protein, start + 3, end, -strand),
            (padded, start, end, strand),
        ]
        rows.append((genome, *rng.choice([*variants, (protein, None, end, None)])))
    for index in rng.sample(range(1, len(rows)), 30):
        genome, protein, start, end, strand = rows[index]
        invalid_coords = [
            (None, None, strand),
            (0, end, strand),
            (end, 1, strand),
            (start, end, 0),
            (start, end, None),
        ]
        rows[index] = (genome, protein, *rng.choice(invalid_coords))
    rows.append((*rows[30][:2], 1, 10**17, 1))
    malformed_ids = ["123", "_5", "c_x", "c_", "c_٣", "c_1\n", "", "c_" + "1" * 19]
    return rows + [("plain", name, 1, 90, 1) for name in malformed_ids]


def _make_hits(rng: random.Random, orfs: list[tuple]) -> list[tuple]:
    protein_keys = [
        row[:2] for row in [*rng.choices(orfs[1:], k=330), *orfs[-8:], *[orfs[40]] * 12]
    ]
    rows = []
    for genome, protein in [
        *protein_keys,
        ("only hits", "c_1"),
        ("", "c_1"),
        ("plain", "ghost_1"),
    ]:
        search_day = rng.randrange(20) / 2
        scores = (
            rng.choice([None, 0.0, 1e-304, 1e-5]),
            rng.choice(SCORES),
            0.1,
            1e-50,
            rng.choice(SCORES),
            None,
            1.0,
        )
        description = rng.choice(
            ["-", "NA", None, "", ' "quoted" ', "a\tb\r\nc", "#x\\"]
        )
        times = day(search_day), day(search_day + rng.choice([0, 1, 1.25, 30]))
        row = (
            genome,
            protein,
            "-",
            rng.choice(PROFILES),
            None,
            *scores,
            1,
            0,
            0,
            1,
            1,
            None,
            1,
            description,
            *times,
        )
        rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _mutate(rng: random.Random, residues: str, rate: float) -> str:
    return "".join(
        rng.choice(RESIDUES + "Xß") if rng.random() < rate else residue
        for residue in residues
    )


def _make_proteins(
    rng: random.Random, orfs: list[tuple], motifs: dict[str, str]
) -> list[tuple]:
    ancestors = [
        random_text(rng, RESIDUES, 40) + motif * 2 + random_text(rng, RESIDUES, 30)
        for motif in motifs.values()
    ]
    edge_cases = [
        None,
        "",
        "*",
        "**",
        "MK",
        "A" * 75,
        "A" * 76,
        "AC-GT\r\nMK*",
        "ıſ" * 9,
        motifs["P0"],
        motifs["P0"][1:],
    ]
    rows = []
    for genome, protein, *_ in rng.choices(orfs, k=260):
        homolog = _mutate(rng, rng.choice(ancestors), rng.choice([0, 0.03, 0.1]))[
            rng.choice([0, 0, 35]) :
        ]
        rows.append(
            (
                genome,
                protein,
                rng.choice(
                    [homolog + "*", homolog, homolog.lower(), rng.choice(edge_cases)]
                ),
            )
        )
    return rows + rows[:10]


def _make_labels(rng: random.Random, orfs: list[tuple]) -> list[tuple]:
    indices = [rng.randrange(30, len(orfs) - 30) for _ in range(400)]
    return [
        (
            pair_id,
            *orfs[i][:2],
            orfs[i + rng.randint(-9, 9)][1],
            rng.choice([True, False, None]),
            rng.random() < 0.2,
        )
        for pair_id, i in enumerate(indices)
    ]


def _make_profile_files(motifs: dict[str, str]) -> list[tuple]:
    tags = {
        "P1": "ACC PF1.2\nTC\t25.5 20;",
        "P2": "DESC see http://example.invalid // x",
        "P3": "TC 10.0 ; 9 ;",
    }
    texts = [
        profile_text(name, motif, tags.get(name, "TC 10 8"))
        for name, motif in motifs.items()
    ]
    texts[4] = (
        texts[4]
        .replace("3.86073", "*", 5)
        .replace("3.86073", "0.51083", 1)
        .replace("3.86073", "2e1", 1)
    )
    invalid_profiles = [
        profile_text("P0", "WWWWWW"),
        profile_text("", "WWWWWW"),
        profile_text("short", "WWWWWW").replace("LENG  6", "LENG  7"),
        profile_text("comma", "WWWWWW").replace(
            "0.51083  3.86073  2 ", "0,51083  3.86073  2 "
        ),
        profile_text("huge", "WWWWWW").replace("LENG  6", "LENG  99999999999"),
        profile_text("two", "WW").replace("//", "//not the end\n \t// "),
        profile_text("unclosed", "WWWWWW")[:-3],
    ]
    files = {
        "a.hmm": profile_text("P9", "WWWW").replace("LENG", "")
        + "".join(texts[:6]).rstrip(),
        "b.hmm": "".join(texts[6:]).replace("\n", "\r\n"),
        "c.hmm": "".join(invalid_profiles),
        "empty.hmm": "",
        "null.hmm": None,
    }
    return [(path, None, text) for path, text in files.items()]


def _make_fasta(rng: random.Random, records: list[tuple[str, str]]) -> str:
    width = rng.choice([7, 60, 10**6])
    line_ending = rng.choice(["\n", "\r\n", " \t\x0b\n", "\n\n"])
    lines = [rng.choice(["", "", " ", "stray text", " >indented"])]
    for header, sequence in records:
        lines += [
            f">{header}",
            *(sequence[i : i + width] for i in range(0, len(sequence), width)),
        ]
    return line_ending.join(filter(None, lines)) + rng.choice(["", line_ending])


def _make_hit_fields(rng: random.Random, protein: str, profile: str) -> list[str]:
    score = rng.choice(
        [
            "25.5",
            "+1.",
            ".5",
            "-3E+2",
            "10",
            "10",
            "10",
            "10",
            "10",
            "1,5",
            "nan",
            "1e",
            "1d",
        ]
    )
    count = rng.choice(["1"] * 12 + ["007", "-1", "9999999999"])
    description = rng.choice(["-", "-", "NA", "two  words\there", "β #"])
    return [
        protein,
        "-",
        profile,
        "-",
        "1e-304",
        score,
        "0.1",
        "0",
        "9",
        "0",
        "1.0",
        count,
        *"001111",
        description,
    ]


def _make_deliveries(
    rng: random.Random, motifs: dict[str, str]
) -> dict[str, list[tuple]]:
    genome_files = []
    protein_files = []
    hit_files = []
    for batch, genome in enumerate([*GENOMES, *GENOMES[:3]]):
        dna, proteins, lines = [], [], ["# header", "", "warning: stray text"]
        for scaffold in rng.sample(SCAFFOLDS, 2):
            bases = ""
            for ordinal in range(1, rng.choice([3, 9])):
                profile = rng.choice(["P0", *PROFILES])
                strand = rng.choice([1, -1])
                residues = (
                    random_text(rng, RESIDUES, rng.choice([18, 25, 140]))
                    + motifs[profile]
                )
                gene = rng.choice("AAAAAGTC") + back_translate_gene(rng, residues)[1:]
                bases += random_text(
                    rng, rng.choice(["ACGT", "ACGT", "ACGTNRß𝔤"]), rng.randrange(120)
                )
                span = f"{len(bases) + 1} # {len(bases) + len(gene) + rng.choice([0] * 8 + [-1, 30])}"
                bases += gene if strand == 1 else reverse_complement(gene)
                header = f"{scaffold}_{ordinal} # {span} # {strand} # ID>1"
                proteins.append((header, f"M{residues}{rng.choice(['*', ''])}"))
                lines += [
                    rng.choice(["", " "])
                    + "  ".join(_make_hit_fields(rng, f"{scaffold}_{ordinal}", profile))
                ]
            dna.append(
                (
                    scaffold + rng.choice(["", " words >", "\tx"]),
                    bases.lower() if batch % 3 == 0 else bases,
                )
            )
        dna += rng.sample(
            [("", "ACGT"), (" x", dna[0][1]), (dna[0][0], dna[1][1]), ("empty", "")],
            batch % 3,
        )
        edge_case_headers = [
            "bare",
            "x # 1 # 2",
            "x # 1 # 2 # +1",
            " # 1 # 9 # 1",
            "x #  1 # 9 # 1",
        ]
        edge_case_headers += ["c # 0 # 9 # 1", "c # 2 # 3 # -1"]
        proteins += [
            proteins[0],
            (proteins[1][0], proteins[0][1].lower()),
            *((header, "") for header in rng.sample(edge_case_headers, 3)),
        ]
        lines += [
            lines[-1],
            " ".join(_make_hit_fields(rng, "ghost_1", "P0")),
            rng.choice([" # [ok] ", lines[-1][:30]]),
        ]
        stem = (
            f"b{batch:02}/{genome}{rng.choice(['', '_genomic', '_genomic_v2_genomic'])}"
        )
        arrived_at = day(batch % 2)
        genome_files.append(
            (
                stem + rng.choice([".fna", ".fna.gz", ".fa"]),
                arrived_at,
                _make_fasta(rng, dna),
            )
        )
        protein_files.append((f"{stem}.faa", arrived_at, _make_fasta(rng, proteins)))
        for library in rng.sample(["core", "extra_v2"], rng.randint(1, 2)):
            hit_files.append(
                (
                    f"{stem}_cleaned_{library}.hmmtbl",
                    arrived_at,
                    rng.choice(["\n", "\r\n"]).join(lines),
                )
            )
    genome_files += [
        ("x/NA.fna", day(5), None),
        ("x/void", day(0), ""),
        ("x/cut.gz", day(0), "ACGT\n>"),
    ]
    protein_files += [
        ("x/void.faa", day(0), None),
        ("x/no hits.faa", day(0), ">bare\nMK"),
    ]
    protein_files += [("x/new.faa", day(0), ">n # 1 # 3 # 1")]
    hit_files += [
        ("x/a_cleaned_b_cleaned_c.hmmtbl", day(0), hit_files[0][2]),
        ("x_cleaned_y/z.hmmtbl", day(0), "x"),
    ]
    hit_files += [("x/void_cleaned_core.hmmtbl", day(0), None)]
    return {
        "genome_files": genome_files,
        "protein_files": protein_files,
        "hit_files": hit_files,
    }


def _make_tsv(rng: random.Random, header: list[str], rows: list[list[str]]) -> str:
    column_order = rng.choice(
        [list(range(len(header))), [*rng.sample(range(len(header)), len(header)), 0]]
    )
    lines = ["\t".join(row[i] for i in column_order) for row in [header, *rows]]
    return rng.choice(["\n", "\r\n"]).join(
        [*lines, "", "\t", lines[1], lines[2][:9], lines[3] + "\textra"]
    )


def _make_tsv_files(rng: random.Random) -> list[tuple]:
    files = {
        "a_orf_summary.tsv": None,
        "b_orf_summary.tsv": "genome\n",
        "c_orf_summary.tsv": "\nx",
        "x.tsv": "a\n1",
    }
    numbers = [
        "1",
        "1",
        "1",
        "-1",
        "+1",
        "01",
        " 1",
        "1.0",
        "n/a",
        "",
        "3000000000",
        "9" * 19,
    ]
    for batch, genome in enumerate([*GENOMES[:4], "NA", "007"]):
        names = [f"c_{rng.randrange(90)}" for _ in range(12)] + ["bare", ""]
        orfs = [[genome, name, *rng.choices(numbers, k=3)] for name in names]
        hits = [_make_hit_fields(rng, name, rng.choice(PROFILES)) for name in names]
        files[f"{batch}/{genome}_orf_summary.tsv"] = _make_tsv(
            rng, ["genome", "protein", "start", "end", "strand"], orfs
        )
        hit_header = header_line(HIT_FIELDS.names).split()
        files[f"{batch}/{genome}_genomic_cleaned_x.cleaned.tsv"] = _make_tsv(
            rng, hit_header, hits
        )
    return [(path, day(0), text) for path, text in files.items()]
