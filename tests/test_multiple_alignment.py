"""Test operon alignments and protein family profiles. Proteins and files constructed here are synthetic."""

import random
from collections import Counter, defaultdict
from statistics import median

import numpy as np

from nearloci.kernels.arrays import RESIDUES
from nearloci.operators import multiple_alignment
from nearloci.operators.gapped import build_gapped_library, gapped_search
from nearloci.plans.exports import export_family_profiles, export_operon_alignments
from nearloci.queries import clusters, patterns
from nearloci.schemas import PROFILE_METADATA, PROTEINS, RAW_HITS
from nearloci.sinks.profiles import (
    format_profiles,
    write_profiles,
    write_scored_profiles,
)
from nearloci.sources.files import FolderFiles
from nearloci.sources.profiles import read_profiles
from nearloci.sources.tables import Collection
from tests.support import (
    TRANSITIONS,
    to_multiset,
    make_delivered_files,
    file_text,
    read_folder_files,
    make_df,
    profile_text,
    random_text,
)
from tests.traffic import track_shuffle_metrics


def test_alignment_has_one_row_per_operon_copy_and_one_block_per_gene(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(multiple_alignment, "BLOCK_RESIDUES", 40)
    rng = random.Random(1)
    a, b, c = ("".join(rng.sample(RESIDUES, 20)) for _ in range(3))
    profiles = {
        "a.hmm": profile_text("A", a) + profile_text("A2", c),
        "b.hmm": profile_text("B", b, tags=""),
    }
    profiles["c.hmm"] = profile_text("C", c[:5]).replace(TRANSITIONS, "unreadable")
    profile_genes = [
        ("A2", "a"),
        ("A", "a"),
        ("A", "a"),
        ("B", "b"),
        ("C", "c"),
        ("in no library", "d"),
        ("B", None),
    ]
    proteins = {
        "whole": {"s_1": f"GG{a}*", "s_2": b.lower(), "s_3": c},
        "gapped": {
            "s_1": f"{a[:9]}{a[11:]}",
            "s_2": f"{b[:5]}é{b[6:12]}GGG{b[12:]}",
            "s_4": a,
        },
        "empty": {"s_1": "", "s_9": b[10:], "s_50": a, "s_51": a},
    }
    hits_by_genome = {
        "whole": "s_1 A2 9,s_2 B 9,s_3 C 9",
        "gapped": "s_1 A 9,s_2 B 9,s_4 A 8,s_1 A 9",
    }
    hits_by_genome["empty"] = "s_1 A 9,s_9 B 9,s_50 A 9,s_51 A 9"
    fastas = {
        f"{genome}.faa": "".join(
            f">{name} # 1 # 9 # 1\n{sequence}\n"
            for name, sequence in [*records.items(), ("s_1", "W")]
        )
        for genome, records in proteins.items()
    }
    hit_template = "{} - {} - 0 {} 0 0 9 0 1 1 0 0 1 1 1 1 -\n"
    hit_tables = {
        f"{genome}_cleaned_x.hmmtbl": "".join(
            hit_template.format(*hit.split()) for hit in hits.split(",")
        )
        for genome, hits in hits_by_genome.items()
    }
    metadata_df = make_df(
        spark, [(*row, None, "op") for row in profile_genes], PROFILE_METADATA
    )
    files = (
        make_delivered_files(spark, contents)
        for contents in (fastas, hit_tables, profiles)
    )
    assert to_multiset(
        export_operon_alignments(*files, metadata_df, str(tmp_path))
    ) == to_multiset(
        [
            ("op", "whole", "s", 1, 3, f"{a}{b}-----"),
            ("op", "gapped", "s", 1, 2, f"{a[:9]}--{a[11:]}{b[:5]}é{b[6:]}-----"),
            ("op", "empty", "s", 1, 2, f"{'-' * 30}{b[10:]}-----"),
        ]
    )
    (text,) = read_folder_files(tmp_path / "operon_alignments").values()
    assert text.split("\n")[:-1:2] == [">empty|s|1", ">gapped|s|1", ">whole|s|1"]


def test_operon_alignment_rows_have_equal_length_and_low_gap_fraction(
    spark, sample_folder
):
    rows = clusters.operon_alignment(spark, sample_folder).collect()
    assert (
        len({(row.operon_name, len(row.alignment)) for row in rows})
        == len({row.operon_name for row in rows})
        > 1
    )
    assert (
        np.mean([row.alignment.count("-") / len(row.alignment) for row in rows]) < 0.5
    )


def test_family_profile_finds_unseen_homolog_with_indels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(multiple_alignment, "BLOCK_RESIDUES", 300)
    rng = random.Random(2)
    ancestor, unrelated = (random_text(rng, RESIDUES, 100) for _ in range(2))

    def mutate(sequence):
        pos = rng.randrange(20, 80)
        return (
            sequence[:pos]
            + random_text(rng, RESIDUES, rng.randrange(4))
            + sequence[pos + rng.randrange(4) :]
        )

    rows = [("a b|é", f"p{n}", mutate(ancestor)) for n in range(9)] + [
        ("few", f"p{n}", unrelated) for n in range(4)
    ]
    proteins_df = make_df(spark, [*rows, *rows, ("a b|é", "p0", None)], PROTEINS)
    (profile,) = export_family_profiles(
        proteins_df, make_df(spark, [], RAW_HITS), str(tmp_path)
    ).collect()
    assert (
        profile.family_size == 9
        and "".join(RESIDUES[n] for n in np.argmax(profile.scores, 1))[:20]
        == ancestor[:20]
    )

    library = build_gapped_library(
        read_profiles(FolderFiles(spark, f"{tmp_path}/family_profiles.hmm"))
    )
    unseen_df = make_df(
        spark,
        [("g", "new", mutate(mutate(ancestor))), ("g", "reversed", ancestor[::-1])],
        PROTEINS,
    )
    assert to_multiset(
        gapped_search(unseen_df, library).select("target_name", "query_name")
    ) == to_multiset([("new", profile.query_name)])


def best_match(sequence, scores):
    """Return the score and (profile position, residue) pairs of the best ungapped local alignment."""
    dp = np.pad(scores, ((0, 0), (0, 1)))[
        :, [RESIDUES.find(residue) for residue in sequence]
    ]
    for profile_pos in range(1, len(dp)):
        dp[profile_pos, 1:] += dp[profile_pos - 1, :-1].clip(min=0)
    profile_pos, seq_pos = np.unravel_index(dp.argmax(), dp.shape)
    length = next(
        n
        for n in range(1, len(dp) + 1)
        if n > min(profile_pos, seq_pos) or dp[profile_pos - n, seq_pos - n] <= 0
    )
    return dp.max() / 1000, [
        (profile_pos - n, sequence[seq_pos - n]) for n in range(length)
    ]


def test_family_profiles_accept_members_and_reject_reversed_sequences(
    spark, sample_folder
):
    members_df = patterns.protein_families(spark, sample_folder).where(
        "family_size >= 5"
    )
    families = defaultdict(set)
    for row in members_df.join(
        Collection(spark, sample_folder).proteins, ["genome", "protein"]
    ).collect():
        families[row.family_genome, row.family_protein] |= {
            (row.residues or "").upper().removesuffix("*")
        } - {""}
    profiles = (
        patterns.build_family_profiles(spark, sample_folder)
        .toPandas()
        .groupby(["family_genome", "family_protein"])
    )
    assert profiles.groups.keys() == families.keys()

    meets_cutoff = []
    reversed_meets_cutoff = []
    has_top_score = []
    for family, rows in profiles:
        scores, cutoff = (
            rows.pivot(index="pos", columns="residue", values="score").to_numpy(),
            rows.min_score.max(),
        )
        assert 2 * len(scores) >= median(map(len, families[family]))
        assert np.allclose((2 ** (scores / 1000)).mean(axis=1), 1, atol=0.01)
        matches = [best_match(sequence, scores) for sequence in families[family]]
        meets_cutoff += [score >= cutoff for score, _ in matches]
        reversed_meets_cutoff += [
            best_match(sequence[::-1], scores)[0] >= cutoff
            for sequence in families[family]
        ]
        residue_counts = Counter(
            pair for _, pairs in matches for pair in pairs if pair[1] in RESIDUES
        )
        consensus = (
            pair for pair, count in residue_counts.items() if 2 * count > len(matches)
        )
        has_top_score += [
            scores[pos, RESIDUES.index(residue)] == scores[pos].max()
            for pos, residue in consensus
        ]
    assert (
        np.mean(meets_cutoff) >= 0.95
        and np.mean(reversed_meets_cutoff) <= 0.05
        and np.mean(has_top_score) >= 0.99
    )


def test_write_scored_profiles_does_not_shuffle_formatted_text(spark, tmp_path):
    scores = np.random.default_rng(5).integers(-6000, 4300, (30, 40, len(RESIDUES)))
    rows = [(f"P{i}", 10.5 + i, matrix.tolist()) for i, matrix in enumerate(scores)]
    profiles_df = make_df(
        spark, rows, "query_name string, min_score double, scores array<array<int>>"
    )
    with track_shuffle_metrics(spark) as metrics:
        write_scored_profiles(profiles_df, f"{tmp_path}/direct.hmm")
    exploded_df = multiple_alignment.explode_profile_scores(profiles_df).selectExpr(
        "*", "score / 1000 AS score_bits"
    )
    write_profiles(format_profiles(exploded_df), f"{tmp_path}/gathered.hmm")
    assert (
        file_text(tmp_path / "direct.hmm") == file_text(tmp_path / "gathered.hmm") != ""
    )
    assert (
        metrics["shuffled_rows"] == len(rows)
        and metrics["shuffled_bytes"] < 6 * scores.size
    )
