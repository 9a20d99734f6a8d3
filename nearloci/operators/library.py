"""Search protein sequences against every profile in a library."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.functions.text import ascii_only
from nearloci.kernels.arrays import slice_batch
from nearloci.session import repartition_by_source_size
from nearloci.workspace import materialize

# Each Python worker receives about 100 bytes per broadcast profile position.
MAX_BROADCAST_POSITIONS = 1_000_000
SLAB_RESIDUES = 500_000

# A scorer takes a batch's residues and a table of profiles, and yields result columns. These include
# ``protein_row`` and ``profile_row``, the row indices of each result's protein and profile.
Scorer = Callable[..., Iterator[dict[str, np.ndarray]]]


class ProfileLibrary:
    """A set of profiles that is materialized and summarized once, then reused across protein searches."""

    def __init__(self, profiles: DataFrame):
        """Materialize ``profiles``, which needs ``query_name``, ``n_positions``, ``min_score`` and any scorer inputs.

        Profiles with a null ``min_score`` cannot produce hits and are kept separately in ``skipped``.
        """
        materialized = materialize(profiles)
        self.profiles = materialized.where("min_score IS NOT NULL")
        self.skipped = materialized.where("min_score IS NULL")
        n_positions, lowest_cutoff = self.profiles.agg(
            F.sum("n_positions"), F.min("min_score")
        ).first()
        self.n_positions = n_positions or 0
        self.has_cutoffs = lowest_cutoff != -math.inf

    @classmethod
    def ungapped(
        cls, profiles: DataFrame, cutoffs: DataFrame | None = None
    ) -> "ProfileLibrary":
        """Create a library for ungapped searches. Without ``cutoffs``, every score is reported."""
        profiles = profiles.select("query_name", "n_positions", "scores")
        if cutoffs is None:
            return cls(profiles.withColumn("min_score", F.lit(-math.inf)))
        return cls(
            profiles.join(
                cutoffs.select("query_name", "min_score"), "query_name", "left"
            )
        )

    @cached_property
    def _whole(self) -> Broadcast:
        return _broadcast_profiles(self.profiles)

    def scan(
        self,
        proteins: DataFrame,
        scorer: Scorer,
        result_schema: str,
        options: Sequence[str] = (),
        n_slabs: int = 1,
    ) -> DataFrame:
        """Apply ``scorer`` to each protein's ``residues``, passing the ``options`` columns as keyword arguments.

        The output has the remaining protein columns, ``query_name`` and the columns in ``result_schema``. The library
        is broadcast to avoid a shuffle join: in full if it is small, otherwise one bounded-size shard at a time.
        Batches are sliced to ``n_slabs * SLAB_RESIDUES`` residues; raise ``n_slabs`` for low-memory scorers.
        """
        proteins = proteins.withColumn("residues", ascii_only(F.col("residues")))
        passthrough = [
            f"{name} {dtype}"
            for name, dtype in proteins.dtypes
            if name not in ("residues", *options)
        ]
        schema = ", ".join([*passthrough, "query_name string", result_schema])
        n_shards = self.n_positions // MAX_BROADCAST_POSITIONS + 1
        score = partial(_score_batches, scorer, options, n_slabs * SLAB_RESIDUES)
        if n_shards == 1:
            return repartition_by_source_size(proteins).mapInArrow(
                partial(score, self._whole), schema
            )

        materialized = materialize(repartition_by_source_size(proteins))
        results = []
        for shard_id in range(n_shards):
            shard = _broadcast_profiles(
                self.profiles.where(
                    F.pmod(F.hash("query_name"), F.lit(n_shards)) == shard_id
                )
            )
            results.append(
                materialize(materialized.mapInArrow(partial(score, shard), schema))
            )
            shard.unpersist()
        return reduce(DataFrame.union, results)


def _broadcast_profiles(profiles: DataFrame) -> Broadcast:
    return profiles.sparkSession.sparkContext.broadcast(
        profiles.toArrow().combine_chunks()
    )


def _score_batches(
    scorer: Scorer,
    options: Sequence[str],
    n_residues: int,
    profiles: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        chunk
        for batch in batches
        for chunk in slice_batch(batch, "residues", n_residues)
    ):
        parts = list(
            scorer(
                chunk["residues"],
                profiles.value,
                **{name: chunk[name] for name in options},
            )
        )
        if parts:
            results = {
                name: np.concatenate([part[name] for part in parts])
                for name in parts[0]
            }
            passthrough = chunk.drop_columns(["residues", *options]).take(
                results.pop("protein_row")
            )
            names = (
                profiles.value["query_name"]
                .take(results.pop("profile_row"))
                .combine_chunks()
            )
            yield pa.record_batch(
                {
                    **dict(zip(passthrough.column_names, passthrough.columns)),
                    "query_name": names,
                    **results,
                }
            )
