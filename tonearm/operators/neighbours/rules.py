"""Rules that define which candidates are eligible for a seed.

Rules are applied during the search. Post-filtering the neighbour lists would be incorrect, since any
number of ineligible candidates can be closer than the eligible ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.joins import lookup_join
from tonearm.operators.neighbours.scan import CandidateFilter
from tonearm.operators.ranking import limit_per_group

CandidateFilterFactory = Callable[[pa.Table, pa.Table], CandidateFilter]

_EXCLUDED = "_barred"


class AnyCandidate:
    """Base rule that accepts every candidate. Subclasses override only the hooks they need."""

    def thin(
        self,
        candidates: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        k: int,
    ) -> DataFrame:
        """Prune candidates that can never reach the top `k` because enough others in their group rank ahead."""
        return limit_per_group(candidates, group_by, order_by, k)

    def prepare(
        self, visits: DataFrame, candidates: DataFrame, block_key: Sequence[str]
    ) -> DataFrame:
        """Enrich each probe in `visits` with the columns the candidate filter needs in its target block."""
        return visits

    def screen_maker(self) -> CandidateFilterFactory | None:
        """Return an optional factory that builds the filter inside a task from a block's probes and candidates."""
        return None

    def reconcile(
        self, matches: DataFrame, seed_cols: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Enforce constraints on the whole neighbour list after matches from multiple blocks are combined."""
        return matches

    def once_per(self) -> str | None:
        """Return the column, if any, on which `reconcile` deduplicates each neighbour list."""
        return None


@dataclass(frozen=True)
class OtherKinds(AnyCandidate):
    """Keeps the nearest candidate per `kind`, among those whose kind and identity both differ from the seed's."""

    kind: str
    identity: str
    seed_kind: str
    seed_identity: str

    def thin(
        self,
        candidates: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        k: int,
    ) -> DataFrame:
        # A seed excludes one identity and one kind, so keep two identities per kind and k + 1 kinds per
        # identity. Of the remaining rows, a seed skips at most k + 3 and uses at most 2k.
        deduplicated = limit_per_group(
            candidates, [*group_by, self.kind, self.identity], order_by
        )
        top_per_kind = limit_per_group(
            deduplicated, [*group_by, self.kind], order_by, 2
        )
        top_per_identity = limit_per_group(
            top_per_kind, [*group_by, self.identity], order_by, k + 1
        )
        return limit_per_group(top_per_identity, group_by, order_by, 3 * k + 3)

    def screen_maker(self) -> CandidateFilterFactory:
        return self._screen

    def reconcile(
        self, matches: DataFrame, seed_cols: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        return limit_per_group(matches, [*seed_cols, self.kind], order_by)

    def once_per(self) -> str:
        return self.kind

    def _screen(self, visits: pa.Table, candidates: pa.Table) -> CandidateFilter:
        kinds, seed_kinds = _dictionary_encode(
            candidates[self.kind], visits[self.seed_kind]
        )
        identities, seed_identities = _dictionary_encode(
            candidates[self.identity], visits[self.seed_identity]
        )

        def is_eligible(seed_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
            return (seed_kinds[seed_idx] != kinds[row_idx]) & (
                seed_identities[seed_idx] != identities[row_idx]
            )

        return CandidateFilter(is_eligible, kinds)


@dataclass(frozen=True)
class NotBarred(AnyCandidate):
    """Rejects candidates whose `column` is paired with the seed's `seed_key` in the exclusion table `barred`."""

    barred: DataFrame
    seed_key: str
    column: str

    def thin(
        self,
        candidates: DataFrame,
        group_by: Sequence[str],
        order_by: Sequence[str],
        k: int,
    ) -> DataFrame:
        # Candidates that no seed excludes are interchangeable; the rest must be pruned separately per value.
        excluded_values = (
            self.barred.select(self.column)
            .distinct()
            .withColumn(_EXCLUDED, F.col(self.column))
        )
        flagged = lookup_join(candidates, excluded_values, self.column, "left")
        return limit_per_group(flagged, [*group_by, _EXCLUDED], order_by, k).drop(
            _EXCLUDED
        )

    def prepare(
        self, visits: DataFrame, candidates: DataFrame, block_key: Sequence[str]
    ) -> DataFrame:
        # Attach only the excluded values present in the probe's block, so the block size bounds the array.
        keys = [self.seed_key, *block_key]
        probe_exclusions = lookup_join(self.barred, visits.select(*keys), self.seed_key)
        block_values = candidates.select(*block_key, self.column).distinct()
        exclusions = lookup_join(
            probe_exclusions, block_values, [*block_key, self.column], "left_semi"
        )
        return visits.join(
            exclusions.groupBy(*keys).agg(F.collect_set(self.column).alias(_EXCLUDED)),
            keys,
            "left",
        )

    def screen_maker(self) -> CandidateFilterFactory:
        return partial(_build_exclusion_filter, self.column)


def _build_exclusion_filter(
    column: str, visits: pa.Table, candidates: pa.Table
) -> CandidateFilter:
    exclusion_lists = visits[_EXCLUDED].combine_chunks()
    candidate_codes, excluded_codes = _dictionary_encode(
        candidates[column], pc.list_flatten(exclusion_lists)
    )
    excluded_pairs = np.sort(
        (pc.list_parent_indices(exclusion_lists).to_numpy() << 32) | excluded_codes
    )

    def is_eligible(seed_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        pairs = (seed_idx << 32) | candidate_codes[row_idx]
        return np.searchsorted(excluded_pairs, pairs, "left") == np.searchsorted(
            excluded_pairs, pairs, "right"
        )

    return CandidateFilter(is_eligible)


def _dictionary_encode(
    reference: pa.ChunkedArray, other: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode both columns using the distinct values of `reference`. Unknown values map to -1."""
    dictionary = pc.unique(reference)
    reference_codes, other_codes = (
        pc.index_in(values, dictionary).fill_null(-1) for values in (reference, other)
    )
    return reference_codes.to_numpy(), other_codes.to_numpy()
