"""An exact k-nearest-neighbour join that avoids a full cross join. See `index` for the algorithm."""

from tonearm.operators.neighbours.cells import VECTOR
from tonearm.operators.neighbours.index import NeighbourIndex
from tonearm.operators.neighbours.rules import AnyCandidate, NotBarred, OtherKinds

__all__ = ["VECTOR", "AnyCandidate", "NeighbourIndex", "NotBarred", "OtherKinds"]
