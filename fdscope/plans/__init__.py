"""Evidence plans, criteria and the level-wise search."""

from .criteria import Custom, Delta, Exact, Soft
from .discovery import DEPENDENCY_SCHEMA, all_candidates, discover, lhs_text, validate

__all__ = ["Custom", "Delta", "Exact", "Soft", "DEPENDENCY_SCHEMA", "all_candidates",
           "discover", "lhs_text", "validate"]
