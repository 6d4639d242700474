"""fdscope: discover and check column dependencies of large tables on Spark."""

from .plans import Custom, Delta, Exact, Soft, all_candidates, discover, validate

__all__ = ["Custom", "Delta", "Exact", "Soft", "all_candidates", "discover", "validate"]
