"""Exact distance joins and clustering, implemented as equi-joins on grid cells.

*Places* are the query rows (the large side), with a struct column `point`. *Sites* are the
locations being searched for, with a struct column `site`.
"""

from flatmart.operators.spatial.linking import clusters
from flatmart.operators.spatial.nearby import nearest, totals_within, within_radius

__all__ = ["clusters", "nearest", "totals_within", "within_radius"]
