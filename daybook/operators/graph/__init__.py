"""Graph algorithms over edges `(src, dst)` between 64-bit node ids.

Edges in real-world graphs are mostly local, so each algorithm first processes bounded chunks of
edges with numpy. Distributed joins then handle the remaining cross-chunk work, whatever its size.
"""

from daybook.operators.graph.chains import chain_roots
from daybook.operators.graph.components import connected_components
from daybook.operators.graph.pagerank import page_rank

__all__ = ["chain_roots", "connected_components", "page_rank"]
