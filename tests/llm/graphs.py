"""Reference implementation of connected components using union-find."""

from collections.abc import Iterable


def reference_connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parent[larger] = smaller
    return {node: find_root(node) for node in parent}
