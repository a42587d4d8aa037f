"""Minimum-cost binary labelling of a small graph's nodes, using maximum flow."""

from collections import deque
from collections.abc import Iterable


def solve_min_cut(
    terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is a node's capacity from the source, the cost of labelling it
    False. A negative one is its capacity to the sink. An edge `(a, b, weight)` costs `weight` if
    its endpoints have different labels.

    Each node pushes its excess flow along shortest augmenting paths. Once a node has no augmenting
    path, every node reachable from it is on the source side and is skipped by later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight
    labels = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        parents, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            if excess[node] < 0:
                return node, parents
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents and not labels[neighbour]:
                    parents[neighbour] = node
                    queue.append(neighbour)
        return None, parents

    for start in range(len(excess)):
        while excess[start] > 0 and not labels[start]:
            end, parents = find_augmenting_path(start)
            if end is None:
                for node in parents:
                    labels[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return labels
