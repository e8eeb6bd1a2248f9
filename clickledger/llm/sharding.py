"""Placing documents on shards by descending a weighted tree of regions, racks and shards.

At each level every child draws an exponential variate from a hash of the document's id, scaled by
its weight, and the least draw wins, as in Weil et al. ("CRUSH", 2006). A child's draw does not
depend on its siblings, so documents only move into or out of subtrees whose weight changed.

A place may be vacant. A subtree with vacancies bids what its best occupied shard would have bid,
which is its own draw delayed by how far that shard trails the best of all places. Shards thus get
exactly their share, and a new shard takes documents only into itself, evenly from all others.

Only built-in expressions are used.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.llm.frames import constant, qualified_columns
from clickledger.operators.ordered import row_number, with_window_aggregates

_CHILDREN_SCHEMA = "array<array<struct<name string, weight double, target int>>>"


@dataclass(frozen=True)
class Node:
    """A region or rack with ``children``, or a place that holds a ``shard`` or is vacant.

    Draws are made from the ``name``, which must be unique and stay the same as the tree changes.
    """

    name: str
    weight: float = 1.0
    children: tuple["Node", ...] = ()
    shard: int | None = None

    def __post_init__(self):
        if not self.weight > 0:
            raise ValueError(
                f"{self.name} needs a positive weight; leave it vacant to drain it"
            )

    @classmethod
    def over(cls, name: str, children: Sequence["Node"]) -> "Node":
        """A node that weighs as much as its children together."""
        return cls(name, sum(child.weight for child in children), tuple(children))

    def places(self) -> Iterator["Node"]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.places()

    def occupied_children(self) -> list["Node"]:
        return [
            c for c in self.children if any(p.shard is not None for p in c.places())
        ]

    @property
    def has_vacancy(self) -> bool:
        return any(place.shard is None for place in self.places())


def build_shard_tree(
    shards: int,
    shards_per_rack: int = 4,
    racks_per_region: int = 5,
    weights: Mapping[int, float] | None = None,
) -> Node:
    """Shards from 0 on, filling one rack and region after the other. A weight defaults to 1."""
    if min(shards, shards_per_rack, racks_per_region) < 1:
        raise ValueError("a tree needs at least one shard, and room for it")
    per_region = shards_per_rack * racks_per_region
    nodes = [
        Node(f"place {n}", (weights or {}).get(n, 1.0), shard=n if n < shards else None)
        for n in range(shards + -shards % per_region)
    ]
    for level, width in (("rack", shards_per_rack), ("region", racks_per_region)):
        groups = (nodes[start : start + width] for start in range(0, len(nodes), width))
        nodes = [Node.over(f"{level} {n}", group) for n, group in enumerate(groups)]
    return Node.over("root", nodes)


def with_shard(rows: DataFrame, tree: Node, name: str = "shard") -> DataFrame:
    """Set the column ``name`` to the shard of each row's ``doc_id``, without any shuffle.

    A null id is a key like any other. All places of ``tree`` must lie at the same depth.
    """
    if not tree.occupied_children():
        raise ValueError("the tree holds no shard")
    descent = rows.select(
        F.struct(*qualified_columns(rows)).alias("row"),
        F.col("doc_id").cast("long").alias("key"),
        F.lit(0).alias("node"),
    )
    level = [tree]
    while any(node.children for node in level):
        if not all(node.children for node in level):
            raise ValueError("all places must lie at the same depth")
        descent = descent.withColumn("node", _select_child(level))
        level = [child for node in level for child in node.occupied_children()]
    placed = F.col("row").withField(name, F.col("node"))
    return descent.select(placed.alias("row")).select("row.*")


def assign_shards(rows: DataFrame, tree: Node) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, which counts from 0 in a hashed order.

    Every row is placed, whatever is null in it. Rows that share an id, or have none, lie next to
    each other in one shard. Columns named ``shard`` or ``slot`` are replaced and all others kept.
    An empty table stays empty. A large shard is numbered in chunks by many tasks.
    """
    placed = with_shard(rows, tree)
    packed = placed.select(
        F.struct(*qualified_columns(placed)).alias("row"), "shard", "doc_id"
    )
    numbered = with_window_aggregates(
        packed, ["shard"], [F.xxhash64("doc_id"), "doc_id"], place=row_number()
    )
    slotted = F.col("row").withField("slot", F.col("place") - 1)
    return numbered.select(slotted.alias("row")).select("row.*")


def _select_child(parents: Sequence[Node]) -> Column:
    """Which child of the parent numbered ``node`` bids least: its shard, or its own number."""
    families = [parent.occupied_children() for parent in parents]
    children = [child for family in families for child in family]
    targets = {
        c.name: number if c.children else c.shard for number, c in enumerate(children)
    }
    table = [
        [
            {"name": c.name, "weight": c.weight, "target": targets[c.name]}
            for c in family
        ]
        for family in families
    ]

    def bid(child: Column) -> Column:
        delays = (
            F.when(child["name"] == c.name, _occupied_shard_penalty(c))
            for c in children
            if c.has_vacancy
        )
        delayed = _exponential_draw(child["name"], child["weight"]) + F.coalesce(
            *delays, F.lit(0.0)
        )
        return F.struct(delayed.alias("bid"), child["target"].alias("target"))

    return F.array_min(
        F.transform(constant(table, _CHILDREN_SCHEMA)[F.col("node")], bid)
    )["target"]


def _occupied_shard_penalty(node: Node) -> Column:
    """How far the best occupied shard below ``node`` trails the best of all its places."""
    if not node.has_vacancy:
        return F.lit(0.0)
    draws = {
        c.name: _exponential_draw(F.lit(c.name), F.lit(c.weight)) for c in node.children
    }
    bids = [
        draws[child.name] + _occupied_shard_penalty(child)
        for child in node.occupied_children()
    ]
    return F.array_min(F.array(*bids)) - F.array_min(F.array(*draws.values()))


def _exponential_draw(name: Column, weight: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64("key", name), 11) + 1) / float(2**53)
    return -F.log(uniform) / weight
