"""Input trees for the reports. Each table and version has its own nested-set numbering, so a tree never mixes them."""

from pyspark.sql import SparkSession

from branchwork.functions.members import IS_PLACED
from branchwork.operators.members import with_performance_names
from branchwork.operators.rebuilds import live_members
from branchwork.operators.tree import Tree
from branchwork.sources.catalog import Source, read_table
from branchwork.sources.tables import MEMBERS, PERFORMANCE


def live_tree(
    spark: SparkSession, source: Source, include_unplaced: bool = True
) -> Tree:
    """Build the live performance tree used by the rebuilds, where unplaced members fall in each other's intervals."""
    return Tree(live_members(read_table(spark, source, PERFORMANCE), include_unplaced))


def placed_tree(spark: SparkSession, source: Source) -> Tree:
    """Build a tree of the placed members in the live performance version."""
    return Tree(live_members(read_table(spark, source, PERFORMANCE)).filter(IS_PLACED))


def master_tree(spark: SparkSession, source: Source) -> Tree:
    """Build a tree of the placed members in the member master, including terminated members."""
    return Tree(
        with_performance_names(read_table(spark, source, MEMBERS).filter(IS_PLACED))
    )
