"""Type-prefixed node names, so that a card and a terminal with the same id do not collide."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, instr, lit, substr, substring_index


def node(entity_type: str, id_column: str) -> Column:
    """Build the node name `<entity_type>:<id>`. Names of the same type sort by id."""
    return concat(lit(f"{entity_type}:"), id_column)


def node_type(node_column: str = "node") -> Column:
    """Extract the entity type from a node name."""
    return substring_index(node_column, ":", 1)


def node_id(node_column: str = "node") -> Column:
    """Extract the id from a node name."""
    return substr(node_column, instr(node_column, ":") + 1)
