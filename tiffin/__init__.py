"""tiffin: a Spark-native order and feedback analytics engine for food delivery.

Raw CSV drops of orders are validated, landed as dated snapshots, typed,
cleaned, re-keyed by content and deduplicated; feedback is classified by
topic and sentiment; a star schema and three marts are published together
with data-quality checks and analyses.  Everything runs as Spark DataFrame
plans so that the same code scales from a laptop to a cluster.
"""

__all__ = ["schema"]
