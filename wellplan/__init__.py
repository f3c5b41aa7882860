"""Planned-well preparation on Spark.

Clean a planned-well inventory, classify wells and give them cost assumptions, parse
free-text type-curve labels into curve keys, pivot curve segments into parameter
rows, match wells to curves and place them into free slots of a property table.
"""

__version__ = "0.1.0"
